"""Pack documents into padded batches with length buckets that waste the least padding.

A histogram of all lengths, gathered by Spark, goes through a dynamic program that
finds the bucket boundaries with the least total padding. Inside a bucket every
sequence is padded to the boundary, and as many as fit the token budget form a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.bpe import read_ranks
from corpuslabel.llm.common import gapless_index, stored
from corpuslabel.llm.pieces import PATTERN, warm


def token_lengths(text: str, path: str, end: int = 1) -> Column:
    """The number of tokens of the whole texts of the column named ``text`` by the rank file at
    ``path``, which the driver reads, plus ``end`` for marks that training adds."""
    tokens = read_ranks(path)

    def encoding():
        import tiktoken

        return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        encode = warm(("lengths", path), encoding).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) + end for t in texts], pa.int64())

    return lengths(F.col(text))


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least padding.

    ``lengths`` ascend. With k buckets up to length j, the last of them starting after
    length i, padded tokens come to cost[k-1][i] + length_j * (rows up to j - rows up to i);
    real tokens do not depend on the choice. The best i never falls as j grows, so each
    layer is solved by halving: the middle j first, which bounds i for both sides."""
    n = len(lengths)
    if not n:
        return []
    rows = np.r_[0, np.cumsum(np.asarray(counts, float))]
    cost = np.r_[0, np.full(n, np.inf)]
    choices = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        new[0] = 0
        todo = [(1, n, 0, n - 1)]
        while todo:
            first, last, least, most = todo.pop()
            if first > last:
                continue
            j = (first + last) // 2
            i = np.arange(least, min(most, j - 1) + 1)
            padded = cost[i] + lengths[j - 1] * (rows[j] - rows[i])
            at = int(padded.argmin())
            new[j], choice[j] = padded[at], i[at]
            split = int(i[at]) if np.isfinite(padded[at]) else least
            todo += [(first, j - 1, least, split if np.isfinite(padded[at]) else most), (j + 1, last, split, most)]
        cost = new
        choices.append(choice)
    bounds, j = [], n
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = choice[j]
    return bounds[::-1]


def pack_by_length(docs: DataFrame, length: str, id_column: str = "doc_id", max_length: int = 4096,
                   buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """One row per sequence: id, ``start`` and ``length`` in tokens, ``bucket`` (the padded
    length), ``batch`` (numbered from 0 in its bucket) and ``place`` in the batch.

    Documents over ``max_length`` tokens become several sequences, so no token is lost. A
    null or zero length makes one sequence of length 0, padded like the shortest ones. A
    batch holds ``budget // bucket`` sequences, one at least. Repeated rows are each packed.
    Only the id and the length are read."""
    if budget < max_length:
        raise ValueError("the budget must take a sequence of max_length")
    whole = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(length), F.lit(0)).cast("long").alias("tokens"))
    cut = (whole.withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(tokens - 1, 0L), {max_length}L)")))
           .withColumn("length", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)))
           .withColumn("row", F.monotonically_increasing_id()).drop("tokens"))
    pieces = stored(cut, "sequences")
    # At most max_length + 1 rows.
    histogram = pieces.groupBy("length").count().orderBy("length").collect()
    bounds = best_boundaries([x["length"] for x in histogram], [x["count"] for x in histogram], buckets)
    upper = F.array(*map(F.lit, bounds)) if bounds else F.array(F.lit(max_length))
    fitted = pieces.withColumn("bucket", F.array_min(F.filter(upper, lambda x: x >= F.col("length"))).cast("long"))
    rows = F.expr(f"greatest(1L, {budget}L div greatest(bucket, 1L))")
    return (gapless_index(fitted, ["bucket"], "row", "index")
            .select(F.col("id").alias(id_column), "start", "length", "bucket",
                    F.floor(F.col("index") / rows).alias("batch"), (F.col("index") % rows).alias("place")))
