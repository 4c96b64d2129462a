"""Hard negatives: rows of another label that score close below an anchor's positives.

Anchors meet all rows in blocks. Within a block, vectors are searched by threshold. A vector
whose leading part is too short to reach the threshold alone must score in its other dimensions,
so the index holds only those. Scores are accumulated over them; a vector is dropped once the
sum and the lengths of the parts left out cannot reach the threshold. An anchor that has not
filled its windows is searched again with a lower one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.llm.common import stored

#: Numbers in one side of a block, rows in it at most, and blocks that the rows fill at least.
NUMBERS, ROWS, BLOCKS = 1 << 22, 1 << 16, 16
#: Scores held at once.
SCORES = 1 << 21
#: Dimensions whose scores are added at once.
STRIDE = 8
#: Thresholds tried, as parts of the longest vector's length. At the end every row is scored.
LADDER = (0.9, 0.75, 0.6, 0.4, 0.2)


class SuffixIndex:
    """Vectors by the dimensions in which they must score to reach ``reach`` times the length of
    a query. Dimensions with little weight come first, so that many can be left out."""

    def __init__(self, vectors: np.ndarray, reach: float):
        self.dims = np.argsort((vectors**2).sum(axis=0))
        ordered = vectors[:, self.dims]
        lengths = np.sqrt(np.cumsum(ordered**2, axis=1))
        omitted = (lengths < reach * (1 - 1e-9)).sum(axis=1)
        self.order = np.argsort(omitted, kind="stable")
        self.omitted = omitted[self.order]
        self.vectors = ordered[self.order]
        self.rest = np.where(self.omitted > 0, lengths[self.order, self.omitted - 1], 0)
        self.postings = np.where(np.arange(vectors.shape[1]) >= self.omitted[:, None], self.vectors, 0)

    def search(self, queries: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, the rows that reach its threshold, and their scores."""
        queries = queries[:, self.dims]
        lengths = np.hstack([np.zeros((len(queries), 1)), np.sqrt(np.cumsum(queries**2, axis=1))])
        step = max(1, SCORES // max(1, len(self.vectors)))
        for first in range(0, len(queries), step):
            some, least = queries[first:first + step], thresholds[first:first + step, None]
            sums = np.zeros((len(some), len(self.vectors)))
            for dim in range(0, queries.shape[1], STRIDE):
                # Rows are in order of the dimensions left out: the list of these is a prefix.
                n = np.searchsorted(self.omitted, dim + STRIDE)
                sums[:, :n] += some[:, dim:dim + STRIDE] @ self.postings[:n, dim:dim + STRIDE].T
            bound = lengths[first:first + step][:, self.omitted] * self.rest
            alive = sums + bound + 1e-9 * (np.abs(sums) + bound) >= least
            columns = np.flatnonzero(alive.any(axis=0))
            exact = some @ self.vectors[columns].T
            for i, row in enumerate(np.where(exact >= least, exact, -np.inf)):
                found = np.flatnonzero(row > -np.inf)
                yield first + i, self.order[columns[found]], row[found]


def in_windows(ids: np.ndarray, scores: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[np.ndarray]:
    """For every window ``(least, most)`` the places of its first ``count`` scores, highest first,
    then smallest id."""
    order = np.lexsort((ids, -scores))
    falling = -scores[order]
    return [order[a:min(a + count, b)] for a, b in
            ((np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")) for least, most in windows)]


def search_block(anchors: dict, rows: dict, same_label: bool, count: int) -> list[tuple]:
    """``(anchor, window, row, score)`` for the first ``count`` rows of the block in each window
    of each anchor. An anchor never finds itself."""
    hits, waiting = [], np.arange(len(anchors["row"]))
    longest = np.sqrt((rows["vector"]**2).sum(axis=1)).max()
    reach = np.sqrt((anchors["vector"]**2).sum(axis=1)) * longest
    lowest = np.array([min((least for least, _ in w), default=np.inf) for w in anchors["windows"]])
    highest = np.array([max((most for _, most in w), default=-np.inf) for w in anchors["windows"]])
    for part in (*LADDER, None):
        thresholds = lowest if part is None else np.maximum(reach * part, lowest)
        tried = waiting[thresholds[waiting] <= highest[waiting]]
        done = set()
        if len(tried):
            index = SuffixIndex(rows["vector"], 0 if part is None else part * longest)
            for i, found, scores in index.search(anchors["vector"][tried], thresholds[tried]):
                anchor = tried[i]
                fits = (rows["label"][found] == anchors["label"][anchor]) == same_label
                fits &= rows["row"][found] != anchors["row"][anchor]
                found, scores = found[fits], scores[fits]
                windows = in_windows(rows["id"][found], scores, anchors["windows"][anchor], count)
                if thresholds[anchor] <= lowest[anchor] or all(len(w) == count for w in windows):
                    done.add(anchor)
                    hits += [(anchor, n, found[place], scores[place]) for n, w in enumerate(windows) for place in w]
        waiting = np.array([x for x in waiting if x not in done], np.int64)
    return hits


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``(anchor, anchor_id, window, rank, id, score)``: for each anchor and window the first
    ``count`` rows of the same or of another label whose scores lie in it.

    Both sides have ``row``, ``id``, ``label``, ``vector``; anchors also have ``windows``, arrays of
    ``least`` and ``most``. Only vectors of one length are compared. Each side is dealt into blocks
    and every two blocks are one task, so neither side has to fit into one."""
    sides = []
    for side in (anchors, rows):
        n, size = side.agg(F.count("*"), F.max(F.size("vector"))).first()
        sides.append(max(ceil(n / ROWS), ceil(n * (size or 0) / NUMBERS)))
    own, other = max(1, sides[0]), max(BLOCKS, sides[1])

    def dealt(side: DataFrame, across: Column, down: Column) -> DataFrame:
        return side.withColumn("length", F.size("vector")).withColumn("across", across).withColumn("down", down)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    bucket = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def arrays(table: pa.Table) -> dict:
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1) if table.num_rows else None
        return {"vector": vectors} | {name: table[name].to_numpy() for name in ("row", "id", "label")}

    def searched(block: pa.Table) -> pa.Table:
        asks = block["windows"].is_valid()
        asked, among = arrays(block.filter(asks)), arrays(block.filter(pc.invert(asks)))
        asked["windows"] = [[(w["least"], w["most"]) for w in ws] for ws in block["windows"].drop_null().to_pylist()]
        hits = search_block(asked, among, same_label, count) if len(asked["row"]) and len(among["row"]) else []
        hits = [(asked["row"][a], asked["id"][a], n, among["id"][r], int(score)) for a, n, r, score in hits]
        names, kinds = ("anchor", "anchor_id", "window", "id", "score"), (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table({name: pa.array([h[i] for h in hits], kind) for i, (name, kind) in enumerate(zip(names, kinds))})

    both = dealt(anchors, bucket(own), every(other)).unionByName(dealt(rows, every(own), bucket(other)), allowMissingColumns=True)
    found = both.groupBy("length", "across", "down").applyInArrow(searched, "anchor long, anchor_id long, window int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256, positives: int = 5, negatives: int = 5,
                   closest: tuple[int, int] = (80, 100)) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    A component x counts as the whole number ``floor(scale * x)``, and a score is the inner
    product with the anchor, exact below 2**53. An anchor's positives are its ``positives``
    best other rows of the same label. Each brings the ``negatives`` best rows of other labels
    that score from ``closest[0]`` to ``closest[1]`` percent of it; ranks count from 1. Equal
    scores are in order of the id.

    Rows without an id, label or vector, and those whose vector is empty or has a null or
    infinite component or NaN, take no part. Repeated rows each count. Anchors without a
    positive and positives without a negative have no row. Other columns are neither read nor
    returned."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    sound = F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & finite
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
    rows = stored(vectors.where(sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"),
        whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    any_score = F.expr("array(struct(double('-infinity') as least, double('infinity') as most))")
    near = stored(best_rows(anchors.withColumn("windows", any_score), rows, True, positives)
                  .select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = closest
    window = F.struct("window", (F.col("positive_score") * low / 100).alias("least"), (F.col("positive_score") * high / 100).alias("most"))
    windows = (near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(window)).alias("windows")))
    return (best_rows(anchors.join(windows, "row"), rows, False, negatives).join(near, ["anchor", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
