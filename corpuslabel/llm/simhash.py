"""Near-duplicate texts by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; two texts are linked when their fingerprints differ in
few of them. A sorted list of fingerprints is a binary trie: a node is a range
that shares its leading bits. The join walks pairs of nodes down together, adds up
the bits in which they differ and drops a pair once the sum exceeds the budget.

To run it in parallel, the trie is built once for each of ``budget + 1`` rotations
of the bits. Fingerprints within the budget agree on all of at least one band of
bits, so in the rotation that starts with that band they meet below one node at
the band's depth, and every such node is its own piece of work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.common import connected_components, spare_name, stored

BITS = 64
#: Leading bits that fingerprints below one node share.
BAND = 16
SEED = 42
#: Hashes whose bits are counted at once; fingerprints joined at once.
HASHES, ROWS = 1 << 16, 1 << 20
#: Fingerprints below one node that one task takes; larger nodes are joined tile by tile.
NODE_ROWS = 1 << 19


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words are runs without ASCII white space, every shingle of
    ``shingle`` words counts as often as it occurs, and a bit is set if it is set in
    over half of the shingles' XXH64 values. Fewer words make one shingle; a text
    without words or null has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        grams = iter([b" ".join(words)])
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES):
        rows = hashes[i:i + HASHES].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str, shingle: int = 3):
    """A column with the fingerprint of the column named ``text``."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return column(F.col(text))


def close_pairs(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, depth: int,
                budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j`` of keys at most ``budget`` bits apart, found below each of the
    given trie nodes. ``keys`` are sorted and distinct; a node is the range from
    ``starts`` to ``ends`` of keys that share all bits above the lowest ``depth``."""
    todo = [(starts, ends, starts, ends, np.zeros(len(starts), np.int8), depth)]
    while todo:
        a, a_end, b, b_end, differing, depth = todo.pop()
        if len(a) > ROWS // 8:
            half = len(a) // 2
            todo += [tuple(x[part] for x in (a, a_end, b, b_end, differing)) + (depth,)
                     for part in (slice(half), slice(half, None))]
            continue
        pairs = (a_end - a) * (b_end - b)
        leaf = (pairs <= 8) | (depth == 0)
        if leaf.any():
            first, second, wide, n = a[leaf], b[leaf], (b_end - b)[leaf], pairs[leaf]
            at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i, j = np.repeat(first, n) + at // np.repeat(wide, n), np.repeat(second, n) + at % np.repeat(wide, n)
            close = (np.bitwise_count(keys[i] ^ keys[j]) <= budget) & (i < j)
            if close.any():
                yield i[close], j[close]
        a, a_end, b, b_end, differing = (x[~leaf] for x in (a, a_end, b, b_end, differing))
        if not len(a):
            continue
        depth -= 1
        bit, above = np.uint64(1 << depth), np.uint64(depth + 1)
        a_mid, b_mid = (np.searchsorted(keys, (keys[x] >> above << above) | bit) for x in (a, b))
        children = [(a, a_mid, b, b_mid, differing), (a_mid, a_end, b_mid, b_end, differing),
                    (a, a_mid, b_mid, b_end, differing + 1)]
        crossed = a != b
        children.append(tuple(x[crossed] for x in (a_mid, a_end, b, b_mid, differing + 1)))
        a, a_end, b, b_end, differing = (np.concatenate(x) for x in zip(*children))
        alive = (a < a_end) & (b < b_end) & (differing <= budget)
        todo.append(tuple(x[alive] for x in (a, a_end, b, b_end, differing)) + (depth,))


def join_roots(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Unite the trees of every ``i`` and ``j``; ``parent`` then points at each tree's
    smallest member."""
    while True:
        while True:
            up = parent[parent]
            if np.array_equal(up, parent):
                break
            parent[:] = up
        x, y = parent[i], parent[j]
        apart = x != y
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])


def star_edges(batches: Iterator[pa.RecordBatch], budget: int) -> Iterator[pa.RecordBatch]:
    """Join the fingerprints of each node with one another. Rows ``(node, key)`` come
    sorted; ``(a, b)`` leads from each linked key to the smallest one it is joined to."""
    node, key = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in itertools.chain(batches, [None]):
        cut = len(node)
        if batch is not None:
            node = np.concatenate([node, batch["node"].to_numpy()])
            key = np.concatenate([key, batch["key"].to_numpy()])
            cut = np.searchsorted(node, node[-1]) if len(node) >= ROWS else 0
        if cut:
            yield from _stars(node[:cut], key[:cut], budget)
            node, key = node[cut:], key[cut:]


def _stars(node: np.ndarray, key: np.ndarray, budget: int) -> Iterator[pa.RecordBatch]:
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    ends = np.r_[starts[1:], len(node)]
    depth = BITS - BAND
    below = np.uint64((1 << depth) - 1)
    for first in range(0, len(starts), 1 << BAND):
        lo, hi = starts[first:first + (1 << BAND)], ends[first:first + (1 << BAND)]
        base = lo[0]
        number = np.repeat(np.arange(len(lo), dtype=np.uint64), hi - lo)
        own = key[base:hi[-1]]
        keys = (number << np.uint64(depth)) | (own.view(np.uint64) & below)
        parent = np.arange(len(keys))
        many = hi - lo > 1
        for i, j in close_pairs(keys, (lo - base)[many], (hi - base)[many], depth, budget):
            join_roots(parent, i, j)
        linked = np.flatnonzero(parent != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(node[base + linked]), pa.array(own[linked]), pa.array(own[parent[linked]])], ["node", "a", "b"])


def linked_fingerprints(prints: DataFrame, budget: int = 3) -> DataFrame:
    """``(node, component)`` for every fingerprint in the distinct column ``print`` that
    is linked with another one, directly or through others.

    Every fingerprint is sent to one task for each rotation. A trie node with more than
    ``NODE_ROWS`` fingerprints is cut into tiles, and each pair of tiles is a task."""
    step = BITS // (budget + 1)
    if step < BAND:
        raise ValueError(f"at most {BITS // BAND - 1} bits")
    turned = (prints.select("print", F.explode(F.array(*(F.lit(i) for i in range(budget + 1)))).alias("turn"))
              .withColumn("key", F.expr(f"shiftleft(print, turn * {step}) | "
                                        f"shiftrightunsigned(print, ({BITS} - turn * {step}) % {BITS})"))
              .withColumn("top", F.expr(f"turn * {1 << BAND}L + shiftrightunsigned(key, {BITS - BAND})")))
    large = (turned.groupBy("top").count().where(F.col("count") > NODE_ROWS)
             .select("top", F.ceil(F.col("count") / NODE_ROWS).alias("tiles")))
    tiled = (turned.join(large, "top", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("own", F.expr("pmod(xxhash64(key), tiles)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)"))))
    node = F.expr("(top * 1048576 + least(own, other)) * 1048576 + greatest(own, other)")
    stars = (tiled.select(node.alias("node"), "key").repartition("node").sortWithinPartitions("node", "key")
             .mapInArrow(lambda batches: star_edges(batches, budget), "node long, a long, b long"))
    turn = F.expr(f"cast(shiftrightunsigned(node, {40 + BAND}) as int) * {step}")
    back = lambda c: F.expr(f"shiftrightunsigned({c}, turn) | shiftleft({c}, ({BITS} - turn) % {BITS})").alias(c)
    return connected_components(stars.withColumn("turn", turn).select(back("a"), back("b")))


def with_components(rows: DataFrame, budget: int = 3) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` reachable over links, to ``rows (id, print,
    ...)``. Rows with one fingerprint are linked with each other. ``rows`` is read several
    times: store it first. Null ids count only where a component has no other."""
    groups = rows.groupBy("print").agg(F.min("id").alias("least"))
    near = linked_fingerprints(groups.select("print"), budget).withColumnsRenamed({"node": "print"})
    rooted = groups.join(near, "print", "left").withColumn("root", F.coalesce("component", "print"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.select("print", "root").join(smallest, "root").drop("root"), "print")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, budget: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 lower-case hexadecimal digits) and
    ``component_id``, the smallest id among the documents it is linked with, directly or
    through others, itself included.

    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows
    each keep their row. Other columns of ``docs`` are neither read nor returned."""
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint_column(text_column, shingle).alias("print")),
                    "fingerprints")
    return with_components(prints, budget).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             shingle: int = 3, budget: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates: the one with the smallest
    id, null ids last; of rows that share that id, one of them. Columns stay as they are."""
    print_, row = spare_name(docs, "print"), spare_name(docs, "row")
    marked = stored(docs.withColumn(print_, fingerprint_column(text_column, shingle))
                    .withColumn(row, F.monotonically_increasing_id()), "marked")
    # The order of (has no id, id, row) is also the order of preference.
    best = F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    light = marked.select(F.col(print_).alias("print"), best.alias("id"))
    kept = (with_components(light, budget).where("id = component_id")
            .select(F.col("id.row").alias(row)))
    return marked.join(kept, row, "left_semi").drop(print_, row)
