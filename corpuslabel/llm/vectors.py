"""Near-duplicate vectors through a forest of random-projection trees.

A tree splits its vectors at the median of their projections on a random direction, level
by level, until a cell is small. Vectors near a split go to both sides, so few close pairs
are parted, and fewer in every one of several trees. Vectors of a cell are compared with
each other; only what they add to a vector's links and component leaves the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslabel.llm.common import connected_components, stored, union_all

#: Vectors compared with each other in one task.
CELL = 1000


def project(vectors: DataFrame, dimensions: int, trees: int, levels: int) -> DataFrame:
    """Rows ``(tree, cell, node, at)``: ``at`` has the projections of a vector on the tree's
    direction of each level. ``vectors`` has ``node``, ``cell`` and ``vector``."""

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.random.default_rng(0).standard_normal((dimensions, trees * levels))
        directions /= np.linalg.norm(directions, axis=0)
        for batch in batches:
            n = batch.num_rows
            if n:
                at = (unit_rows(batch["vector"], n) @ directions).astype(np.float32).reshape(n * trees, levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(trees, dtype=np.int32), n)), pa.array(np.repeat(batch["cell"].to_numpy(), trees)),
                     pa.array(np.repeat(batch["node"].to_numpy(), trees)),
                     pa.ListArray.from_arrays(pa.array(np.arange(n * trees + 1, dtype=np.int32) * levels), pa.array(at.ravel()))],
                    ["tree", "cell", "node", "at"])

    return vectors.select("node", "cell", "vector").mapInArrow(projected, "tree int, cell long, node long, at array<float>")


def unit_rows(column: pa.Array, n: int) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow_forest(rows: DataFrame, levels: int, spill: float) -> DataFrame:
    """Split cells until each has at most ``CELL`` vectors; ``(tree, cell, node)``.

    A direction along which almost half of a cell lies near the median is passed over, so a
    dense clump is not copied to both sides for ever. A cell that no direction can split
    stays large."""
    settled, moving = [], rows
    for level in range(levels):
        at = F.element_at("at", level + 1)
        cells = stored(moving.groupBy("tree", "cell").agg(
            F.count("*").alias("n"), F.percentile_approx(at, [0.3, 0.5, 0.7], 1000).alias("q"))
            .where(F.col("n") > CELL)
            .select("tree", "cell", F.when(F.expr(f"q[2] - q[0] > {2 * spill}"), F.col("q")[1]).alias("middle")), "cells")
        if cells.isEmpty():
            break
        joined = moving.join(cells.withColumn("large", F.lit(True)), ["tree", "cell"], "left")
        # Vectors of small cells have no middle, and stay.
        sides = F.when(F.col("middle").isNull(), F.array(F.col("cell"))).otherwise(F.array_compact(F.array(
            F.when(at <= F.col("middle") + spill, F.xxhash64("cell", F.lit(2 * level))),
            F.when(at >= F.col("middle") - spill, F.xxhash64("cell", F.lit(2 * level + 1))))))
        dealt = stored(joined.select("tree", F.explode(sides).alias("cell"), "node", "large", F.when(F.col("large"), F.col("at")).alias("at")), "forest")
        settled.append(dealt.where("large is null").select("tree", "cell", "node"))
        moving = dealt.where("large").drop("large")
    return union_all([*settled, moving.select("tree", "cell", "node")])


def linked_vectors(leaves: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Rows ``(node, others, root)`` for nodes linked with another one in a leaf, that is with a
    cosine of ``least`` or more: how many rows they were linked with there for the first time, and the
    smallest node reachable in that leaf. ``others`` of all leaves add up to a node's links.

    Every vector knows all of its leaves, so a pair counts only in the first one that both
    share, and no pair is ever written. A large leaf is cut into blocks, and each pair of
    blocks is a task."""
    placed = leaves.groupBy("node").agg(F.array_sort(F.collect_set(F.xxhash64("tree", "cell"))).alias("leaves"))
    rows = placed.join(vectors.select("node", "vector", "copies"), "node").withColumn("leaf", F.explode("leaves"))
    blocks = leaves.groupBy(F.xxhash64("tree", "cell").alias("leaf")).agg(F.ceil(F.count("*") / CELL).alias("blocks"))
    tasks = (rows.join(blocks, "leaf").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumn("task", F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other"))))

    def compared(table: pa.Table) -> pa.Table:
        node, own, leaf = table["node"].to_numpy(), table["own"].to_numpy(), table["leaf"][0].as_py()
        unit = unit_rows(table["vector"].combine_chunks(), len(node))
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if own.min() < own.max():  # two blocks: pairs inside one are another task's
            linked &= own[:, None] != own
        some = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(some, some)]
        new = linked & ~share_earlier(table["leaves"].take(pa.array(some)).combine_chunks(), leaf)
        return pa.table({"node": node[some], "others": (new @ table["copies"].to_numpy()[some]).astype(np.int64),
                         "root": smallest_reachable(node[some], linked)})

    return (tasks.select("task", "node", "own", "leaf", "leaves", "vector", "copies").groupBy("task")
            .applyInArrow(compared, "node long, others long, root long"))


def share_earlier(leaves: pa.ListArray, leaf: int) -> np.ndarray:
    """Which rows share a leaf that comes before ``leaf``."""
    values, row = leaves.flatten().to_numpy(), np.repeat(np.arange(len(leaves)), leaves.value_lengths().to_numpy())
    earlier = values < leaf
    names, column = np.unique(values[earlier], return_inverse=True)
    member = np.zeros((len(leaves), len(names)), np.float32)
    member[row[earlier], column] = 1
    return member @ member.T > 0


def smallest_reachable(node: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each node the smallest one that links lead to, itself included."""
    i, j = np.nonzero(linked)
    root = node
    while len(root):
        nearer = root.copy()
        np.minimum.at(nearer, i, root[j])
        # A node whose value is the name of another follows that one's value too.
        order = np.argsort(node)
        nearer = np.minimum(nearer, nearer[order[np.searchsorted(node, nearer, sorter=order)]])
        if (nearer == root).all():
            break
        root = nearer
    return root


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", least: float = 0.98, trees: int = 4) -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors with the same label and a cosine of
    ``least`` or more), ``component_id`` (smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero or hold nulls, infinities or NaN, and those without
    a label, link with nothing; nor do vectors of different lengths. Equal vectors are
    compared once and count as often as they occur. Pairs are found with high probability,
    never below the threshold. Other columns are neither read nor returned."""
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.col(label_column).isNotNull() & F.col(vector_column).isNotNull()
             & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists(vector, lambda x: x != 0))
    rows = stored(vectors.select(
        F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"),
        F.when(F.coalesce(sound, F.lit(False)), vector).alias("vector"),
        F.xxhash64(F.col(label_column).cast("string"), F.size(vector_column)).alias("cell"))
        .withColumn("k1", F.xxhash64("cell", "vector")).withColumn("k2", F.xxhash64("vector", "cell", F.lit(1))), "vectors")
    keys = ["k1", "k2"]
    distinct = stored(rows.where("vector is not null").groupBy(*keys).agg(
        F.count("*").alias("copies"), F.min("id").alias("least"), F.first("cell").alias("cell"), F.first("vector").alias("vector"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct")
    links = []
    for size in sorted(x[0] for x in distinct.select(F.size("vector")).distinct().collect()):
        same = distinct.where(F.size("vector") == size)
        levels = 6 + max(0, ceil(log2(max(1, same.count()) / CELL)) * 2)
        spill = sqrt(2 - 2 * least) / sqrt(size)
        links.append(linked_vectors(grow_forest(stored(project(same, size, trees, levels), "forest"), levels, spill), same, least))
    if not links:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(union_all(links), "links")
    linked = found.groupBy("node").agg(F.sum("others").alias("others"))
    edges = found.select(F.col("node").alias("a"), F.col("root").alias("b"))
    known = (distinct.drop("vector", "cell").join(linked, "node", "left").join(connected_components(edges), "node", "left")
             .withColumn("root", F.coalesce("component", "node")))
    smallest = known.groupBy("root").agg(F.min("least").alias("smallest"))
    found = known.join(smallest, "root").select(*keys, "smallest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"))
    component = F.coalesce("smallest", "id")
    return (rows.withColumn("k1", F.when(F.col("vector").isNotNull(), F.col("k1"))).drop("vector").join(found, keys, "left")
            .select(F.col("id").alias(id_column), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))
