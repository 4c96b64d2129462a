"""A hash tree over a table, with a witness for every row.

A row's witness holds the siblings on its way to the root, so anyone with the root can check
the row without the table. Leaves are appended in order, one aligned block per task. An open
run of nodes keeps the leaves below each node; once the run is complete, every leaf gets its
siblings in it, and the run's own hash is appended one level up. The roots of the blocks are
then appended in the same way, and what they learn extends the witnesses below them.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslabel.llm.common import stored

#: Nodes hashed together.
FAN = 8
#: Levels of the tree that one task builds over a block of leaves.
HEIGHT = 3
BLOCK = FAN**HEIGHT

STEPS = T.ArrayType(T.StructType().add("place", "integer").add("siblings", "binary"))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256, in hex, of the columns as text, each with its length in bytes in front;
    ``-`` stands for null. Different rows never hash the same text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def append_all(leaves: list[bytes], part: bool) -> tuple[list[list], bytes]:
    """The steps of every leaf, from the bottom up, and the top node. A step is
    ``(place in the run, siblings)``.

    A ``part`` of a larger tree is raised by ``HEIGHT`` levels, any other tree until one node
    is left. Nodes are digests in hex."""
    steps: list[list] = [[] for _ in leaves]
    waiting: list[list] = [[]]

    def append(level: int, node: bytes, first: int, end: int) -> None:
        if level == len(waiting):
            waiting.append([])
        waiting[level].append((node, first, end))
        if len(waiting[level]) == FAN:
            complete(level)

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        nodes = [node for node, _, _ in run]
        for place, (_, first, end) in enumerate(run):
            step = (place, bytes.fromhex(b"".join(nodes[:place] + nodes[place + 1:]).decode()))
            for leaf in range(first, end):
                steps[leaf].append(step)
        append(level + 1, sha256(b"".join(nodes)).hexdigest().encode(), run[0][1], run[-1][2])

    for i, leaf in enumerate(leaves):
        append(0, leaf, i, i + 1)
    level = 0
    while level < HEIGHT if part else level < len(waiting) - 1 or len(waiting[level]) > 1:
        if waiting[level]:
            complete(level)
        level += 1
    return steps, waiting[level][0][0]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, a row's position in its ``tree`` in the given order, and ``size``, the
    number of rows of that tree. Sorting is by ranges, so a tree may fill many partitions."""
    held = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("row", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("row", 33)
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each tree in each partition.
    parts = (held.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(whole).alias("size")))
    return (held.withColumn("part", part).join(stored(parts, "parts"), ["tree", "part"])
            .withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def with_steps(nodes: DataFrame) -> DataFrame:
    """Adds ``steps`` and ``top``, the root of the node's tree, to rows with ``tree``, ``at``,
    ``size`` and ``node``."""
    schema = T.StructType([*nodes.schema.fields, T.StructField("steps", STEPS), T.StructField("top", T.StringType())])

    def appended(block: pa.Table) -> pa.Table:
        block = block.take(pa.array(np.argsort(block["at"].to_numpy())))
        steps, top = append_all([x.encode() for x in block["node"].to_pylist()], block["size"][0].as_py() > BLOCK)
        flat = [step for own in steps for step in own]
        column = pa.ListArray.from_arrays(
            pa.array(np.cumsum([0, *map(len, steps)]), pa.int32()),
            pa.StructArray.from_arrays([pa.array([p for p, _ in flat], pa.int32()), pa.array([s for _, s in flat], pa.binary())],
                                       ["place", "siblings"]))
        return (block.append_column("steps", column)
                .append_column("top", pa.array([top.decode()] * len(steps), pa.string())))

    above = F.floor(F.col("at") / BLOCK)
    done = stored(nodes.groupBy("tree", above).applyInArrow(appended, schema), "steps")
    if done.where(F.col("size") > BLOCK).isEmpty():
        return done
    tops = with_steps(done.where(F.col("at") % BLOCK == 0)
                      .select("tree", above.alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node")))
    return (done.drop("top").withColumn("above", above)
            .join(tops.select("tree", F.col("at").alias("above"), F.col("steps").alias("more"), "top"), ["tree", "above"])
            .withColumn("steps", F.concat("steps", "more")).drop("above", "more"))


def witnesses(rows: DataFrame, id_column: str, group_column: str, leaf: Column, *carried: Column) -> DataFrame:
    """One row per row: id, group, ``leaf``, ``subroot`` (root of the group's tree), ``root`` (of
    the tree over all subroots), ``steps`` (the witness from leaf to root) and the carried
    columns.

    Leaves of a group are ordered by id, nulls first, and by digest where ids are equal;
    repeated rows are leaves of their own. Groups are ordered by their text, null first. Other
    columns are neither read nor returned. An empty table has no root and gives no rows."""
    group = F.col(group_column).cast("string")
    leaves = stored(rows.select(F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(id_column).alias("id"),
                                F.col(group_column).alias("group"), leaf.alias("node"), F.struct(F.lit(0), *carried).alias("carried")), "leaves")
    grown = with_steps(numbered(leaves, ["id", "node"]))
    subroots = grown.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    groups = stored(with_steps(numbered(subroots, ["of"])).select(F.col("of").alias("tree"), F.col("steps").alias("more"), F.col("top").alias("root")), "subroots")
    return grown.join(groups, "tree").select(
        F.col("id").alias(id_column), F.col("group").alias(group_column), F.col("node").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("steps", "more").alias("steps"),
        *(F.col("carried")[name].alias(name) for name in leaves.schema["carried"].dataType.names[1:]))


def siblings_digest(steps: str) -> Column:
    """SHA-256 of all siblings of a witness, from leaf to root, as hex text."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(s["siblings"]))), ""), 256)


def fold(leaf: str, steps: str) -> Column:
    """The root that a leaf and its witness lead to."""

    def raised(node: Column, step: Column) -> Column:
        siblings, before = F.lower(F.hex(step["siblings"])), step["place"] * 64
        return F.sha2(F.concat(F.substring(siblings, F.lit(1), before), node, F.substring(siblings, before + 1, F.length(siblings))), 256)

    return F.aggregate(steps, F.col(leaf), raised)
