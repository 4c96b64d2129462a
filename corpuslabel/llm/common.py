"""Helpers the corpus operators share: intermediate tables, gapless numbering
and connected components."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, so that
    costly columns are computed once and a lost executor costs one stage."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def gapless_index(df: DataFrame, group: list[str], row: str, into: str,
                  rows_per_sort: int = 10_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps.

    ``row`` holds a distinct number for every row; group columns hold no nulls.
    A group is dealt into hash buckets of about ``rows_per_sort`` rows, which are
    numbered in parallel after the sizes of the buckets before them, so a group
    of any size never meets in one task. ``df`` is read twice: store it first."""
    buckets = max(1, ceil(df.count() / rows_per_sort))
    keys = [*group, "_bucket"]
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(row), F.lit(buckets)))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(row))
    return (dealt.withColumn("_rank", rank).join(before, keys)
            .withColumn(into, F.col("_before") + F.col("_rank") - 1)
            .drop("_bucket", "_rank", "_before"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours its smallest neighbour, then its smaller neighbours. The number of
    rounds grows with the logarithm of the longest chain, and edges never leave
    the executors."""

    def smallest(links: DataFrame) -> DataFrame:
        return links.groupBy("a").agg(F.min("b").alias("least"))

    def fingerprint(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = fingerprint(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        large = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = smallest(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least).distinct(), "links")
        now = fingerprint(links)
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, frames)
