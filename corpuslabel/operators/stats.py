"""Corpus statistics with bounded memory: HyperLogLog++ for distinct counts and
Greenwald-Khanna sketches for quantiles, both merged across partitions by
Spark, and running totals over ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.session import sized


def token_count(text) -> Column:
    """Number of space-separated tokens of a cleaned text (0 when empty)."""
    t = text if isinstance(text, Column) else F.col(text)
    return F.when((t.isNull()) | (t == ""), 0).otherwise(F.size(F.split(t, " ")))


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Exact row count and estimated distinct count of ``column``."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct(column, rsd).cast("bigint").alias("n_distinct_texts"),
    )


def length_quantiles(df: DataFrame, column: str, limit: int = 512,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate q50, q90, q99 of token counts (rank error at most
    1/accuracy of the rows) and the exact share longer than ``limit``."""
    lengths = df.select(token_count(column).alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(
        q.alias("q"),
        F.avg((F.col("len") > limit).cast("double")).alias("share_over_512"),
    ).select(
        F.col("q")[0].cast("bigint").alias("q50"), F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
        F.coalesce(F.col("share_over_512"), F.lit(0.0)).alias("share_over_512"),
    )


def yearly_shares(rows: DataFrame, flags) -> DataFrame:
    """Rows per year, and for each flag how many have it: (year, topic,
    publications, labelled, share)."""
    counts = rows.groupBy("year").agg(F.count(F.lit(1)).alias("publications"),
                                      *[F.count_if(F.col(f)).alias(f) for f in flags])
    return counts.unpivot(["year", "publications"], list(flags), "topic", "labelled").select(
        "year", "topic", "publications", "labelled", (F.col("labelled") / F.col("publications")).alias("share"))


def running_totals(rows: DataFrame, group: list[str], order: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_so_far``, the total over the group's rows up to this one, and
    ``<column>_total``, that over all of them. ``order`` is distinct within a group.

    Rows are dealt into ranges, which are summed up in parallel and then shifted by the
    totals of the ranges before them, so a large group never meets in one task."""
    ranges = sized(rows.repartitionByRange(*group, order).withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    own = ranges.groupBy(*group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    shifts = own.select(*group, "_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns],
                        *[F.sum(c).over(whole).alias(f"{c}_total") for c in columns])
    within = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.select("*", *[F.sum(c).over(within).alias(f"{c}_so_far") for c in columns]).join(shifts, [*group, "_range"])
    for c in columns:
        summed = summed.withColumn(f"{c}_so_far", F.col(f"{c}_so_far") + F.col(f"_{c}"))
    return summed.drop("_range", *[f"_{c}" for c in columns])
