"""Data checks. Each returns a small DataFrame of counts and a ``passed``
column; jobs call :func:`require` to stop when a check fails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.functions.labels import parse_categories
from corpuslabel.functions.text import clean_text_train
from corpuslabel.operators.corpus import compose_fill, is_blank


class CheckFailed(RuntimeError):
    """A data check did not pass; nothing downstream was published."""


def check_ids_match(a: DataFrame, a_col: str, b: DataFrame, b_col: str | None = None,
                    by=()) -> DataFrame:
    """Do two tables hold the same ids, with no NULL or repeat?

    Equivalent to a full outer join of the two id columns, where the joined
    row count must equal both non-NULL id counts and the distinct count of
    the first side. Ids are first counted per value on each side (a partial
    aggregate before the shuffle), so a repeated id is multiplied
    arithmetically rather than expanded into pairs. ``by`` names grouping
    columns present on both sides (for example a model name); one result
    row is produced per group."""
    b_col = b_col or a_col
    by = list(by)
    ca = a.groupBy(*[F.col(c).alias(f"a_{c}") for c in by], F.col(a_col).alias("a_id")) \
        .agg(F.count(F.lit(1)).alias("ca"))
    cb = b.groupBy(*[F.col(c).alias(f"b_{c}") for c in by], F.col(b_col).alias("b_id")) \
        .agg(F.count(F.lit(1)).alias("cb"))
    cond = F.col("a_id") == F.col("b_id")
    for c in by:
        cond = cond & (F.col(f"a_{c}") == F.col(f"b_{c}"))
    joined = ca.join(cb, cond, "full_outer")
    na, nb = F.coalesce(F.col("ca"), F.lit(0)), F.coalesce(F.col("cb"), F.lit(0))
    matched = F.col("a_id").isNotNull() & F.col("b_id").isNotNull()
    rows = F.when(matched, na * nb).otherwise(na + nb)
    keys = [F.coalesce(F.col(f"a_{c}"), F.col(f"b_{c}")).alias(c) for c in by]
    out = joined.groupBy(*keys).agg(
        F.coalesce(F.sum(rows), F.lit(0)).cast("bigint").alias("n_joined"),
        F.coalesce(F.sum(F.when(F.col("a_id").isNotNull(), na)), F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce(F.sum(F.when(F.col("b_id").isNotNull(), nb)), F.lit(0)).cast("bigint").alias("n_b"),
        F.count("a_id").cast("bigint").alias("n_distinct_a"),
    )
    return out.withColumn("passed", same_ids())


def same_ids() -> Column:
    """Do the counts of an id comparison show equal ids without NULLs or repeats?"""
    return ((F.col("n_joined") == F.col("n_a")) & (F.col("n_a") == F.col("n_b"))
            & (F.col("n_b") == F.col("n_distinct_a")))


def check_delta_size(pending: DataFrame, state: DataFrame) -> DataFrame:
    """Is the changed set strictly smaller than the previous state?"""
    n_p = pending.agg(F.count(F.lit(1)).cast("bigint").alias("n_pending"))
    n_s = state.agg(F.count(F.lit(1)).cast("bigint").alias("n_state"))
    return n_p.select(
        "n_pending", n_s.select("n_state").scalar().alias("n_state"),
    ).withColumn("passed", F.col("n_pending") < F.col("n_state"))


def check_source_quality(source: DataFrame) -> DataFrame:
    """Violations per rule of the labelled source, one row per rule."""
    cats = parse_categories("categories")
    # The cleaned text is projected first: aggregates take column inputs.
    rows = source.select(
        "id", "title", "abstract", "created", cats.alias("cats"),
        clean_text_train(compose_fill("title", "abstract")).alias("text"))
    cats = F.col("cats")
    text = F.col("text")
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_blank(F.col("title"))).alias("title_present"),
        F.count_if(is_blank(F.col("abstract"))).alias("abstract_present"),
        F.count_if(F.col("created").isNull()).alias("year_present"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.coalesce(F.size(cats), F.lit(0)) <= 0).alias("categories_present"),
        F.count_if(text == "").alias("text_not_empty"),
    ).select(
        F.when(F.col("n") == 0, 1).otherwise(0).alias("not_empty"),
        "title_present", "abstract_present", "year_present",
        (F.col("n") - F.col("n_ids")).alias("ids_unique"),
        "categories_present", "text_not_empty",
    )
    rules = counts.columns
    long = counts.select(*[F.col(c).cast("bigint").alias(c) for c in rules]).unpivot(
        [], rules, "rule", "n_violations")
    return long.withColumn("passed", F.col("n_violations") == 0)


def require(check: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` unless every row of ``check`` passed.

    Only the one-row (or few-row) check result reaches the driver."""
    rows = check.collect()
    failed = [r.asDict() for r in rows if not r["passed"]]
    if failed:
        raise CheckFailed(f"{what} failed: {failed}")
