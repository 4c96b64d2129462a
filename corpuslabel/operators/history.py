"""What a table said at any time, from dated snapshots of it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(snapshots: Mapping[dt.date, DataFrame], key: str) -> DataFrame:
    """One row per key and longest run of successive snapshots that hold it with the same values.

    ``valid_from`` is the date of the run's first snapshot and ``valid_to`` that of the first one
    after it, NULL if there is none. A key that goes missing and returns starts a new row. Every
    snapshot has the same columns and each key once; their order in the mapping is of no account."""
    dates = sorted(snapshots)
    values = [c for c in snapshots[dates[0]].columns if c != key]
    rows = reduce(DataFrame.union, [
        snapshots[date].select(key, F.lit(at).alias("at"), F.struct(*values).alias("row")) for at, date in enumerate(dates)])
    in_time = Window.partitionBy(key).orderBy("at")
    goes_on = (F.lag("at").over(in_time) == F.col("at") - 1) & F.lag("row").over(in_time).eqNullSafe(F.col("row"))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    runs = (rows.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_time))
            .groupBy(key, "run").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min_by("row", "at").alias("row")))
    date_of = lambda at: F.get(F.array(*map(F.lit, dates)), at)
    return runs.select(key, date_of(F.col("first")).alias("valid_from"), date_of(F.col("last") + 1).alias("valid_to"),
                       *[F.col(f"row.{c}").alias(c) for c in values])


def covers(date: Column) -> Column:
    """Whether a period covers a date, on a snapshot's day or between two."""
    return (F.col("valid_from") <= date) & (F.col("valid_to").isNull() | (F.col("valid_to") > date))


def valid_on(periods: DataFrame, date: dt.date) -> DataFrame:
    """The table as it was on a date."""
    return periods.filter(covers(F.lit(date))).drop("valid_from", "valid_to")


def as_of(questions: DataFrame, periods: DataFrame, key: str, date: str) -> DataFrame:
    """Every question with the values its key had on its date, NULL if it had none. Keys and dates
    may repeat; column names besides the key differ between the two tables."""
    asked = questions.withColumn("_question", F.monotonically_increasing_id())
    found = asked.select("_question", key, date).join(periods, key).filter(covers(F.col(date))).drop(key, date, "valid_from", "valid_to")
    return asked.join(found, "_question", "left").drop("_question")
