"""Reading the input tables.

Tables are Parquet files or folders named ``<name>.parquet`` under a base
path. Column pruning and filters reach the Parquet scan because callers
select and filter on the returned DataFrame lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read chosen columns of a Parquet file or folder."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return scan_parquet(spark, table_path(base, name), columns)


def spread(df: DataFrame, column: str) -> DataFrame:
    """Deal the rows out into parts of limited size before costly work on them. A file's row
    group is otherwise read and worked on by one task, however large it is."""
    return df.hint("rebalance", column)
