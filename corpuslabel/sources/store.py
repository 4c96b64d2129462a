"""Versioned Parquet tables for jobs that read a table they later replace.

A Parquet overwrite is not atomic, and the refresh reads the state it
replaces. So every write goes to a new version folder (``v-<ns>-<id>``)
that is renamed into place once complete; readers take the newest complete
version. Older versions are left for the operator to expire.

Dated snapshots (``<name>_YYYYMMDD``) are tables of the same kind.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def folder_is_empty(spark: SparkSession, path: str) -> bool:
    """True if ``path`` does not exist or holds no entries."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return True
    return len(fs.listStatus(p)) == 0


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        fs, p = _hadoop_path(self.spark, self._table_dir(name))
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(n for n in names if n.startswith("v-"))

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self._table_dir(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the newest version of ``name`` and return it read
        back, so later steps use exactly what was stored."""
        table_dir = self._table_dir(name)
        tag = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        tmp = f"{table_dir}/_writing-{tag}"
        final = f"{table_dir}/v-{tag}"
        df.write.mode("errorifexists").parquet(tmp)
        fs, src = _hadoop_path(self.spark, tmp)
        _, dst = _hadoop_path(self.spark, final)
        if not fs.rename(src, dst):
            raise OSError(f"could not move {tmp} to {final}")
        return self.spark.read.parquet(final)

    def snapshot(self, name: str, df: DataFrame, run_date: dt.date) -> str:
        """Write a dated copy, the table ``<name>_YYYYMMDD``, and return its
        path. A same-day rerun adds a version, so a stop midway keeps the old one."""
        dated = f"{name}_{run_date:%Y%m%d}"
        self.write(dated, df)
        return self.current_path(dated)

    def snapshots(self, name: str) -> dict[dt.date, DataFrame]:
        """All dated copies of a table by their dates."""
        dated = [folder for folder in subfolders(self.spark, self.root) if re.fullmatch(re.escape(name) + r"_\d{8}", folder)]
        return {dt.datetime.strptime(folder[-8:], "%Y%m%d").date(): self.read(folder) for folder in dated if self.exists(folder)}
