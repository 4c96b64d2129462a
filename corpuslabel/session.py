"""Session helpers: where jobs keep their intermediate and published tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _checkpoint_dir(spark: SparkSession):
    return spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. A
    local session without the setting gets its own folder, created once."""
    root = _checkpoint_dir(spark)
    if not root:
        if not _local_master(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "that every executor can read and write"
            )
        root = tempfile.mkdtemp(prefix="corpuslabel-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the
    stored copy. Used where several branches read one expensive result
    (cleaned text): the text is cleaned once and lineage is cut there."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back. Spark
    then knows its size and broadcasts it in joins only below its own limit."""
    path = fresh_dir(df.sparkSession, "sized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
