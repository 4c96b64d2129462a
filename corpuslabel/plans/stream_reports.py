"""Streaming jobs run over the input folder until all files present have
been processed (``availableNow``), with sinks and checkpoints in a fresh
folder under the session's shared checkpoint folder; each returns what its
sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslabel.session import fresh_dir
from corpuslabel.sources.tables import read_table, table_path
from corpuslabel.streaming import jobs


def _papers_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.stream_table(spark, table_path(base, "merged_papers"))


def stream_eligible_primary(spark: SparkSession, base: str) -> DataFrame:
    """Eligible primary papers cleaned as they arrive."""
    root = fresh_dir(spark, "stream-eligible")
    jobs.stream_eligible_primary(_papers_stream(spark, base), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_pending_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Arriving papers checked against the stored state."""
    root = fresh_dir(spark, "stream-pending")
    jobs.stream_pending_inputs(_papers_stream(spark, base), read_table(spark, base, "paper_state"),
                               f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_load_scorer_output(spark: SparkSession, base: str) -> DataFrame:
    """Scorer output lines parsed as they arrive; malformed lines are
    quarantined instead of stopping the stream."""
    root = fresh_dir(spark, "stream-scores")
    lines = jobs.stream_table(spark, table_path(base, "score_lines"))
    jobs.stream_load_scorer_output(lines, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out/parsed").select(
        "model", "id", "prediction", "probability", "shard", "line_no")


def stream_refresh_primary(spark: SparkSession, base: str) -> DataFrame:
    """Primary predictions upserted per micro-batch as papers arrive."""
    root = fresh_dir(spark, "stream-refresh")
    state = read_table(spark, base, "paper_state")
    jobs.stream_refresh_primary(spark, _papers_stream(spark, base), state,
                                read_table(spark, base, "model_logits"),
                                f"{root}/out", f"{root}/checkpoint")
    return jobs.refreshed_predictions(spark, state, f"{root}/checkpoint").select(*jobs.PREDICTION_COLUMNS)
