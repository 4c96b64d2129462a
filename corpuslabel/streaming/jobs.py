"""Structured Streaming forms of the ingest and refresh jobs.

Sources are folders of Parquet files read as streams (new files are new
input). Every query writes through a checkpointed sink, so a restart from
the checkpoint neither loses nor repeats rows:

* stateless transforms (eligible papers, change detection against a static
  state) use the file sink, whose commit log makes output exactly-once;
* jobs with two outputs use ``foreachBatch`` and write each micro-batch to a
  folder named by its batch id with overwrite, so a batch replayed after a
  failure replaces its own output instead of adding to it;
* the refresh keeps each paper's predictions in Spark's keyed state, which is
  committed with the micro-batch, and a batch reads the keys that arrive only.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from corpuslabel.functions.labels import FLAG_COLUMNS
from corpuslabel.operators import checks, corpus, incremental
from corpuslabel.sources import jsonl
from corpuslabel.session import sized
from corpuslabel.sources.store import is_folder, path_exists


def stream_parquet(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` matching ``file_glob``;
    the schema is taken from the files' footers."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A stream of the table at ``path``, a Parquet file or a folder of them."""
    if is_folder(spark, path):
        return stream_parquet(spark, path)
    folder, _, name = path.rpartition("/")
    return stream_parquet(spark, folder, name)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_files(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run ``stream`` through an exactly-once Parquet file sink."""
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    run_to_completion(q)


def stream_eligible_primary(papers: DataFrame, out: str, checkpoint: str) -> None:
    """Eligible primary papers with cleaned text, as they arrive."""
    write_files(corpus.eligible_primary(papers), out, checkpoint)


def stream_pending_inputs(papers: DataFrame, state: DataFrame, out: str, checkpoint: str) -> None:
    """Arriving eligible papers with no unchanged state row (a stream-static
    anti join). The state is cleaned once, before the stream starts; batches
    read its stored text keys."""
    keys = sized(incremental.with_keys(state, "title_english", "abstract_english")
                 .select("merged_id", "title_key", "abstract_key"))
    write_files(incremental.pending_inputs(corpus.eligible_primary(papers), keys), out, checkpoint)


def stream_load_scorer_output(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Parse arriving scorer output lines; parsed rows go to ``out/parsed``,
    malformed lines (with shard and line_no) to ``out/quarantine``."""
    parsed = jsonl.parse_lines(lines.withColumn("model", jsonl.model_of_shard("shard")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.filter(~F.col("malformed")).select(
                "model", "id", "prediction", "probability", "shard", "line_no")
            bad = batch.filter(F.col("malformed")).select("shard", "line_no", "line")
            good.write.mode("overwrite").parquet(f"{out}/parsed/batch={batch_id}")
            bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    q = (parsed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)


# ---------------------------------------------------------------------------
# Predictions kept by paper
# ---------------------------------------------------------------------------

PREDICTION_COLUMNS = ["merged_id", "year", *FLAG_COLUMNS, "legacy_id"]
#: What is kept of a paper: its predictions and the keys of the text they were made for.
KEPT = [*PREDICTION_COLUMNS[1:], "title_key", "abstract_key"]
KEPT_SCHEMA = f"year long, {', '.join(f'{c} boolean' for c in FLAG_COLUMNS)}, legacy_id string, title_key binary, abstract_key binary"


class PaperPredictions(StatefulProcessor):
    """Keeps the predictions of each paper and says what an arriving one did to them: they were
    ``carried``, ``scored`` anew, or ``removed`` because the paper is no longer eligible."""

    def init(self, handle) -> None:
        self.kept = handle.getValueState("predictions", KEPT_SCHEMA)

    def handleInitialState(self, key, row, timers) -> None:
        self.kept.update(tuple(row[c] for c in KEPT))

    def handleInputRows(self, key, rows, timers):
        for paper in rows:
            before = Row(*KEPT)(*self.kept.get()) if self.kept.exists() else None
            if not paper.eligible:
                self.kept.clear()
                outcome = "removed"
            elif before and (before.title_key, before.abstract_key) == (paper.title_key, paper.abstract_key):
                outcome = "carried"
            elif paper.scored:
                self.kept.update(tuple(paper[c] for c in KEPT))
                outcome = "scored"
            else:
                raise checks.CheckFailed(f"no model output for the new or changed paper {paper.merged_id}")
            yield Row(merged_id=paper.merged_id, outcome=outcome)

    def close(self) -> None:
        pass


def stream_refresh_primary(spark: SparkSession, papers: DataFrame, initial_state: DataFrame,
                           logits: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the primary predictions current as papers arrive, starting from ``initial_state``.

    A new or changed paper takes the predictions of its model outputs, an unchanged one keeps
    those it has. Predictions and text keys of a paper are one entry of the keyed state, which
    Spark commits as a whole after each micro-batch. A changed paper without model outputs stops the batch
    before anything is kept. What became of each arriving paper is written to ``out``."""
    title, abstract = F.col("title_english"), F.col("abstract_english")
    eligible = (F.col("year") >= corpus.MIN_YEAR) & (title.isNotNull() | abstract.isNotNull())
    scores = incremental.decode_wide(logits, "id")
    scores = scores.select(F.col("id").alias("merged_id"), *incremental.flags_from_scores(scores, "id"), F.lit(True).alias("scored"))
    arriving = (incremental.with_keys(papers, "title_english", "abstract_english")
                .select("merged_id", F.coalesce(eligible, F.lit(False)).alias("eligible"), F.col("year").cast("long"),
                        F.col("merged_id").alias("legacy_id"), "title_key", "abstract_key")
                .join(scores, "merged_id", "left"))
    known = incremental.with_keys(initial_state, "title_english", "abstract_english").select("merged_id", *KEPT)
    changes = arriving.groupBy("merged_id").transformWithState(
        PaperPredictions(), "merged_id string, outcome string", "append", "none", known.groupBy("merged_id"))
    with rocksdb_state(spark):
        write_files(changes, out, checkpoint)


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, as keyed state needs."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def refreshed_predictions(spark: SparkSession, initial_state: DataFrame, checkpoint: str) -> DataFrame:
    """The current predictions table of :func:`stream_refresh_primary`, with the text keys, so
    that it can also be the state of a batch refresh. Before any paper arrived it is
    the initial state."""
    if not path_exists(spark, f"{checkpoint}/state"):
        return incremental.with_keys(initial_state, "title_english", "abstract_english").select("merged_id", *KEPT)
    rows = spark.read.format("statestore").option("stateVarName", "predictions").load(checkpoint)
    return rows.select("key.merged_id", *[F.col(f"value.{c}").alias(c) for c in KEPT])
