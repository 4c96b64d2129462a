"""Streaming jobs: restarts neither lose nor repeat rows; upserts match
the batch refresh; malformed scorer lines are quarantined."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpuslabel.functions.labels import FLAG_COLUMNS
from corpuslabel.operators import corpus
from corpuslabel.plans import refresh
from corpuslabel.session import fresh_dir
from corpuslabel.sources.store import TableStore
from corpuslabel.streaming import jobs

PAPERS = "merged_id string, title_english string, abstract_english string, year bigint"
FLAGS_DDL = ", ".join(f"{c} boolean" for c in FLAG_COLUMNS)
STATE = (f"merged_id string, year bigint, {FLAGS_DDL}, legacy_id string, "
         "title_english string, abstract_english string")
LOGITS = "id string, ai array<float>, cyber array<float>, nlp array<float>, cv array<float>, ro array<float>"


def _drop(spark, folder, name, rows, schema):
    """Place one new Parquet file in the stream's (local) source folder."""
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    spark.createDataFrame(rows, schema).toPandas().to_parquet(f"{local}/{name}", index=False)


def test_eligible_stream_restarts_without_loss_or_repeats(spark):
    root = fresh_dir(spark, "test-stream")
    src = f"{root}/in"
    _drop(spark, src, "part1.parquet", [("a", "T", "A $x$ 5", 2015), ("b", None, None, 2020)], PAPERS)

    def run():
        jobs.stream_eligible_primary(
            jobs.stream_parquet(spark, src, "*.parquet"), f"{root}/out", f"{root}/cp")

    run()
    run()
    assert spark.read.parquet(f"{root}/out").count() == 1
    _drop(spark, src, "part2.parquet", [("c", "New", "", 2011), ("d", "Old", "x", 2001)], PAPERS)
    run()
    got = sorted((r.merged_id, r.text) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("a", "T. A _NUMBER_"), ("c", "New.")]


def _state_row(mid, title, abstract, year):
    return (mid, year, *([True] * 10), mid, title, abstract)


def test_streamed_refresh_matches_batch_refresh(spark):
    root = fresh_dir(spark, "test-stream-refresh")
    state = spark.createDataFrame([
        _state_row("a", "Alpha", None, 2015), _state_row("c", "Gamma", "x", 2015),
        _state_row("d", "Delta", "x", 2015), _state_row("z", "Zeta", "x", 2016),
    ], STATE)
    batches = [[("a", "Alpha", "", 2015), ("c", "gamma", "x", 2015)],
               [("d", "Delta", "x", 2005), ("f", None, "x", 2010)]]
    for i, rows in enumerate(batches):
        _drop(spark, f"{root}/in", f"part{i}.parquet", rows, PAPERS)
    logits = spark.createDataFrame(
        [(i, [0.0, 1.0], [1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [0.0, 1.0]) for i in "acdf"], LOGITS)
    stream = jobs.stream_parquet(spark, f"{root}/in", "*.parquet", files_per_batch=1)
    jobs.stream_refresh_primary(spark, stream, state, logits, f"{root}/out", f"{root}/cp")
    got = jobs.refreshed_predictions(spark, state, f"{root}/cp").select(*jobs.PREDICTION_COLUMNS)
    papers = spark.createDataFrame([r for b in batches for r in b], PAPERS)
    store = TableStore(spark, fresh_dir(spark, "test-batch-refresh"))
    batch = refresh.refresh_primary(spark, papers, refresh.logits_scorer(logits), store,
                                    dt.date(2024, 1, 1), state=state, bootstrap=True).published
    untouched = state.filter(F.col("merged_id") == "z").select(*jobs.PREDICTION_COLUMNS)
    expected = batch.select(*jobs.PREDICTION_COLUMNS).unionByName(untouched)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(r.merged_id for r in got.collect()) == ["a", "c", "f", "z"]
    outcomes = {r.merged_id: r.outcome for r in spark.read.parquet(f"{root}/out").collect()}
    assert outcomes == {"a": "carried", "c": "scored", "d": "removed", "f": "scored"}


def test_streamed_refresh_goes_on_after_a_restart(spark):
    root = fresh_dir(spark, "test-stream-restart")
    state = spark.createDataFrame([_state_row("a", "Alpha", None, 2015)], STATE)
    pair = lambda x: [0.0, x]
    logits = spark.createDataFrame([("a", *[pair(-1.0)] * 5), ("b", *[pair(1.0)] * 5)], LOGITS)
    os.makedirs(f"{root}/in".removeprefix("file:"))

    def run():
        papers = spark.readStream.schema(PAPERS).parquet(f"{root}/in")
        jobs.stream_refresh_primary(spark, papers, state, logits, f"{root}/out", f"{root}/cp")
        return {r.merged_id: (r.year, r.ai) for r in jobs.refreshed_predictions(spark, state, f"{root}/cp").collect()}

    assert run() == {"a": (2015, True)}
    _drop(spark, f"{root}/in", "part1.parquet", [("b", "Beta", "x", 2012)], PAPERS)
    assert run() == run() == {"a": (2015, True), "b": (2012, True)}
    _drop(spark, f"{root}/in", "part2.parquet", [("a", "Alpha again", "", 2016), ("b", "beta", "", 2001)], PAPERS)
    assert run() == {"a": (2016, False)}
    # A changed paper that no model scored stops the batch; nothing of it is kept.
    _drop(spark, f"{root}/in", "part3.parquet", [("a", "Alpha again", "", 2016), ("c", "New", "", 2016)], PAPERS)
    with pytest.raises(Exception, match="no model output"):
        run()
    assert jobs.refreshed_predictions(spark, state, f"{root}/cp").count() == 1


def test_streams_over_folders_and_pending_papers(spark):
    root = fresh_dir(spark, "test-stream-pending")
    papers = [("a", "Alpha", "", 2015), ("b", "Beta", "x", 2015), ("c", "Gamma", "", 1999)]
    for i, row in enumerate(papers):
        _drop(spark, f"{root}/papers.parquet", f"part{i}.parquet", [row], PAPERS)
    state = spark.createDataFrame([_state_row("a", "Alpha", None, 2015), _state_row("b", "Other", None, 2015)], STATE)
    jobs.stream_pending_inputs(jobs.stream_table(spark, f"{root}/papers.parquet"), state, f"{root}/out", f"{root}/cp")
    assert [(r.id, r.text) for r in spark.read.parquet(f"{root}/out").collect()] == [("b", "Beta. x")]


def test_scorer_stream_quarantines_malformed_lines(spark):
    root = fresh_dir(spark, "test-stream-scores")
    # Made-up scorer output with one truncated line.
    rows = [("scores/ai/output-00000-of-00001.jsonl", 1, '{"id": "1", "prediction": 1, "probability": 0.8}'),
            ("scores/ai/output-00000-of-00001.jsonl", 2, '{"id": "2", "predic'),
            ("scores/cv/output-00000-of-00001.jsonl", 1, " ")]
    _drop(spark, f"{root}/in", "lines.parquet", rows, "shard string, line_no bigint, line string")
    lines = jobs.stream_parquet(spark, f"{root}/in", "*.parquet")
    jobs.stream_load_scorer_output(lines, f"{root}/out", f"{root}/cp")
    parsed = spark.read.parquet(f"{root}/out/parsed").collect()
    bad = spark.read.parquet(f"{root}/out/quarantine").collect()
    assert [(r.model, r.id) for r in parsed] == [("ai", "1")]
    assert [(r.shard, r.line_no) for r in bad] == [("scores/ai/output-00000-of-00001.jsonl", 2)]


def test_eligible_primary_matches_stream_semantics(spark):
    papers = spark.createDataFrame([("a", "T", "A", 2015)], PAPERS)
    assert corpus.eligible_primary(papers).first().text == "T. A"
