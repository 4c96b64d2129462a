"""Change feeds, yearly shares, snapshots and scoring with supplied or trained models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from corpuslabel.operators import incremental, stats, training
from corpuslabel.plans import refresh
from corpuslabel.session import fresh_dir
from corpuslabel.sources import jsonl
from corpuslabel.sources.store import TableStore


def test_table_changes(spark):
    schema = "k string, year long, ai boolean"
    old = spark.createDataFrame([("same", 2010, None), ("year", 2010, True), ("gone", 2011, True)], schema)
    new = spark.createDataFrame([("same", 2010, None), ("year", 2012, True), ("new", None, None)], schema)
    feed = {r.k: tuple(r)[1:] for r in incremental.table_changes(old, new, "k").collect()}
    assert feed == {"year": ("changed", 2012, True), "gone": ("removed", None, None), "new": ("added", None, None)}
    assert incremental.table_changes(old, old, "k").count() == 0


def test_yearly_shares(spark):
    rows = spark.createDataFrame([(2010, True, False), (2010, False, False), (2011, True, True)],
                                 "year long, ai boolean, cv boolean")
    got = {(r.year, r.topic): (r.publications, r.labelled, r.share)
           for r in stats.yearly_shares(rows, ["ai", "cv"]).collect()}
    assert got == {(2010, "ai"): (2, 1, 0.5), (2010, "cv"): (2, 0, 0.0),
                   (2011, "ai"): (1, 1, 1.0), (2011, "cv"): (1, 1, 1.0)}


def test_same_day_snapshot_keeps_the_older_version(spark):
    store = TableStore(spark, fresh_dir(spark, "test-store"))
    first = store.snapshot("t", spark.range(2), dt.date(2024, 3, 9))
    second = store.snapshot("t", spark.range(5), dt.date(2024, 3, 9))
    assert "/t_20240309/" in second
    assert (spark.read.parquet(first).count(), store.read("t_20240309").count()) == (2, 5)


def test_model_outputs_must_cover_the_pending_ids(spark):
    schema = "id string, a_prediction int, b_prediction int"
    pending = spark.createDataFrame([("x",), ("y",)], "id string")

    def passed(rows):
        found = refresh.check_model_outputs(spark.createDataFrame(rows, schema), pending, ("a", "b"))
        return {r.model: r.passed for r in found.collect()}

    assert passed([("x", 1, 0), ("y", 0, 0)]) == {"a": True, "b": True}
    assert passed([("x", 1, 0), ("y", 0, None)]) == {"a": True, "b": False}
    assert passed([("x", 1, 0), ("y", 0, 0), ("y", 0, None)]) == {"a": False, "b": True}
    assert passed([("x", 1, 0), ("y", 0, 0), ("z", None, 1)]) == {"a": True, "b": False}
    assert passed([("x", 1, 0), ("y", 0, 0), (None, 1, None)]) == {"a": False, "b": True}


def test_keyword_model_counts_whole_words(spark):
    texts = {"four": "Learning. learning_LEARNING robot", "none": "networks relearning", "tie": "Robot robot image!",
             "empty": ""}
    score = training.batch_function_scorer(training.keyword_logits(["learning", "network", "robot", "image"]),
                                           models=("m",))
    rows = score(spark.createDataFrame(list(texts.items()), "id string, text string")).collect()
    got = {r.id: (r.m_prediction, round(r.m_probability, 6)) for r in rows}
    assert got == {"four": (1, 0.731059), "none": (0, 0.952574), "tie": (0, 0.5), "empty": (0, 0.952574)}


@pytest.mark.parametrize("line", ['{"id": "1"} trailing', '{"id": "1"}{"id": "2"}', "[1]", '{"id": '])
def test_malformed_json_line_fails_the_read(spark, line):
    folder = fresh_dir(spark, "test-lines")
    spark.createDataFrame([('{"id": "0100"}',), ("  ",), (line,)], "value string").write.text(folder)
    with pytest.raises(Exception, match="malformed JSON line"):
        jsonl.read_jsonl(spark, folder, "id string").collect()
    kept = jsonl.read_jsonl(spark, folder, "id string", fail_fast=False).collect()
    assert sorted(str(r.id) for r in kept) == ["0100", "None"]


def test_trained_models_label_texts_in_one_pass(spark):
    rows = spark.createDataFrame([("robot arm moves", 1), ("tree leaf grows", 0)] * 10, "text string, label int")
    fitted = training.fit_text_classifier(rows)
    never = training.fit_text_classifier(rows.withColumn("label", F.lit(0)))
    pending = spark.createDataFrame([("a", "the robot arm"), ("b", "a leaf"), ("c", None)], "id string, text string")
    got = {r.id: r for r in training.topic_scorer({"ro": fitted, "cv": never})(pending).collect()}
    assert (got["a"].ro_prediction, got["b"].ro_prediction) == (1, 0)
    assert {r.cv_prediction for r in got.values()} == {0} and len(got) == 3
