"""Named variants, label encoding, JSON-lines tables and batch scorers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslabel.operators import corpus
from corpuslabel.operators.training import batch_function_scorer
from corpuslabel.plans import datasets, refresh, variants
from corpuslabel.session import fresh_dir
from corpuslabel.sources import jsonl


def test_variant_catalogue():
    specs = {s.name: s for s in variants.catalogue()}
    assert len(specs) == 55
    spec = specs["AI Undersample 4-to-1 with 10-pct Subsample"]
    assert (spec.topic, spec.sample_pct, spec.ratio) == ("ai", 10, 4)
    assert specs["Cyber with 10-pct Weak Negatives"].negatives_pct == 10


def test_named_variant_builds(spark):
    rows = [(f"p{i:04d}", "text", ["cs.LG"] if i % 5 == 0 else ["math.AG"], "train") for i in range(500)]
    rows += [(f"v{i:04d}", "text", ["cs.CV"], "validation") for i in range(50)]
    splits = spark.createDataFrame(rows, "id string, text string, categories array<string>, split string")
    specs = {s.name: s for s in variants.catalogue()}
    built = variants.build_variants(spark, splits, [specs["AI Undersample 2-to-1"]], fresh_dir(spark, "test-named"))
    out = built.load("AI Undersample 2-to-1")
    counts = {(r.split, r.label): r["count"] for r in out.groupBy("split", "label").count().collect()}
    assert counts == {("train", 1): 100, ("train", 0): 200, ("validation", 1): 50}
    with pytest.raises(ValueError):
        variants.build_variants(spark, splits, [specs["AI with 10-pct Weak Negatives"]], fresh_dir(spark, "test-named"))
    few = datasets.multilabel_variant(splits, sample_pct=1)
    assert {(r.split, tuple(r.labels)) for r in few.filter("split = 'validation'").collect()} <= {("validation", ("CV",))}
    assert few.count() == 5  # 1% of 500, and 0.5 rounded to even


def test_encode_labels_keeps_unlabelled(spark):
    index = spark.createDataFrame([("False", 0), ("AI", 1)], "label string, label_id int")
    rows = spark.createDataFrame([("a", "AI"), ("b", "False"), ("c", None), ("d", "Other")], "id string, label string")
    got = {r.id: r.label_id for r in corpus.encode_labels(rows, index).collect()}
    assert got == {"a": 1, "b": 0, "c": -1, "d": -1}


def test_load_jsonl_table_checks_required_fields(spark):
    out = fresh_dir(spark, "test-jsonl-table")
    df = spark.createDataFrame([("1", 2011, "t"), (None, 2012, "u")], "id string, year bigint, text string")
    jsonl.write_jsonl(df, out)
    with pytest.raises(ValueError):
        jsonl.load_jsonl_table(spark, out, jsonl.PENDING_SCHEMA, required=["id"])
    assert jsonl.load_jsonl_table(spark, out, jsonl.PENDING_SCHEMA, required=["year"]).count() == 2


def test_batch_function_scorer_feeds_the_id_check(spark):
    def make_predict_fn():
        def predict(texts: np.ndarray) -> np.ndarray:
            # Made-up model: class 1 for every model when the text mentions "robot".
            hit = np.array([1.0 if "robot" in t else -1.0 for t in texts], dtype=np.float32)
            return np.stack([-hit, hit] * 5, axis=1)
        return predict

    pending = spark.createDataFrame([("a", "a robot arm", 2020), ("b", "soil", 2020)],
                                    "id string, text string, year bigint")
    scored = batch_function_scorer(make_predict_fn)(pending)
    got = {r.id: (r.ai_prediction, r.ro_prediction) for r in scored.collect()}
    assert got == {"a": (1, 1), "b": (0, 0)}
    assert all(r.passed for r in refresh.check_model_outputs(scored, pending).collect())
