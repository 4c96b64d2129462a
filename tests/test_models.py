"""Model outputs: decoding, metrics, losses, annotation, training."""

import math

from pyspark.sql import functions as F

from corpuslabel.functions.labels import logit_probability, logit_prediction
from corpuslabel.operators import models, training
from corpuslabel.session import fresh_dir


def test_decode_golden_and_tie(spark):
    df = spark.createDataFrame([([4.4492, -3.5480],), ([0.3, 0.3],), ([-1.0, 2.0],)], "l array<float>")
    rows = df.select(logit_prediction("l").alias("p"), logit_probability("l").alias("q")).collect()
    assert rows[0].p == 0 and round(rows[0].q, 5) == 0.99966
    assert rows[1].p == 0 and rows[1].q == 0.5
    assert rows[2].p == 1 and rows[2].q > 0.5


def test_metrics_golden(spark):
    counts = spark.createDataFrame([(33133, 3880, 3909, 193431)], "tp long, fp long, fn long, tn long") \
        .withColumn("n", F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
    r = models.with_rates(counts).first()
    assert (round(r.accuracy, 6), round(r.f1, 6), round(r.precision, 6), round(r.recall, 6)) == (
        0.966764, 0.894821, 0.895172, 0.894471)
    zero = models.with_rates(spark.createDataFrame([(0, 0, 0, 5, 5)], "tp long, fp long, fn long, tn long, n long")).first()
    assert zero.precision == 0.0 and zero.f1 == 0.0


def test_log_loss_and_best_checkpoints(spark):
    rows = [("1", "ai", 1, [0.0, 2.0], 1), ("1", "ai", 2, [2.0, 0.0], 1),
            ("2", "ai", 1, [1.0, 0.0], 0), ("2", "ai", 2, [1.0, 0.0], 0)]
    df = spark.createDataFrame(rows, "id string, model string, checkpoint long, logits array<float>, label int")
    losses = {r.checkpoint: r.loss for r in models.log_loss(df).collect()}

    def lse(a, b):
        return math.log(math.exp(a) + math.exp(b))

    assert abs(losses[1] - ((lse(0, 2) - 2) + (lse(1, 0) - 1)) / 2) < 1e-9
    ev = {r.checkpoint: r for r in models.evaluate_models(df).collect()}
    assert ev[1].best_f1 and ev[1].lowest_loss and not ev[2].best_f1


def test_annotate_refuses_existing_output(spark):
    recs = spark.createDataFrame([("a", "x", "old")], "merged_id string, text string, label string")
    logits = spark.createDataFrame([("a", [0.0, 1.0])], "id string, ai array<float>")
    out = fresh_dir(spark, "test-annotate")
    got = models.annotate_records(recs, logits, out).first()
    assert got.label == "1" and got.text == "x"
    try:
        models.annotate_records(recs, logits, out)
        raise AssertionError("second write should be refused")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "path" in str(exc).lower()


def test_text_classifier_learns_separable_topics(spark):
    # Made-up texts: positives mention one set of words, negatives another.
    rows = [(f"p{i}", f"neural network learning model {i}", 1) for i in range(40)]
    rows += [(f"n{i}", f"river delta sediment geology {i}", 0) for i in range(80)]
    df = spark.createDataFrame(rows, "id string, text string, label int")
    model = training.fit_text_classifier(df, fresh_dir(spark, "test-model"))
    held = spark.createDataFrame([("x", "neural network learning model"), ("y", "river delta sediment geology")],
                                 "id string, text string")
    preds = {r.id: r.prediction for r in training.predict(model, held).collect()}
    assert preds == {"x": 1, "y": 0}
