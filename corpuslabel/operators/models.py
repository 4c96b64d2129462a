"""Model outputs: annotation, evaluation metrics and losses.

Evaluation is an aggregation: confusion cells are conditional counts per
model (and checkpoint), combined by Spark's partial aggregation before the
shuffle, so the result size is independent of the number of rows scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.functions.labels import (
    TOPIC_CATEGORIES, binary_label, logit_log_loss, logit_prediction, logit_probability,
    parse_categories,
)
from corpuslabel.operators.corpus import dedupe_by_id
from corpuslabel.session import sized

# Label names as saved with the trained models: class index to name.
SAVED_LABEL_NAMES = {0: "0", 1: "1"}


def annotate_records(records: DataFrame, logits: DataFrame, output_path: str,
                     id_col: str = "merged_id", model: str = "ai",
                     label_names: dict = SAVED_LABEL_NAMES) -> DataFrame:
    """Add ``label`` (the label map's name of the predicted class) and
    ``score`` (its probability) to every record that has logits, keeping
    every input column; existing ``label``/``score`` columns are replaced.
    Refuses to write over an existing output."""
    names = F.create_map(*[F.lit(x) for kv in sorted(label_names.items()) for x in kv])
    pair = logits.select(F.col("id").alias(id_col), F.col(model).alias("_logits"))
    kept = [c for c in records.columns if c not in ("label", "score")]
    out = records.select(*kept).join(pair, id_col, "inner").select(
        *kept,
        F.element_at(names, logit_prediction("_logits")).alias("label"),
        logit_probability("_logits").alias("score"),
    )
    out.write.mode("errorifexists").parquet(output_path)
    return out


def topic_labels(preprints: DataFrame) -> DataFrame:
    """Binary label of every row for each topic task (id, ai, cv, nlp, ro,
    cyber)."""
    cats = parse_categories("categories")
    return preprints.select(
        "id", *[binary_label(cats, codes).alias(task) for task, codes in TOPIC_CATEGORIES.items()])


def labelled_logits(checkpoint_logits: DataFrame, preprints: DataFrame) -> DataFrame:
    """Checkpoint logits with the true label of the model's task, taken from
    one preprint row per id. Only preprints that have logits are compared."""
    sample = sized(checkpoint_logits.select("id").distinct())
    labels = topic_labels(dedupe_by_id(preprints.join(sample, "id", "left_semi"))).unpivot(
        "id", list(TOPIC_CATEGORIES), "model", "label")
    return checkpoint_logits.join(labels, ["id", "model"], "inner")


def _cells(pred: Column, label: Column) -> list[Column]:
    """Row count and confusion counts of a binary prediction."""
    return [F.count(F.lit(1)).alias("n")] + [
        F.count_if((pred == p) & (label == t)).alias(name)
        for name, p, t in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0))]


def _confusion(df: DataFrame, keys) -> DataFrame:
    label = F.col("label")
    return df.groupBy(*keys).agg(*_cells(logit_prediction("logits"), label),
                                 F.avg(logit_log_loss("logits", label)).alias("loss"))


def prediction_metrics(scored: DataFrame, keys) -> DataFrame:
    """Metrics of (label, prediction) rows per group, with the number of
    positive rows to judge them by."""
    counts = scored.groupBy(*keys).agg(*_cells(F.col("prediction"), F.col("label")))
    return with_rates(counts).withColumn("positives", F.col("tp") + F.col("fn"))


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def with_rates(df: DataFrame) -> DataFrame:
    """accuracy, precision, recall and F1 from confusion counts; an
    undefined ratio is 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return df.select(
        "*",
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def classification_metrics(labelled: DataFrame) -> DataFrame:
    """Metrics of each model's final (latest) checkpoint."""
    last = labelled.groupBy("model").agg(F.max("checkpoint").alias("checkpoint"))
    final = labelled.join(last, ["model", "checkpoint"], "left_semi")
    return with_rates(_confusion(final, ["model"])).select(
        "model", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def log_loss(labelled: DataFrame) -> DataFrame:
    """Mean cross-entropy per model and checkpoint."""
    return _confusion(labelled, ["model", "checkpoint"]).select("model", "checkpoint", "n", "loss")


def evaluate_models(labelled: DataFrame) -> DataFrame:
    """Metrics per model and checkpoint, marking the best-F1 and the
    lowest-loss checkpoint of each model (ties to the earlier one). The
    windows run over the small aggregated table only."""
    m = with_rates(_confusion(labelled, ["model", "checkpoint"]))
    by_f1 = Window.partitionBy("model").orderBy(F.col("f1").desc(), F.col("checkpoint").asc())
    by_loss = Window.partitionBy("model").orderBy(F.col("loss").asc(), F.col("checkpoint").asc())
    return m.select(
        "model", "checkpoint", "n", "accuracy", "precision", "recall", "f1", "loss",
        (F.row_number().over(by_f1) == 1).alias("best_f1"),
        (F.row_number().over(by_loss) == 1).alias("lowest_loss"),
    )
