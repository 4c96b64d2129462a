"""Choosing a model's checkpoint and cut-off, and saying how sure the choice is."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslabel.functions.labels import TOPIC_CATEGORIES, logit_prediction
from corpuslabel.operators.models import topic_labels
from corpuslabel.operators.stats import running_totals


def with_any_label(logits: DataFrame, preprints: DataFrame) -> DataFrame:
    """Checkpoint logits with ``label``: 1 if any row of the paper has the model's topic, else 0."""
    topics = topic_labels(preprints).unpivot("id", list(TOPIC_CATEGORIES), "model", "label")
    positive = topics.filter("label = 1").distinct()
    return logits.join(positive, ["id", "model"], "left").withColumn("label", F.coalesce("label", F.lit(0)))


def best_cutoffs(labelled: DataFrame) -> DataFrame:
    """For each model and checkpoint the score (logit 1 less logit 0) from which on class 1 should
    be predicted to reach the highest F1, with that F1, and the average precision over all cut-offs.

    Equal scores stay together; of equally good cut-offs the greatest counts. Without positives
    only their number is known. Scores are summed up in ranges, so a model's rows may fill many
    partitions."""
    keys = ["model", "checkpoint"]
    score = F.col("logits")[1].cast("double") - F.col("logits")[0].cast("double")
    scores = (labelled.groupBy(*keys, (-score).alias("below")).agg(F.count("*").alias("n"), F.sum("label").alias("positive")))
    at = running_totals(scores, keys, "below", ["n", "positive"])
    tp, all_positive = F.col("positive_so_far"), F.col("positive_total")
    rates = at.select(*keys, all_positive.alias("positives"), (-F.col("below")).alias("cutoff"),
                      (tp / F.col("n_so_far")).alias("precision"), F.try_divide(tp, all_positive).alias("recall"),
                      (2 * tp / (F.col("n_so_far") + all_positive)).alias("f1"), F.try_divide("positive", all_positive).alias("gain"))
    best = F.max_by(F.struct("cutoff", "precision", "recall", "f1"), F.struct("f1", "cutoff"))
    chosen = rates.groupBy(*keys, "positives").agg(F.when(F.col("positives") > 0, best).alias("best"),
                                                   F.sum(F.col("precision") * F.col("gain")).alias("average_precision"))
    return chosen.select(*keys, "positives", "best.cutoff", (1 / (1 + F.exp(-F.col("best.cutoff")))).alias("threshold"),
                         "best.precision", "best.recall", "best.f1", "average_precision")


def prediction_matrix(rows: pd.Series) -> tuple[list, np.ndarray, np.ndarray]:
    """The checkpoints, each row's prediction at each of them, and whether it has one."""
    by_row = [{o["checkpoint"]: o["prediction"] for o in row} for row in rows]
    checkpoints = sorted({c for row in by_row for c in row})
    return (checkpoints, np.array([[row.get(c, 0) for c in checkpoints] for row in by_row]),
            np.array([[c in row for c in checkpoints] for row in by_row]))


def f1_of(tp, predicted, positive) -> np.ndarray:
    """F1 from counts; 0 where it is undefined."""
    return np.divide(2 * tp, predicted + positive, out=np.zeros(np.shape(tp)), where=predicted + positive > 0)


def outcomes(labelled: DataFrame) -> DataFrame:
    """Each paper's label and ``outcomes``, its predictions by checkpoint, for every model."""
    prediction = F.struct("checkpoint", logit_prediction("logits").alias("prediction"))
    return labelled.groupBy("model", "id").agg(F.max("label").alias("label"), F.array_sort(F.collect_set(prediction)).alias("outcomes"))


def checkpoint_confidence(labelled: DataFrame, resamples: int = 10_000, seed: int = 0) -> DataFrame:
    """F1 of each checkpoint with its 95 percent interval, and the share of resamples of the papers
    in which it is its model's best, ties to the earlier one.

    Papers that have the same label and the same prediction at every checkpoint are alike. So it
    is enough to count each kind and to draw those counts: an exact bootstrap whose cost does not
    depend on the number of papers. There are at most two to the power of the checkpoints + 1 kinds."""
    kinds = outcomes(labelled).groupBy("model", "label", "outcomes").agg(F.count("*").alias("n"))

    def resampled(rows: pd.DataFrame) -> pd.DataFrame:
        order = sorted(range(len(rows)), key=lambda i: (rows["label"][i], [(o["checkpoint"], o["prediction"]) for o in rows["outcomes"][i]]))
        checkpoints, predicted, present = prediction_matrix(rows["outcomes"][order])
        positive = present * rows["label"].to_numpy()[order, None]
        counts, model = rows["n"].to_numpy()[order], rows["model"][0]
        draws = np.random.default_rng([seed, crc32(model.encode())]).multinomial(counts.sum(), counts / counts.sum(), resamples)
        f1 = lambda n: f1_of(n @ (predicted * positive), n @ predicted, n @ positive)
        drawn = f1(draws)
        low, high = np.quantile(drawn, [0.025, 0.975], axis=0, method="inverted_cdf")
        best = np.bincount(drawn.argmax(axis=1), minlength=len(checkpoints)) / resamples
        return pd.DataFrame({"model": model, "checkpoint": checkpoints, "f1": f1(counts), "f1_low": low, "f1_high": high, "best_share": best})

    return kinds.groupBy("model").applyInPandas(
        resampled, "model string, checkpoint long, f1 double, f1_low double, f1_high double, best_share double")


def joint_labels(papers: DataFrame, rounds: int = 200) -> tuple[DataFrame, DataFrame]:
    """Labels on which a model's checkpoints agree best, and how reliable each checkpoint is, without
    any true label.

    Expectation-maximisation in turn guesses each paper's label from the checkpoints' hit rates and
    those rates from the guesses. Papers with the same predictions have the same guess, so it runs
    on the number of papers of each kind. ``papers`` comes from :func:`outcomes`.

    Returns ``(id, model, label, probability)``, where probability is that of label 1, and
    ``(model, checkpoint, positive_share, sensitivity, specificity)``."""
    kinds = papers.groupBy("model", "outcomes").agg(F.count("*").alias("n"))

    def fitted(rows: pd.DataFrame) -> tuple:
        order = sorted(range(len(rows)), key=lambda i: [(o["checkpoint"], o["prediction"]) for o in rows["outcomes"][i]])
        rows = rows.iloc[order].reset_index(drop=True)
        checkpoints, predicted, present = prediction_matrix(rows["outcomes"])
        n, guess = rows["n"].to_numpy(), (predicted.sum(axis=1) + 0.5) / (present.sum(axis=1) + 1)
        for _ in range(rounds):
            # One made-up paper of each label and outcome keeps rates away from 0 and 1.
            share = (n @ guess + 1) / (n.sum() + 2)
            hit = ((n * guess) @ (predicted * present) + 1) / ((n * guess) @ present + 2)
            right = ((n * (1 - guess)) @ ((1 - predicted) * present) + 1) / ((n * (1 - guess)) @ present + 2)
            odds = np.log(share / (1 - share)) + (present * np.where(predicted, np.log(hit / (1 - right)), np.log((1 - hit) / right))).sum(axis=1)
            guess = 1 / (1 + np.exp(-odds))
        return rows, checkpoints, guess, share, hit, right

    def guesses(rows: pd.DataFrame) -> pd.DataFrame:
        rows, _, guess, *_ = fitted(rows)
        return rows[["model", "outcomes"]].assign(probability=guess)

    def rates(rows: pd.DataFrame) -> pd.DataFrame:
        _, checkpoints, _, share, hit, right = fitted(rows)
        return pd.DataFrame({"model": rows["model"][0], "checkpoint": checkpoints, "positive_share": share, "sensitivity": hit, "specificity": right})

    kind = papers.schema["outcomes"].dataType.simpleString()
    known = kinds.groupBy("model").applyInPandas(guesses, f"model string, outcomes {kind}, probability double")
    labels = papers.join(known, ["model", "outcomes"]).select("id", "model", (F.col("probability") > 0.5).cast("int").alias("label"), "probability")
    return labels, kinds.groupBy("model").applyInPandas(
        rates, "model string, checkpoint long, positive_share double, sensitivity double, specificity double")
