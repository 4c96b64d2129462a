"""Incremental refresh of the published predictions.

``refresh_primary`` keeps the merged-paper predictions current: it selects
the eligible papers, finds the ones that are new or whose cleaned text
changed since the last run, scores only those, carries the rest forward from
the state, checks the result and publishes it with a dated snapshot and
column descriptions, then writes the next state.

``refresh_secondary`` does the same for source works, and first reuses the
fresh primary predictions for works linked to a merged paper with matching
text, so only the remainder is scored.

Every intermediate that a check inspects is written to the store and read
back, so what is checked is exactly what gets published, and a lost
executor never forces recomputing the upstream plan. A failed check raises
:class:`CheckFailed` before anything is published: production, snapshot and
state keep their previous versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.labels import MODELS
from corpuslabel.operators import checks, corpus, incremental
from corpuslabel.sources.descriptions import (
    PRIMARY_PREDICTION_DESCRIPTIONS, SECONDARY_PREDICTION_DESCRIPTIONS, document_columns,
)
from corpuslabel.sources.store import TableStore


def logits_scorer(logits: DataFrame):
    """A scorer that reads each id's stored logit pairs per model.

    Scorers take the pending rows (``id``, ``text``, ...) and return one row
    per scored id with ``<model>_prediction`` and ``<model>_probability``."""
    def score(pending: DataFrame) -> DataFrame:
        return incremental.score_pending(pending, logits)
    return score


def check_model_outputs(scored: DataFrame, pending: DataFrame, models=MODELS) -> DataFrame:
    """Per model, do its scores cover exactly the pending ids, with no NULL
    or repeat? One row per model with the id-match counts."""
    counts = scored.groupBy("id").agg(*[F.count(f"{m}_prediction").alias(m) for m in models])
    expected = pending.groupBy("id").agg(F.count(F.lit(1)).alias("n_b")).withColumnRenamed("id", "b_id")
    known = F.coalesce("id", "b_id").isNotNull()
    n_b = F.coalesce("n_b", F.lit(0))

    def totals(model):
        n_a = F.coalesce(F.col(model), F.lit(0))
        joined = F.when((n_a > 0) & (n_b > 0), n_a * n_b).otherwise(n_a + n_b)
        return F.struct(F.lit(model).alias("model"), F.sum(joined).alias("n_joined"),
                        F.sum(F.when(known, n_a)).alias("n_a"), F.sum(F.when(known, n_b)).alias("n_b"),
                        F.count_if(known & (n_a > 0)).alias("n_distinct_a"))

    joined = counts.join(expected, F.col("id") == F.col("b_id"), "full")
    per_model = joined.agg(F.array(*[totals(m) for m in models]).alias("m")).select(F.inline("m")).fillna(0)
    return per_model.withColumn("passed", checks.same_ids())


@dataclass
class RefreshResult:
    published: DataFrame
    state: DataFrame
    eligible: DataFrame
    pending: DataFrame
    new: DataFrame
    carried: DataFrame
    snapshot_path: str
    transferred: DataFrame | None = None
    checks: dict = field(default_factory=dict)


def refresh_primary(
    spark: SparkSession, papers: DataFrame, scorer, store: TableStore, run_date: dt.date,
    state: DataFrame | None = None, bootstrap: bool = False, full_refresh: bool = False,
    min_year: int = corpus.MIN_YEAR,
) -> RefreshResult:
    """Refresh the primary predictions; see the module docstring.

    ``state`` defaults to the store's current ``state`` table. With
    ``bootstrap`` an absent or empty state is accepted and the strict
    delta-size check is skipped; ``full_refresh`` rescores every eligible
    paper and carries nothing."""
    if state is None:
        state = store.read("state") if store.exists("state") else None
    if state is None:
        if not (bootstrap or full_refresh):
            raise checks.CheckFailed("no previous state; run with bootstrap=True")
        state = spark.createDataFrame([], papers_state_schema())

    eligible = store.write("eligible_inputs", incremental.with_keys(
        corpus.eligible_primary(papers, min_year), "title_english", "abstract_english"))
    if not full_refresh:
        # The previous state's text keys are computed once and stored; both
        # change detection and carrying forward read them.
        state = store.write("state_keys", incremental.with_keys(
            state, "title_english", "abstract_english"))
    if full_refresh:
        pending_plan = eligible.select(F.col("merged_id").alias("id"), "year", "text")
    else:
        pending_plan = incremental.pending_inputs(eligible, state)
    pending = store.write("pending_inputs", pending_plan)

    results = {}
    if not (bootstrap or full_refresh):
        results["delta_size"] = checks.check_delta_size(pending, state)
        checks.require(results["delta_size"], "delta size check")

    scored = store.write("model_scores", scorer(pending))
    results["model_ids"] = check_model_outputs(scored, pending)
    checks.require(results["model_ids"], "model output id check")

    new = incremental.assemble_predictions(pending, scored)
    if full_refresh:
        carried = new.limit(0)
    else:
        carried = incremental.carry_forward(eligible, state, pending)
    staging = store.write("staging_predictions", incremental.merge_primary(new, carried))
    results["merged_ids"] = checks.check_ids_match(staging, "merged_id", eligible, "merged_id")
    checks.require(results["merged_ids"], "merged id check")

    documented = document_columns(staging, PRIMARY_PREDICTION_DESCRIPTIONS)
    published = store.write("predictions", documented)
    snapshot_path = store.snapshot("predictions", documented, run_date)
    next_state = store.write("state", incremental.build_state(
        published, eligible.drop("title_key", "abstract_key")))
    return RefreshResult(published, next_state, eligible, pending, new, carried,
                         snapshot_path, checks=results)


def papers_state_schema() -> str:
    flags = ", ".join(f"{c} boolean" for c in (
        "ai", "cyber", "nlp", "cv", "robotics", "ai_filtered", "cyber_filtered",
        "nlp_filtered", "cv_filtered", "robotics_filtered"))
    return (f"merged_id string, year bigint, {flags}, legacy_id string, "
            "title_english string, abstract_english string")


def works_state_schema() -> str:
    flags = ", ".join(f"{c} boolean" for c in (
        "ai", "cyber", "nlp", "cv", "robotics", "ai_filtered", "cyber_filtered",
        "nlp_filtered", "cv_filtered", "robotics_filtered"))
    return f"orig_id string, {flags}, title string, abstract string, year bigint"


def refresh_secondary(
    spark: SparkSession, works: DataFrame, languages: DataFrame, links: DataFrame,
    primary_predictions: DataFrame, primary_papers: DataFrame, scorer, store: TableStore,
    run_date: dt.date, state: DataFrame | None = None, bootstrap: bool = False,
    pre_clean=None, min_year: int = corpus.MIN_YEAR, dataset: str = "openalex",
    primary_eligible: DataFrame | None = None,
) -> RefreshResult:
    """Refresh the secondary predictions, reusing primary predictions of
    linked works whose text matches; see the module docstring.

    ``primary_eligible`` may pass the eligible table a primary refresh just
    stored (with its text keys), so the merged papers are not cleaned
    again."""
    if state is None:
        state = store.read("state") if store.exists("state") else None
    if state is None:
        if not bootstrap:
            raise checks.CheckFailed("no previous secondary state; run with bootstrap=True")
        state = spark.createDataFrame([], works_state_schema())

    projected = corpus.project_works(works)
    if pre_clean is not None:
        projected = pre_clean(projected)
    # Only works that can be published are cleaned, and each field once.
    eligible = store.write("eligible_inputs", incremental.with_keys(
        corpus.eligible_secondary_projected(projected, languages, min_year), "title", "abstract"))
    projected = store.write("linkable_works", incremental.rows_of_eligible(projected, eligible))
    state = store.write("state_keys", incremental.with_keys(state, "title", "abstract"))
    if primary_eligible is None:
        primary_eligible = corpus.eligible_primary(primary_papers, min_year)
    transferred = store.write("transferred_predictions", incremental.transfer_predictions(
        primary_predictions, primary_eligible, links, projected, languages, dataset))
    pending = store.write("pending_inputs",
                          incremental.pending_inputs_linked(eligible, state, transferred))

    results = {}
    if not bootstrap:
        results["delta_size"] = checks.check_delta_size(pending, state)
        checks.require(results["delta_size"], "delta size check")

    pending_ids = pending.select("id").distinct()
    scored = store.write("model_scores", scorer(pending_ids))
    results["model_ids"] = check_model_outputs(scored, pending_ids)
    checks.require(results["model_ids"], "model output id check")

    merged = incremental.merge_secondary(scored, pending, projected, transferred, eligible, state)
    staging = store.write("staging_predictions", merged)
    results["merged_ids"] = checks.check_ids_match(staging, "orig_id", eligible.select("orig_id"), "orig_id")
    checks.require(results["merged_ids"], "merged id check")

    documented = document_columns(staging, SECONDARY_PREDICTION_DESCRIPTIONS)
    published = store.write("predictions", documented)
    snapshot_path = store.snapshot("predictions", documented, run_date)
    next_state = store.write("state", incremental.build_secondary_state(published, eligible))
    carried = incremental.carried_secondary(eligible, state, pending, transferred)
    return RefreshResult(published, next_state, eligible, pending, scored, carried,
                         snapshot_path, transferred=transferred, checks=results)

