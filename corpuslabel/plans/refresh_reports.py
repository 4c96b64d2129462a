"""Reports and jobs over the predictions tables.

Each function takes a session and the folder holding the input tables and
returns a DataFrame: the intermediate tables of the incremental refresh
(eligible inputs, pending rows, carried and transferred predictions), the
refresh jobs themselves (run in a fresh store under the session's shared
checkpoint folder), their checks and counts, and the model decoding steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.labels import FLAG_COLUMNS, FLAGS
from corpuslabel.operators import checks, corpus, history, incremental, stats
from corpuslabel.plans import refresh
from corpuslabel.session import fresh_dir, materialize
from corpuslabel.sources.descriptions import list_column_descriptions
from corpuslabel.sources.store import TableStore
from corpuslabel.sources.tables import read_table

PRIMARY_COLUMNS = ["merged_id", "year", *FLAG_COLUMNS, "legacy_id"]

# Reference SQL (DuckDB) of the reports that SQL can state exactly.
COMPOSE_TEXT_SQL = """
SELECT merged_id,
       coalesce(title_english, '') || '. ' || coalesce(abstract_english, '') AS text_fill,
       CASE WHEN abstract_english IS NULL THEN title_english
            WHEN title_english IS NULL THEN abstract_english
            ELSE title_english || '. ' || abstract_english END AS text_fallback
FROM merged_papers
"""

DECODE_LOGITS_SQL = """
SELECT id, model,
       CAST(CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       1.0 / (1.0 + exp(-abs(CAST(logits[2] AS DOUBLE) - CAST(logits[1] AS DOUBLE)))) AS probability
FROM (UNPIVOT model_logits ON ai, cyber, nlp, cv, ro INTO NAME model VALUE logits)
"""

PROJECT_WORKS_SQL = """
SELECT id, title, abstract, CAST(year(publication_date) AS BIGINT) AS year FROM works
"""

DISTINCT_WORKS_SQL = "SELECT DISTINCT * FROM works"

WORK_TYPE_COUNTS_SQL = """
SELECT type, CAST(count(*) AS BIGINT) AS n,
       count(*) / (SELECT count(*) FROM works) AS share
FROM works GROUP BY type
"""

SECONDARY_COLUMNS = ["orig_id", "year", *FLAG_COLUMNS]


class Inputs:
    """Lazy access to the named input tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)


# ---------------------------------------------------------------------------
# Primary corpus
# ---------------------------------------------------------------------------


def _primary_parts(t: Inputs, reused: bool = True):
    """Eligible and pending primary rows. When several branches read them
    (``reused``), both are stored once so the text is cleaned once."""
    keep = materialize if reused else (lambda df: df)
    eligible = keep(incremental.with_keys(
        corpus.eligible_primary(t.merged_papers), "title_english", "abstract_english"))
    pending = keep(incremental.pending_inputs(eligible, t.paper_state))
    return eligible, pending


def compose_text(spark: SparkSession, base: str) -> DataFrame:
    """Title and abstract joined under the fill and fallback policies."""
    p = read_table(spark, base, "merged_papers", ["merged_id", "title_english", "abstract_english"])
    return p.select(
        "merged_id",
        corpus.compose_fill("title_english", "abstract_english").alias("text_fill"),
        corpus.compose_fallback("title_english", "abstract_english").alias("text_fallback"),
    )


def eligible_primary(spark: SparkSession, base: str) -> DataFrame:
    """Merged papers fit for classification, with their cleaned text."""
    return corpus.eligible_primary(Inputs(spark, base).merged_papers)


def pending_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Eligible papers that are new or whose cleaned text changed."""
    return _primary_parts(Inputs(spark, base), reused=False)[1]


def carry_forward(spark: SparkSession, base: str) -> DataFrame:
    """Last run's predictions for eligible papers with unchanged text."""
    t = Inputs(spark, base)
    eligible, pending = _primary_parts(t)
    return incremental.carry_forward(eligible, t.paper_state, pending)


def _new_primary(t: Inputs, pending: DataFrame) -> DataFrame:
    scored = incremental.score_pending(pending, t.model_logits)
    return incremental.assemble_predictions(pending, scored)


def assemble_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Pending papers scored by the five models, one wide flag row each."""
    t = Inputs(spark, base)
    return _new_primary(t, _primary_parts(t)[1])


def score_all_models(spark: SparkSession, base: str) -> DataFrame:
    """Pending papers scored by all five models in one pass, each model's
    output checked to cover exactly the pending ids."""
    t = Inputs(spark, base)
    pending = _primary_parts(t)[1]
    scored = incremental.score_pending(pending, t.model_logits)
    checks.require(refresh.check_model_outputs(scored, pending), "model output id check")
    return scored


def merge_primary(spark: SparkSession, base: str) -> DataFrame:
    """New predictions united with carried ones."""
    t = Inputs(spark, base)
    eligible, pending = _primary_parts(t)
    carried = incremental.carry_forward(eligible, t.paper_state, pending)
    return incremental.merge_primary(_new_primary(t, pending), carried)


def build_state(spark: SparkSession, base: str) -> DataFrame:
    """The next primary state: merged predictions with current raw text."""
    t = Inputs(spark, base)
    eligible, pending = _primary_parts(t)
    carried = incremental.carry_forward(eligible, t.paper_state, pending)
    merged = incremental.merge_primary(_new_primary(t, pending), carried)
    return incremental.build_state(merged, eligible.drop("title_key", "abstract_key"))


def decode_logits(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class and its probability per id and model."""
    return incremental.decode_long(Inputs(spark, base).model_logits)


def annotate_records(spark: SparkSession, base: str) -> DataFrame:
    """Eligible papers annotated with the AI model's label name and score,
    written to a fresh folder (an existing output is refused) and read back."""
    from corpuslabel.operators.models import annotate_records as annotate
    t = Inputs(spark, base)
    out = fresh_dir(spark, "annotated")
    annotate(corpus.eligible_primary(t.merged_papers), t.model_logits, out)
    return spark.read.parquet(out)


def _run_primary(spark: SparkSession, base: str, **kwargs):
    t = Inputs(spark, base)
    store = TableStore(spark, fresh_dir(spark, "primary-refresh"))
    return refresh.refresh_primary(
        spark, t.merged_papers, refresh.logits_scorer(t.model_logits), store,
        dt.date.today(), **kwargs)


def refresh_primary(spark: SparkSession, base: str) -> DataFrame:
    """Incremental refresh from the stored state; the published table."""
    res = _run_primary(spark, base, state=Inputs(spark, base).paper_state)
    return res.published.select(*PRIMARY_COLUMNS)


def refresh_primary_first_run(spark: SparkSession, base: str) -> DataFrame:
    """First refresh with no state: every eligible paper is scored."""
    return _run_primary(spark, base, bootstrap=True).published.select(*PRIMARY_COLUMNS)


def refresh_primary_full_rescore(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh ignoring the state (after a model change)."""
    res = _run_primary(spark, base, state=Inputs(spark, base).paper_state, full_refresh=True)
    return res.published.select(*PRIMARY_COLUMNS)


def refresh_primary_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Two successive refreshes; the second finds nothing to score."""
    t = Inputs(spark, base)
    store = TableStore(spark, fresh_dir(spark, "primary-refresh"))
    scorer = refresh.logits_scorer(t.model_logits)
    today = dt.date.today()
    refresh.refresh_primary(spark, t.merged_papers, scorer, store, today, state=t.paper_state)
    second = refresh.refresh_primary(spark, t.merged_papers, scorer, store, today)
    return second.published.select(*PRIMARY_COLUMNS)


def refresh_primary_counts(spark: SparkSession, base: str) -> DataFrame:
    """What a primary refresh did, one row per measure."""
    t = Inputs(spark, base)
    state = t.paper_state
    eligible, pending = _primary_parts(t)
    carried = incremental.carry_forward(eligible, state, pending)
    published = incremental.merge_primary(_new_primary(t, pending), carried)
    state_ids = state.select(F.col("merged_id").alias("id"))
    new = pending.join(state_ids, "id", "left_anti")
    changed = pending.join(state_ids, "id", "left_semi")
    dropped = state.select("merged_id").join(published.select("merged_id"), "merged_id", "left_anti")
    return _counts([
        ("eligible", eligible), ("pending", pending), ("new", new), ("changed", changed),
        ("carried", carried), ("dropped", dropped), ("published", published),
    ])


def _counts(parts) -> DataFrame:
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(
            F.lit(name).alias("measure"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def prediction_changes(spark: SparkSession, base: str) -> DataFrame:
    """Change feed of a primary refresh: rows added, changed or removed since
    the last run. Deleting its ids from the old table and inserting its added and
    changed rows gives the new one."""
    return incremental.table_changes(
        Inputs(spark, base).paper_state.select(*PRIMARY_COLUMNS), merge_primary(spark, base), "merged_id")


def prediction_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of validity of the published predictions over three snapshots: the previous
    run, this run, and a rescore of all papers a month later."""
    store = TableStore(spark, fresh_dir(spark, "prediction-history"))
    for date, published in ((dt.date(2024, 1, 1), Inputs(spark, base).paper_state.select(*PRIMARY_COLUMNS)),
                            (dt.date(2024, 2, 1), merge_primary(spark, base)),
                            (dt.date(2024, 3, 1), refresh_primary_full_rescore(spark, base))):
        store.snapshot("predictions", published, date)
    return history.validity_periods(store.snapshots("predictions"), "merged_id")


def topic_trends(spark: SparkSession, base: str) -> DataFrame:
    """Publications per year and topic over both corpora. A source record linked
    to a published paper counts as that paper."""
    t = Inputs(spark, base)
    primary = _run_primary(spark, base, state=t.paper_state)
    secondary = _run_secondary(spark, base, primary.published, t.work_state, bootstrap=False,
                               primary_eligible=primary.eligible).published
    same = t.source_links.filter(F.col("dataset") == "openalex").join(
        primary.published.select("merged_id"), "merged_id", "left_semi").select("orig_id")
    rest = secondary.join(same, "orig_id", "left_anti")
    return stats.yearly_shares(
        primary.published.select("year", *FLAGS).unionByName(rest.select("year", *FLAGS)), FLAGS)


def document_prediction_columns(spark: SparkSession, base: str) -> DataFrame:
    """Column descriptions of the published primary predictions, read back
    from the stored table's schema."""
    res = _run_primary(spark, base, state=Inputs(spark, base).paper_state)
    stored = spark.read.parquet(res.snapshot_path)
    if stored.schema != res.published.schema:
        raise checks.CheckFailed("snapshot schema differs from production")
    return list_column_descriptions(spark, res.published)


# ---------------------------------------------------------------------------
# Secondary corpus
# ---------------------------------------------------------------------------


def project_works(spark: SparkSession, base: str) -> DataFrame:
    """Works projected to id, title, abstract and publication year."""
    return corpus.project_works(Inputs(spark, base).works)


def distinct_works(spark: SparkSession, base: str) -> DataFrame:
    """Works with whole-row duplicates removed."""
    return Inputs(spark, base).works.distinct()


def work_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each work type."""
    return corpus.value_counts(Inputs(spark, base).works.select("type"), "type")


def eligible_secondary(spark: SparkSession, base: str) -> DataFrame:
    """Works with a present English field, text composed by language."""
    t = Inputs(spark, base)
    return corpus.eligible_secondary(t.works, t.work_languages)


def _transferred(t: Inputs, works: DataFrame) -> DataFrame:
    return incremental.transfer_predictions(
        t.paper_state, corpus.eligible_primary(t.merged_papers), t.source_links, works, t.work_languages)


def transfer_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Primary predictions reused for linked works with matching text."""
    t = Inputs(spark, base)
    return _transferred(t, corpus.project_works(t.works))


def _secondary_parts(t: Inputs, reused: bool = True):
    """Eligible, transferred and pending secondary rows and the previous state
    with its text keys. Eligible rows are stored, since transfers read them
    too, several times; the others only when several branches do."""
    keep = materialize if reused else (lambda df: df)
    eligible = materialize(incremental.with_keys(
        corpus.eligible_secondary(t.works, t.work_languages), "title", "abstract"))
    linkable = materialize(incremental.rows_of_eligible(corpus.project_works(t.works), eligible))
    transferred = keep(_transferred(t, linkable))
    state = keep(incremental.with_keys(t.work_state, "title", "abstract"))
    pending = keep(incremental.pending_inputs_linked(eligible, state, transferred))
    return eligible, transferred, pending, state


def pending_inputs_linked(spark: SparkSession, base: str) -> DataFrame:
    """Works that are new or changed and receive no transferred prediction."""
    return _secondary_parts(Inputs(spark, base), reused=False)[2]


def merge_secondary(spark: SparkSession, base: str) -> DataFrame:
    """New, transferred and carried secondary predictions united."""
    t = Inputs(spark, base)
    eligible, transferred, pending, state = _secondary_parts(t)
    scored = incremental.score_pending(pending.select("id").distinct(), t.model_logits)
    return incremental.merge_secondary(
        scored, pending, corpus.project_works(t.works), transferred, eligible, state)


def refresh_secondary_counts(spark: SparkSession, base: str) -> DataFrame:
    """What a secondary refresh did, one row per measure."""
    t = Inputs(spark, base)
    eligible, transferred, pending, state = _secondary_parts(t)
    scored = incremental.score_pending(pending.select("id").distinct(), t.model_logits)
    published = incremental.merge_secondary(
        scored, pending, corpus.project_works(t.works), transferred, eligible, state)
    moved = transferred.join(eligible.select("orig_id").distinct(), "orig_id", "left_semi")
    carried = incremental.carried_secondary(eligible, state, pending, transferred).distinct()
    dropped = t.work_state.select("orig_id").join(published.select("orig_id"), "orig_id", "left_anti")
    return _counts([
        ("eligible", eligible), ("pending", pending), ("transferred", moved),
        ("carried", carried), ("dropped", dropped), ("published", published),
    ])


def _run_secondary(spark: SparkSession, base: str, primary_predictions: DataFrame,
                   state: DataFrame | None, bootstrap: bool, primary_eligible=None):
    t = Inputs(spark, base)
    store = TableStore(spark, fresh_dir(spark, "secondary-refresh"))
    return refresh.refresh_secondary(
        spark, t.works, t.work_languages, t.source_links, primary_predictions, t.merged_papers,
        refresh.logits_scorer(t.model_logits), store, dt.date.today(), state=state,
        bootstrap=bootstrap, primary_eligible=primary_eligible)


def refresh_secondary(spark: SparkSession, base: str) -> DataFrame:
    """Primary refresh, then the secondary refresh reusing its output."""
    t = Inputs(spark, base)
    primary = _run_primary(spark, base, state=t.paper_state)
    res = _run_secondary(spark, base, primary.published, t.work_state, bootstrap=False,
                         primary_eligible=primary.eligible)
    return res.published.select(*SECONDARY_COLUMNS)


def refresh_secondary_first_run(spark: SparkSession, base: str) -> DataFrame:
    """First secondary refresh with no secondary state."""
    t = Inputs(spark, base)
    res = _run_secondary(spark, base, t.paper_state, None, bootstrap=True)
    return res.published.select(*SECONDARY_COLUMNS)


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def check_ids_match(spark: SparkSession, base: str) -> DataFrame:
    """Merged predictions against eligible inputs, for both corpora."""
    t = Inputs(spark, base)
    eligible, pending = _primary_parts(t)
    carried = incremental.carry_forward(eligible, t.paper_state, pending)
    merged = incremental.merge_primary(_new_primary(t, pending), carried)
    primary = checks.check_ids_match(merged, "merged_id", eligible, "merged_id")
    s_eligible, transferred, s_pending, s_state = _secondary_parts(t)
    scored = incremental.score_pending(s_pending.select("id").distinct(), t.model_logits)
    s_merged = incremental.merge_secondary(
        scored, s_pending, corpus.project_works(t.works), transferred, s_eligible, s_state)
    secondary = checks.check_ids_match(s_merged, "orig_id", s_eligible, "orig_id")
    cols = ["pair", "n_joined", "n_a", "n_b", "n_distinct_a", "passed"]
    return primary.withColumn("pair", F.lit("primary")).select(*cols).unionByName(
        secondary.withColumn("pair", F.lit("secondary")).select(*cols))


def check_delta_size(spark: SparkSession, base: str) -> DataFrame:
    """Changed set against previous state size, for both corpora."""
    t = Inputs(spark, base)
    primary = checks.check_delta_size(_primary_parts(t)[1], t.paper_state)
    secondary = checks.check_delta_size(_secondary_parts(t)[2], t.work_state)
    cols = ["pair", "n_pending", "n_state", "passed"]
    return primary.withColumn("pair", F.lit("primary")).select(*cols).unionByName(
        secondary.withColumn("pair", F.lit("secondary")).select(*cols))


def refresh_secondary_rerun(spark: SparkSession, base: str) -> DataFrame:
    """Primary refresh, then two secondary refreshes on unchanged works; the
    second finds nothing to score and publishes the same table."""
    t = Inputs(spark, base)
    primary = _run_primary(spark, base, state=t.paper_state)
    store = TableStore(spark, fresh_dir(spark, "secondary-refresh"))
    scorer = refresh.logits_scorer(t.model_logits)
    args = (spark, t.works, t.work_languages, t.source_links, primary.published, t.merged_papers,
            scorer, store, dt.date.today())
    refresh.refresh_secondary(*args, state=t.work_state, primary_eligible=primary.eligible)
    second = refresh.refresh_secondary(*args, primary_eligible=primary.eligible)
    return second.published.select(*SECONDARY_COLUMNS)
