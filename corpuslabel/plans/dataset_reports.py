"""Reports and jobs over the labelled preprints and the weak-negative works.

Each function takes a session and the folder holding the input tables.
Jobs that write (training splits, pools) use a fresh folder under the
session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslabel.functions import labels as L
from corpuslabel.functions.labels import (
    TOPIC_CATEGORIES, binary_label, first_label, mapped_labels, primary_category,
)
from corpuslabel.operators import checks, corpus, sampling
from corpuslabel.operators.models import topic_labels as topic_label_table
from corpuslabel.plans import datasets, variants
from corpuslabel.session import fresh_dir, materialize
from corpuslabel.sources.tables import read_table

# Parameters of the reported variant: the AI task, a 10% subsample and
# 4:1 undersampling of the train split.
VARIANT_PCT, VARIANT_RATIO = 10, 4
VARIANT = variants.VariantSpec("AI Undersample 4-to-1 with 10-pct Subsample", "ai", VARIANT_PCT, VARIANT_RATIO)
WEAK_NEG_PCT, POOL_SIZE, MINE_SAMPLE_PCT = 10, 20, 50
SAMPLE_N, APPROX_PCT = 100, 10
CAPS = {"train": 1000, "validation": 200, "test": None}

# Reference SQL (DuckDB) of the reports that SQL can state exactly.
_PARSED = """list_filter(list_transform(string_split(categories, ' '),
                 lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '')"""

PARSE_CATEGORIES_SQL = f"""
SELECT id, {_PARSED} AS categories, ({_PARSED})[1] AS "primary" FROM preprints
"""

TOPIC_LABELS_SQL = f"""
SELECT id,
  CAST(coalesce(list_has_any({_PARSED}, ['cs.AI','cs.CL','cs.CV','cs.LG','cs.MA','cs.RO','stat.ML']), false) AS INTEGER) AS ai,
  CAST(coalesce(list_has_any({_PARSED}, ['cs.CV']), false) AS INTEGER) AS cv,
  CAST(coalesce(list_has_any({_PARSED}, ['cs.CL']), false) AS INTEGER) AS nlp,
  CAST(coalesce(list_has_any({_PARSED}, ['cs.RO']), false) AS INTEGER) AS ro,
  CAST(coalesce(list_has_any({_PARSED}, ['cs.CR']), false) AS INTEGER) AS cyber
FROM preprints
"""

DEDUPE_BY_ID_SQL = """
SELECT id, created, updated, title, abstract, categories FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST,
         title DESC NULLS LAST, created DESC NULLS LAST, abstract DESC NULLS LAST,
         categories DESC NULLS LAST) AS rn
  FROM preprints) WHERE rn = 1
"""

NEGATIVE_FRAME_SQL = """
SELECT DISTINCT id FROM (
  SELECT id, unnest(concepts) AS c FROM works
  WHERE publication_year >= 2010 AND (is_paratext IS NULL OR is_paratext = 'false')
    AND type IS NOT NULL
    AND type NOT IN ('dataset', 'grant', 'posted-content', 'reference-entry', 'standard'))
WHERE c.id IN (SELECT id FROM concepts WHERE level = 0 AND display_name IN (
  'Art', 'Biology', 'Business', 'Chemistry', 'Economics', 'Environmental science', 'Geography',
  'Geology', 'History', 'Materials science', 'Medicine', 'Philosophy', 'Political science',
  'Psychology', 'Sociology'))
"""


def _preprints(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "preprints")


def check_source_quality(spark: SparkSession, base: str) -> DataFrame:
    """Violations per rule of the labelled source."""
    return checks.check_source_quality(_preprints(spark, base))


def parse_categories(spark: SparkSession, base: str) -> DataFrame:
    """Ordered category lists and primary category of every preprint."""
    return datasets.preprint_categories(_preprints(spark, base))


def topic_labels(spark: SparkSession, base: str) -> DataFrame:
    """Binary labels of every preprint for the five topic tasks."""
    return topic_label_table(_preprints(spark, base)).select("id", "ai", "cv", "nlp", "ro", "cyber")


def multi_label(spark: SparkSession, base: str) -> DataFrame:
    """Topic label names of every preprint and the first one."""
    labels = mapped_labels(L.parse_categories("categories"))
    return _preprints(spark, base).select(
        "id", labels.alias("labels"), first_label(labels).alias("first_label"))


def label_index(spark: SparkSession, base: str) -> DataFrame:
    """Distinct first-label names numbered from 0, ``False`` first."""
    labels = _preprints(spark, base).select(
        first_label(mapped_labels(L.parse_categories("categories"))).alias("label")).distinct()
    order = Window.orderBy(F.when(F.col("label") == "False", 0).otherwise(1), F.col("label"))
    return labels.select("label", (F.row_number().over(order) - 1).cast("int").alias("label_id"))


def dedupe_by_id(spark: SparkSession, base: str) -> DataFrame:
    """One preprint row per id, the latest updated."""
    return corpus.dedupe_by_id(_preprints(spark, base))


def prepare_corpus(spark: SparkSession, base: str) -> DataFrame:
    """The prepared corpus: cleaned, filtered, parsed."""
    return corpus.prepare_corpus(_preprints(spark, base))


def _split(spark: SparkSession, base: str) -> DataFrame:
    prepared = corpus.prepare_corpus(_preprints(spark, base)).select(
        "id", "categories", primary_category("categories").alias("stratum"))
    return materialize(sampling.stratified_split(materialize(prepared)))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """70/15/15 split of the prepared corpus by primary category."""
    return _split(spark, base).select("id", "stratum", "split")


def subsample_fraction(spark: SparkSession, base: str) -> DataFrame:
    """A 10% sample of every split."""
    return sampling.subsample_fraction(_split(spark, base), VARIANT_PCT).select("id", "split")


def undersample_majority(spark: SparkSession, base: str) -> DataFrame:
    """The AI train split balanced 4:1."""
    train = _split(spark, base).filter(F.col("split") == "train").select(
        "id", binary_label("categories", TOPIC_CATEGORIES["ai"]).alias("label"))
    return sampling.undersample_majority(train, VARIANT_RATIO).select("id", "label")


def seeded_shuffle(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible order of the prepared corpus."""
    prepared = corpus.prepare_corpus(_preprints(spark, base))
    return sampling.seeded_shuffle(prepared.select("id")).select("id", "position")


def cap_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each split capped at its own maximum number of rows."""
    split = _split(spark, base).select("id", "split")
    positioned = materialize(sampling.seeded_shuffle(split))
    return sampling.cap_rows(positioned, CAPS).select("split", "id")


def training_set(spark: SparkSession, base: str) -> datasets.TrainingSet:
    """The stored training set with its quality report and quarantine."""
    return datasets.build_training_set(spark, _preprints(spark, base), fresh_dir(spark, "training-set"))


def build_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Validated, cleaned, stratified splits written partitioned by split."""
    return training_set(spark, base).splits


def dataset_variant(spark: SparkSession, splits: DataFrame) -> DataFrame:
    """The AI variant of stored splits: 10% subsample, then 4:1 undersampling of train."""
    built = variants.build_variants(spark, splits, [VARIANT], fresh_dir(spark, "variant"),
                                    need_both_labels=False)
    if built.failed:
        raise checks.CheckFailed(f"variant not built: {built.failed}")
    return built.examples.drop("variant")


def _catalogue(spark: SparkSession, base: str) -> variants.Variants:
    return variants.build_variants(
        spark, training_set(spark, base).splits, variants.catalogue(), fresh_dir(spark, "variants"),
        _works(spark, base), negative_frame(spark, base))


def build_variant_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """All 55 binary variants of the training set, written by variant and split."""
    return _catalogue(spark, base).examples


def check_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Size, positives and positive share of every variant's splits beside the
    splits they come from; a wrong size or class share fails the job."""
    return _catalogue(spark, base).report


def build_dataset_variant(spark: SparkSession, base: str) -> DataFrame:
    """The AI variant: 10% subsample, then 4:1 undersampling of train."""
    return dataset_variant(spark, build_training_set(spark, base))


def build_multilabel_variant(spark: SparkSession, base: str) -> DataFrame:
    """Every example with all its topic label names."""
    return datasets.multilabel_variant(training_set(spark, base).splits)


def attach_metadata(spark: SparkSession, base: str) -> DataFrame:
    """The variant's examples with the year of their source row."""
    ts = training_set(spark, base)
    variant = dataset_variant(spark, ts.splits)
    return variant.join(ts.prepared.select("id", "year"), "id", "left").select(
        "split", "id", "label", "year")


def _works(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "works")


def sample_n(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 100 distinct works, drawn reproducibly."""
    return sampling.sample_n(_works(spark, base).select("id"), SAMPLE_N)


def negative_frame(spark: SparkSession, base: str) -> DataFrame:
    """Sampling frame of weak negatives."""
    return datasets.negative_frame(_works(spark, base), read_table(spark, base, "concepts"))


def sample_approx(spark: SparkSession, base: str) -> DataFrame:
    """About 10% of the weak-negative frame, each id drawn independently."""
    return sampling.sample_approx(negative_frame(spark, base), APPROX_PCT)


def weak_negative_pool(spark: SparkSession, base: str) -> DataFrame:
    """Exactly 20 cleaned weak negatives from the frame."""
    return datasets.weak_negative_pool(_works(spark, base), negative_frame(spark, base), POOL_SIZE)


def _mined(spark: SparkSession, base: str):
    return datasets.mine_weak_negatives(
        spark, _works(spark, base), read_table(spark, base, "concepts"),
        fresh_dir(spark, "weak-negatives"), sample_pct=MINE_SAMPLE_PCT, pool_size=POOL_SIZE)


def mine_weak_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Frame, 50% approximate sample, fetch, type report, exact pool of 20."""
    return _mined(spark, base).pool


def weak_negative_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Work-type counts and shares of the approximate weak-negative sample."""
    return _mined(spark, base).type_counts


def add_weak_negatives(spark: SparkSession, base: str) -> DataFrame:
    """The variant's train examples plus 10% weak negatives."""
    variant = build_dataset_variant(spark, base)
    train = variant.filter(F.col("split") == "train").select("id", "text", "label")
    pool = weak_negative_pool(spark, base)
    return sampling.add_weak_negatives(train, pool, WEAK_NEG_PCT)


def quarantined_preprints(spark: SparkSession, base: str) -> DataFrame:
    """Rows kept out of the prepared corpus before cleaning, with the
    reason: failing the presence rules, or an older repeat of an id."""
    return datasets.quarantined_rows(_preprints(spark, base))


def multilabel_split(spark: SparkSession, base: str) -> DataFrame:
    """The prepared corpus split 70/15/15 with all categories of a paper balanced, not only its first."""
    prepared = materialize(corpus.prepare_corpus(_preprints(spark, base)).select("id", "categories"))
    return sampling.multilabel_split(prepared).select("id", "split")


def split_balance(spark: SparkSession, base: str) -> DataFrame:
    """How many papers of each category every split has, by the split that balances all
    categories (``papers``) and by the one that balances first categories (``by_primary``)."""
    prepared = materialize(corpus.prepare_corpus(_preprints(spark, base)).select("id", "categories"))
    rows = [sampling.multilabel_split(prepared).select("categories", "split", F.lit(1).alias("all"), F.lit(0).alias("primary")),
            sampling.stratified_split(prepared.withColumn("stratum", primary_category("categories")))
            .select("categories", "split", F.lit(0), F.lit(1))]
    return (rows[0].union(rows[1]).select(F.explode(F.array_distinct("categories")).alias("category"), "split", "all", "primary")
            .groupBy("category", "split").agg(F.sum("all").alias("papers"), F.sum("primary").alias("by_primary")))


def weighted_weak_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Weak negatives drawn in proportion to how strongly a work belongs to an off-topic field."""
    works = _works(spark, base)
    scores = datasets.off_topic_scores(works, read_table(spark, base, "concepts"))
    frame = materialize(negative_frame(spark, base).join(scores, "id"))
    return sampling.weighted_sample(frame, POOL_SIZE, "score")
