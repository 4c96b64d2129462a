"""Training-set jobs: from labelled preprints to split, labelled,
balanced examples, and from off-topic works to a pool of weak negatives.

``build_training_set`` validates the source, quarantines unusable rows,
prepares the corpus, splits it by primary category and writes the splits
partitioned by ``split``.
``mine_weak_negatives`` builds the weak-negative pool from works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.labels import (
    MULTI_LABEL_MAP, mapped_labels, parse_categories, primary_category,
)
from corpuslabel.functions.text import clean_text_train
from corpuslabel.operators import checks, sampling
from corpuslabel.session import sized
from corpuslabel.operators.corpus import (
    MIN_YEAR, compose_fill, latest_rows, prepare_corpus, presence_ok, repeated_ids, value_counts,
    with_ids,
)

SPLITS = ("train", "validation", "test")

# Broad level-0 concepts whose works serve as weak negatives.
OFF_TOPIC_CONCEPTS = (
    "Art", "Biology", "Business", "Chemistry", "Economics", "Environmental science",
    "Geography", "Geology", "History", "Materials science", "Medicine", "Philosophy",
    "Political science", "Psychology", "Sociology",
)
# Work types never used as weak negatives.
EXCLUDED_WORK_TYPES = ("dataset", "grant", "posted-content", "reference-entry", "standard")


@dataclass
class TrainingSet:
    splits: DataFrame
    quality: DataFrame
    quarantine: DataFrame
    prepared: DataFrame


def quarantined_rows(preprints: DataFrame) -> DataFrame:
    """Rows kept out of the prepared corpus before cleaning: those failing
    the presence rules, and older repeats of an id."""
    ok = presence_ok(preprints)
    failing = preprints.filter(~ok).withColumn("reason", F.lit("presence"))
    rivals = with_ids(preprints.filter(ok), repeated_ids(preprints), "left_semi")
    older = rivals.exceptAll(latest_rows(rivals)).withColumn("reason", F.lit("older_repeat"))
    return failing.unionByName(older)


def build_training_set(spark: SparkSession, preprints: DataFrame, out: str,
                       seed: int = sampling.DEFAULT_SEED, min_year: int = MIN_YEAR) -> TrainingSet:
    """Validate, quarantine, prepare, split and write the training splits
    under ``out`` (``splits/split=...``). Returns the stored tables."""
    quality = checks.check_source_quality(preprints)
    quality.write.mode("errorifexists").parquet(f"{out}/quality")
    quality = spark.read.parquet(f"{out}/quality")
    quarantined_rows(preprints).write.mode("errorifexists").parquet(f"{out}/quarantine")
    prepare_corpus(preprints, min_year).write.mode("errorifexists").parquet(f"{out}/prepared")
    prepared = spark.read.parquet(f"{out}/prepared")
    split = sampling.stratified_split(
        prepared.withColumn("stratum", primary_category("categories")), seed=seed)
    (split.select("id", "title", "abstract", "categories", "text", "year", "split")
     .write.mode("errorifexists").partitionBy("split").parquet(f"{out}/splits"))
    splits = spark.read.parquet(f"{out}/splits")
    n_prepared = prepared.agg(F.count(F.lit(1))).scalar()
    sizes = splits.agg(F.count(F.lit(1)).alias("n_split"), F.count_distinct("id").alias("n_ids"))
    checks.require(sizes.select(
        ((F.col("n_split") == n_prepared) & (F.col("n_ids") == F.col("n_split"))).alias("passed")),
        "split sizes add up to the prepared corpus")
    return TrainingSet(splits.select("id", "title", "abstract", "categories", "text", "year", "split"),
                       quality, spark.read.parquet(f"{out}/quarantine"), prepared)


def multilabel_variant(splits: DataFrame, mapping=None, sample_pct=None) -> DataFrame:
    """Every example, or a percentage of each split, with all its topic label
    names (ordered, repeats kept)."""
    if sample_pct is not None:
        splits = sampling.subsample_fraction(splits, sample_pct)
    mapping = MULTI_LABEL_MAP if mapping is None else mapping
    return splits.select("split", "id", "text", mapped_labels("categories", mapping).alias("labels"))


# ---------------------------------------------------------------------------
# Weak negatives
# ---------------------------------------------------------------------------


def off_topic_concepts(concepts: DataFrame, names=OFF_TOPIC_CONCEPTS) -> DataFrame:
    """Ids of the broad concepts with the given names: concept_id."""
    return sized(concepts.filter((F.col("level") == 0) & F.col("display_name").isin(list(names)))
                 .select(F.col("id").alias("concept_id")))


def off_topic_scores(works: DataFrame, concepts: DataFrame, names=OFF_TOPIC_CONCEPTS) -> DataFrame:
    """``(id, score)``: a work's highest score for an off-topic concept. Tags without a score don't count."""
    tags = works.select("id", F.inline("concepts").alias("concept_id", "score"))
    return (tags.filter("score is not null").join(off_topic_concepts(concepts, names), "concept_id", "left_semi")
            .groupBy("id").agg(F.max("score").alias("score")))


def negative_frame(works: DataFrame, concepts: DataFrame, names=OFF_TOPIC_CONCEPTS,
                   excluded_types=EXCLUDED_WORK_TYPES, min_year: int = MIN_YEAR) -> DataFrame:
    """Distinct ids of recent, non-paratext works of an allowed type tagged
    with an off-topic level-0 concept.

    Few concepts qualify. Spark broadcasts them if they are small enough, and
    then matches the heavily skewed concept tags without a shuffle."""
    off_topic = off_topic_concepts(concepts, names)
    recent = works.filter(
        (F.col("publication_year") >= min_year)
        & (F.col("is_paratext").isNull() | (F.col("is_paratext") == "false"))
        & F.col("type").isNotNull() & ~F.col("type").isin(list(excluded_types))
    )
    tags = recent.select("id", F.explode("concepts").alias("c")).select(
        "id", F.col("c.id").alias("concept_id"))
    return tags.join(off_topic, "concept_id", "left_semi").select("id").distinct()


def one_row_per_work(works: DataFrame, ids: DataFrame) -> DataFrame:
    """Title, abstract and type of the given ids, one row per id (exact
    repeats collapse; differing rows resolve to the greatest values)."""
    fetched = works.select("id", "title", "abstract", "type").join(ids, "id", "left_semi")
    return fetched.groupBy("id").agg(F.max(F.struct("title", "abstract", "type")).alias("w")) \
        .select("id", "w.title", "w.abstract", "w.type")


def clean_pool_text(rows: DataFrame) -> DataFrame:
    """id and the training-cleaned ``title. abstract`` (NULL as empty)."""
    return rows.select("id", clean_text_train(compose_fill("title", "abstract")).alias("text"))


def weak_negative_pool(works: DataFrame, frame: DataFrame, pool_size: int,
                       seed: int = 20230315) -> DataFrame:
    """Exactly ``pool_size`` frame ids, reproducibly drawn, with cleaned text."""
    chosen = sampling.sample_n(frame, pool_size, seed=seed, purpose="weak_negative_pool")
    return clean_pool_text(one_row_per_work(works, chosen))


@dataclass
class MinedNegatives:
    pool: DataFrame
    type_counts: DataFrame
    sampled: DataFrame


def mine_weak_negatives(spark: SparkSession, works: DataFrame, concepts: DataFrame, out: str,
                        sample_pct=0.1, pool_size: int = 100_000,
                        seed: int = 20230315) -> MinedNegatives:
    """Frame, approximate sample of ids, fetch text for the sampled ids
    only, report their work types, exact sample, clean; written under
    ``out``."""
    frame = negative_frame(works, concepts)
    sampled_ids = sampling.sample_approx(frame, sample_pct, seed=seed, purpose="frame_sample")
    fetched = one_row_per_work(works, sampled_ids)
    fetched.write.mode("errorifexists").parquet(f"{out}/sampled")
    sampled = spark.read.parquet(f"{out}/sampled")
    value_counts(sampled, "type").write.mode("errorifexists").parquet(f"{out}/type_counts")
    chosen = sampling.sample_n(sampled.select("id"), pool_size, seed=seed, purpose="weak_negative_pool")
    clean_pool_text(sampled.join(chosen, "id", "left_semi")) \
        .write.mode("errorifexists").parquet(f"{out}/pool")
    return MinedNegatives(spark.read.parquet(f"{out}/pool"),
                          spark.read.parquet(f"{out}/type_counts"), sampled)


def preprint_categories(preprints: DataFrame) -> DataFrame:
    """id, parsed categories and primary category of every row."""
    cats = parse_categories("categories")
    return preprints.select("id", cats.alias("categories"), primary_category(cats).alias("primary"))
