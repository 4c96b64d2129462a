"""Reports on model outputs and on the cleaned corpora.

Evaluation reads the logits that each model checkpoint produced for an
evaluation sample of preprints, labels them from the preprints' categories
and aggregates confusion counts and losses per model and checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.labels import FLAG_COLUMNS, TOPIC_CATEGORIES, binary_label
from corpuslabel.operators import checks, corpus, coverage, models, sampling, selection, stats, training
from corpuslabel.plans import dataset_reports, datasets, refresh, variants
from corpuslabel.session import fresh_dir, sized
from corpuslabel.sources import delimited, jsonl
from corpuslabel.sources.store import TableStore
from corpuslabel.sources.tables import read_table


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return models.labelled_logits(read_table(spark, base, "checkpoint_logits"),
                                  read_table(spark, base, "preprints"))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each model's final checkpoint."""
    return models.classification_metrics(_labelled(spark, base))


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean cross-entropy per model and checkpoint."""
    return models.log_loss(_labelled(spark, base))


def evaluate_models(spark: SparkSession, base: str) -> DataFrame:
    """Stored metrics table per model and checkpoint with the best-F1 and
    lowest-loss checkpoints marked."""
    out = fresh_dir(spark, "model-metrics")
    models.evaluate_models(_labelled(spark, base)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _labelled_by_any_row(spark: SparkSession, base: str) -> DataFrame:
    return selection.with_any_label(read_table(spark, base, "checkpoint_logits"), read_table(spark, base, "preprints"))


def tune_thresholds(spark: SparkSession, base: str) -> DataFrame:
    """The cut-off with the best F1 for each model checkpoint, and its average precision."""
    return selection.best_cutoffs(_labelled_by_any_row(spark, base))


def checkpoint_confidence(spark: SparkSession, base: str) -> DataFrame:
    """How sure the choice of each model's best checkpoint is."""
    return selection.checkpoint_confidence(_labelled_by_any_row(spark, base))


def consensus_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label on which a model's checkpoints agree best, for each paper of the evaluation sample."""
    return selection.joint_labels(selection.outcomes(_unlabelled(spark, base)))[0]


def checkpoint_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Each checkpoint's estimated sensitivity and specificity, without using any true label."""
    return selection.joint_labels(selection.outcomes(_unlabelled(spark, base)))[1]


def _unlabelled(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "checkpoint_logits").withColumn("label", F.lit(None).cast("int"))


#: Papers chosen for labelling at a time.
LABELLING_BATCH = 50


def label_next(spark: SparkSession, base: str) -> DataFrame:
    """Varied papers to label next, judged by their vectors; every paper is near one of them."""
    return coverage.varied_rows(read_table(spark, base, "topic_vectors"), LABELLING_BATCH, "vec_id", "embedding").withColumnRenamed("id", "vec_id")


def _eligible_texts(spark: SparkSession, base: str):
    prim = corpus.eligible_primary(read_table(spark, base, "merged_papers"))
    sec = corpus.eligible_secondary(read_table(spark, base, "works"),
                                    read_table(spark, base, "work_languages"))
    return [("primary", prim.select("text")), ("secondary", sec.select("text"))]


def approx_distinct_texts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and estimated distinct cleaned texts per corpus."""
    parts = [stats.approx_distinct(df, "text").select(F.lit(name).alias("corpus"), "*")
             for name, df in _eligible_texts(spark, base)]
    return parts[0].unionByName(parts[1])


def text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Token-length quantiles of cleaned texts and the share over 512."""
    parts = [stats.length_quantiles(df, "text").select(F.lit(name).alias("corpus"), "*")
             for name, df in _eligible_texts(spark, base)]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Training and prediction
# ---------------------------------------------------------------------------


def _ai_model(spark: SparkSession, base: str):
    """The splits of the training set, and the AI classifier fitted on the whole train
    split and saved with its label map and metrics."""
    splits = dataset_reports.training_set(spark, base).splits
    rows = splits.select("split", "id", "text", binary_label("categories", TOPIC_CATEGORIES["ai"]).alias("label"))
    model_dir = fresh_dir(spark, "ai-classifier")
    model = training.fit_text_classifier(rows.filter(F.col("split") == "train"), model_dir)
    scored = training.predict(model, rows.filter(F.col("split") != "train"), keep=("split", "label"))
    models.prediction_metrics(scored, ["split"]).write.parquet(f"{model_dir}/metrics")
    return splits, model, model_dir


def train_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit the AI classifier on the whole train split (saved with its label map
    and metrics) and predict the validation split."""
    splits, model, _ = _ai_model(spark, base)
    return training.predict(model, splits.filter(F.col("split") == "validation"))


# Words that a supplied scoring model counts, standing for any model that takes
# a text and returns two logits.
SCORED_WORDS = ("learning", "network", "robot", "language", "image", "attack")


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    """Score the primary corpus with a supplied model, from JSON-lines inputs to
    JSON-lines predictions, which must cover exactly the input ids."""
    inputs, outputs = fresh_dir(spark, "score-inputs"), fresh_dir(spark, "scores")
    eligible = corpus.eligible_primary(read_table(spark, base, "merged_papers"))
    jsonl.write_jsonl(eligible.select(F.col("merged_id").alias("id"), "text"), inputs)
    records = jsonl.read_jsonl(spark, inputs, "id string, text string")
    score = training.batch_function_scorer(training.keyword_logits(SCORED_WORDS), models=("words",))
    jsonl.write_jsonl(score(records).select(
        "id", F.col("words_prediction").alias("prediction"), F.col("words_probability").alias("probability")), outputs)
    scores = jsonl.read_jsonl(spark, outputs, jsonl.SCORE_SCHEMA)
    checks.require(checks.check_ids_match(scores, "id", records, "id"), "scored ids match the inputs")
    return scores


# The variant that each topic's model is trained on.
TOPIC_VARIANTS = {
    "ai": "AI with 10-pct Weak Negatives", "cyber": "Cyber with 10-pct Weak Negatives",
    "nlp": "NLP with 10-pct Weak Negatives", "cv": "CV with 10-pct Weak Negatives", "ro": "RO",
}


def relabel_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Train the five topic models and publish new predictions for the whole
    primary corpus. Models, their label maps and their metrics on validation and
    test are stored first; publishing follows the checks of a full refresh."""
    out = fresh_dir(spark, "topic-models")
    splits = dataset_reports.training_set(spark, base).splits
    specs = [s for s in variants.catalogue() if s.name in TOPIC_VARIANTS.values()]
    built = variants.build_variants(spark, splits, specs, out, read_table(spark, base, "works"),
                                    dataset_reports.negative_frame(spark, base))
    fitted = {topic: training.fit_text_classifier(built.load(name, "train"), f"{out}/{topic}")
              for topic, name in TOPIC_VARIANTS.items()}
    score = training.topic_scorer(fitted)
    held_out = splits.filter(F.col("split") != "train")
    labels = held_out.select("id", "split", *[
        binary_label("categories", TOPIC_CATEGORIES[topic]).alias(topic) for topic in fitted])
    long = score(held_out).join(labels, "id").select("split", F.explode(F.array(*[
        F.struct(F.lit(t).alias("model"), F.col(t).alias("label"), F.col(f"{t}_prediction").alias("prediction"))
        for t in fitted])).alias("m")).select("split", "m.*")
    models.prediction_metrics(long, ["model", "split"]).write.parquet(f"{out}/metrics")
    published = refresh.refresh_primary(
        spark, read_table(spark, base, "merged_papers"), score, TableStore(spark, f"{out}/refresh"),
        dt.date.today(), full_refresh=True).published
    return published.select("merged_id", "year", *FLAG_COLUMNS, "legacy_id")


def compare_weak_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Every topic's classifier fitted with and without weak negatives, judged on the validation
    split and by its false alarms among off-topic works that no train split has.

    Models are stored with their label maps. All of them score each text in one pass."""
    out = fresh_dir(spark, "weak-negatives")
    splits = dataset_reports.training_set(spark, base).splits
    works, frame = read_table(spark, base, "works"), sized(dataset_reports.negative_frame(spark, base))
    specs = [s for s in variants.catalogue() if s.sample_pct == 100 and not s.ratio]
    built = variants.build_variants(spark, splits, specs, out, works, frame)
    fitted = {f"model_{i}": training.fit_text_classifier(built.load(s.name, "train"), f"{out}/model_{i}", num_features=1 << 16)
              for i, s in enumerate(specs)}
    score = training.topic_scorer(fitted)

    unseen = frame.join(built.examples.filter("split = 'train'").select("id"), "id", "left_anti")
    validation = splits.filter("split = 'validation'").select("id", "text", "categories")
    rows = validation.withColumn("off_topic", F.lit(False)).unionByName(
        datasets.clean_pool_text(datasets.one_row_per_work(works, sized(unseen))).withColumn("off_topic", F.lit(True)), allowMissingColumns=True)
    # An id may stand for a paper and a work, so each gets one of its own.
    rows = sized(rows.withColumn("id", F.concat(F.when(F.col("off_topic"), "w ").otherwise("p "), F.col("id"))))
    judged = score(rows).join(rows.drop("text"), "id").select("off_topic", F.explode(F.array(*[F.struct(
        F.lit(s.name).alias("variant"), F.col(f"{model}_prediction").alias("prediction"),
        binary_label("categories", TOPIC_CATEGORIES[s.topic]).alias("label")) for model, s in zip(fitted, specs)])).alias("m"))
    counts = judged.select("off_topic", "m.*").groupBy("variant").agg(
        *[F.count_if(~F.col("off_topic") & (F.col("prediction") == p) & (F.col("label") == y)).alias(name)
          for name, p, y in (("tp", 1, 1), ("fp", 1, 0), ("fn", 0, 1), ("tn", 0, 0))],
        F.count_if("off_topic").alias("off_topic"), F.count_if(F.col("off_topic") & (F.col("prediction") == 1)).alias("false_alarms"))
    train = built.report.filter("split = 'train'").select("variant", F.col("rows").alias("train_rows"))
    names = train.join(counts, "variant", "left").fillna(0)
    return names.select("variant", "train_rows", "tp", "fp", "fn", "tn",
                        F.coalesce(F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)).alias("f1"),
                        "off_topic", "false_alarms")


def predict_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Predict the variant's test split (label dropped); label names are
    written as TSV with header ``index, prediction``."""
    return _predict_holdout(spark, base)[0]


def predict_holdout_tsv(spark: SparkSession, base: str) -> DataFrame:
    """The TSV file written by the holdout prediction, read back."""
    _, tsv = _predict_holdout(spark, base)
    return delimited.read_delimited(spark, tsv, "index bigint, prediction string", sep="\t")


def _predict_holdout(spark: SparkSession, base: str):
    splits, _, model_dir = _ai_model(spark, base)
    model, names = training.load_with_labels(spark, model_dir)
    test = dataset_reports.dataset_variant(spark, splits).filter(F.col("split") == "test").drop("label")
    indexed = sampling.seeded_shuffle(test, position_col="position") \
        .withColumn("index", F.col("position") - 1)
    scored = training.predict(model, indexed, keep=("index", "id"))
    name_map = F.create_map(*[F.lit(x) for kv in sorted(names.items()) for x in kv])
    out = scored.select("index", "id", F.element_at(name_map, F.col("prediction")).alias("prediction"))
    tsv = fresh_dir(spark, "holdout-predictions")
    delimited.write_delimited(out.select("index", "prediction"), tsv, sep="\t")
    return out, tsv


def train_classifier_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Fit on four fifths of the topic vectors and predict the held-out fifth,
    chosen by a seeded draw on vec_id. A held-out row without a whole vector
    gets the most common label of the rows fitted on."""
    rows = read_table(spark, base, "topic_vectors")
    ranked = sampling.seeded_rank(rows, "vec_id", sampling.DEFAULT_SEED, "holdout")
    fifth = F.floor(rows.agg(F.count(F.lit(1))).scalar() / 5)
    held = ranked.filter(F.col("rank") <= fifth)
    whole = F.coalesce((F.size("embedding") == 64) & ~F.exists("embedding", lambda x: x.isNull()), F.lit(False))
    fitted = ranked.filter((F.col("rank") > fifth) & whole & F.col("label").isNotNull())
    common = fitted.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    scored = training.predict_embeddings(training.fit_embedding_classifier(fitted), held.filter(whole), "vec_id")
    guess = F.lit(common["label"] if common else None).cast("int")
    return held.select("vec_id").join(scored, "vec_id", "left").select(
        "vec_id", F.coalesce("prediction", guess).cast("int").alias("prediction"))
