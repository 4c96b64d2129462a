"""Training and applying classifiers with Spark MLlib.

Text classifiers are a ``Pipeline`` of a lower-casing regex tokenizer,
word hashing, IDF weighting and logistic regression; training
and scoring are distributed by MLlib. Embedding classifiers fit logistic
regression on precomputed vectors. A fitted model is saved together with
its label map so that class indices can be turned back into names.
"""

from __future__ import annotations

import json
import re

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Class index to label name of the binary topic classifiers.
BINARY_LABEL_NAMES = {0: "False", 1: "True"}


def text_pipeline(num_features: int = 1 << 18, reg: float = 0.01, max_iter: int = 30) -> Pipeline:
    """Tokenize, hash words, weight by IDF, fit logistic regression with
    weighted rows. Deterministic for a given input."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+",
                       toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=1),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg,
                           maxIter=max_iter, standardization=False),
    ])


def fit_text_classifier(train: DataFrame, model_path: str | None = None,
                        label_names: dict = BINARY_LABEL_NAMES, balance: float = 0.5, **params) -> PipelineModel:
    """Fit on (text, label) rows; optionally save the model and its label map.

    A row weighs its label's share of the rows to the power of ``-balance``: 0
    weighs all rows alike, 1 gives both labels the same total."""
    sizes = dict(train.groupBy("label").agg(F.count(F.lit(1))).collect())
    total = sum(sizes.values())
    weight = F.lit(1.0)
    for label, n in sizes.items():
        weight = F.when(F.col("label") == label, F.lit((total / n) ** balance)).otherwise(weight)
    rows = train.select(F.coalesce("text", F.lit("")).alias("text"),
                        F.col("label").cast("double").alias("label"), weight.alias("weight"))
    model = text_pipeline(**params).fit(rows)
    if model_path:
        save_with_labels(model, model_path, label_names)
    return model


def save_with_labels(model: PipelineModel, path: str, label_names: dict) -> None:
    """Save a fitted pipeline and, beside it, its label map as JSON."""
    model.write().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps({str(k): v for k, v in label_names.items()}),)],
                          "label_map string").coalesce(1).write.text(f"{path}/label_map")


def load_with_labels(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    raw = spark.read.text(f"{path}/label_map").first()[0]
    return model, {int(k): v for k, v in json.loads(raw).items()}


def predict(model: PipelineModel, rows: DataFrame, keep=("id",)) -> DataFrame:
    """Predicted class and probability of class 1 for each row."""
    scored = model.transform(rows.withColumn("text", F.coalesce("text", F.lit(""))))
    return scored.select(
        *keep, F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"))


def topic_scorer(models: dict):
    """A scorer for the refresh jobs from one fitted text classifier per model
    name. Texts are tokenized and hashed once for all of them."""
    def score(pending: DataFrame) -> DataFrame:
        rows = pending.select("id", F.coalesce("text", F.lit("")).alias("text"))
        for stage in next(iter(models.values())).stages[:2]:
            rows = stage.transform(rows)
        rows, done = rows.select("id", "tf"), []
        for name, model in models.items():
            scored = rows
            for stage in model.stages[2:]:
                scored = stage.transform(scored)
            rows = scored.select("id", "tf", *done, F.col("prediction").cast("int").alias(f"{name}_prediction"),
                                 F.array_max(vector_to_array("probability")).alias(f"{name}_probability"))
            done += [f"{name}_prediction", f"{name}_probability"]
        return rows.drop("tf")
    return score


def fit_embedding_classifier(train: DataFrame, vector_col: str = "embedding",
                             label_col: str = "label", reg: float = 0.001, max_iter: int = 100):
    """Multinomial logistic regression on precomputed embedding vectors."""
    rows = train.select(array_to_vector(vector_col).alias("features"),
                        F.col(label_col).cast("double").alias("label"))
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                              maxIter=max_iter, family="multinomial").fit(rows)


def predict_embeddings(model, rows: DataFrame, id_col: str, vector_col: str = "embedding") -> DataFrame:
    scored = model.transform(rows.withColumn("features", array_to_vector(vector_col)))
    return scored.select(id_col, F.col("prediction").cast("int").alias("prediction"))


def batch_function_scorer(make_predict_fn, input_col: str = "text", batch_size: int = 64,
                          models=("ai", "cyber", "nlp", "cv", "ro")):
    """A scorer around a user-supplied model, for the refresh jobs.

    ``make_predict_fn`` runs once per executor Python worker and returns a
    function from a NumPy array of texts to an array of shape (n, 2 *
    len(models)) of logit pairs, model by model. Batches are Arrow
    record batches (``predict_batch_udf``); decoding stays in the JVM."""
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, FloatType

    from corpuslabel.functions.labels import logit_prediction, logit_probability

    predict = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()),
                                batch_size=batch_size)

    def score(pending: DataFrame) -> DataFrame:
        logits = pending.select("id", predict(F.coalesce(F.col(input_col), F.lit(""))).alias("_l"))
        cols = ["id"]
        for i, m in enumerate(models):
            pair = F.slice("_l", 2 * i + 1, 2)
            cols += [logit_prediction(pair).alias(f"{m}_prediction"),
                     logit_probability(pair).alias(f"{m}_probability")]
        return logits.select(*cols)

    return score


def keyword_logits(keywords, threshold: int = 3):
    """A model that counts keywords, for :func:`batch_function_scorer`: logit 0
    is ``threshold``, logit 1 the number of whole ASCII words among
    ``keywords``, ignoring case."""
    wanted = frozenset(keywords)

    def make():
        def predict(texts):
            return np.array([[threshold, sum(w.lower() in wanted for w in re.findall("[A-Za-z]+", text))]
                             for text in texts], dtype="float32")
        return predict
    return make
