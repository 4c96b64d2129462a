"""Cleaned texts for tests of whole jobs.

These tests check which rows a job keeps, joins and merges. What cleaning does to a text is
checked by hand-written cases in ``test_text``; here the cleaners are simply applied, to all
texts of the sample tables at once, so that a job's expected rows can be put together in Python.
"""
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions import text as T

TABLES = {"merged_papers": ("title_english", "abstract_english"), "paper_state": ("title_english", "abstract_english"),
          "works": ("title", "abstract"), "work_state": ("title", "abstract"), "preprints": ("title", "abstract")}
_known: dict = {}


def _add(texts) -> None:
    rows = texts.dropna().distinct().select("t", T.clean_text_train(F.col("t")).alias("train"),
                                            T.clean_text_serve(F.col("t")).alias("serve"))
    _known.update({r.t: r for r in rows.collect()})


def _cleaned(text: str):
    spark = SparkSession.getActiveSession()
    if not _known:
        for folder in ("sf0.001", "sf0.01", "odd"):
            for table, (title, abstract) in TABLES.items():
                rows = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{table}.parquet"))
                both = F.concat(F.coalesce(title, F.lit("")), F.lit(". "), F.coalesce(abstract, F.lit("")))
                _add(rows.select(F.explode(F.array(title, abstract, both)).alias("t")))
    if text not in _known:
        _add(spark.createDataFrame([(text,)], "t string"))
    return _known[text]


def clean_train(text: str) -> str:
    return _cleaned(text).train


def clean_serve(text: str) -> str:
    return _cleaned(text).serve
