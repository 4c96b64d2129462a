"""Prepare the documents table for training, stage by stage.

Quality rules, language identification and near-duplicate removal each drop documents; the
last stage packs what is left into batches. Every stage is written as Parquet and read again,
so a failed run can be taken up from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.llm.common import spare_name, stored
from corpuslabel.llm.jobs import tokenizer_file
from corpuslabel.llm.language import language_column, learn_languages
from corpuslabel.llm.packing import pack_by_length, token_lengths
from corpuslabel.llm.quality import quality_verdicts
from corpuslabel.llm.simhash import keep_one
from corpuslabel.sources.tables import read_table

#: A document stays if its words speak for one language with this mean probability.
LEAST_LANGUAGE_SCORE = 0.5


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = quality_verdicts(docs, read_table(spark, sf_dir, "labels"))
    return judged.where(judged[judged.columns[-1]]["kept"]).select(*docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognisable language, learned from those that state one. If none
    does, no language can be told from another, and all documents with a letter stay."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = spare_name(docs, "found")
    labelled = docs.withColumn(found, language_column("text", model))
    clear = (labelled[found]["language"] != "und") & (labelled[found]["score"] >= LEAST_LANGUAGE_SCORE)
    return labelled.where(clear).select(*docs.columns)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one(docs, shingle=3, budget=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in padded batches."""
    lengths = docs.select("doc_id", token_lengths("text", tokenizer_file("byte_bpe_50k.tiktoken")).alias("tokens"))
    return pack_by_length(lengths, "tokens")


STAGES = [("quality rules", quality_rules), ("language ID", language_id),
          ("SimHash near-dedup", simhash_dedup), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The batches made of the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
