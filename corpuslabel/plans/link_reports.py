"""Links between the two corpora and between works and concepts, found in the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.text import norm
from corpuslabel.operators import tagging
from corpuslabel.operators.similarity import best_matches, word_set
from corpuslabel.session import sized
from corpuslabel.sources.tables import read_table


def compared_words(title: str, abstract: str) -> Column:
    """The words by which records are compared: those of the cleaned title and abstract,
    lower-cased."""
    return word_set(F.lower(F.concat_ws(" ", norm(title), norm(abstract))))


def crosswalk(spark: SparkSession, base: str, dataset: str = "openalex") -> DataFrame:
    """Distinct links of one data set: orig_id, merged_id."""
    return read_table(spark, base, "source_links").filter(F.col("dataset") == dataset).select("orig_id", "merged_id").distinct()


def link_records(spark: SparkSession, base: str) -> DataFrame:
    """The primary paper that each secondary record belongs to, judged by text alone: at least
    four fifths of the words in either text are in both. ``known`` tells whether the present
    crosswalk has the link, so the others are those it lacks."""
    works = read_table(spark, base, "works", ["id", "title", "abstract"])
    papers = read_table(spark, base, "merged_papers", ["merged_id", "title_english", "abstract_english"])
    found = best_matches(works.select("id", compared_words("title", "abstract").alias("words")),
                         papers.select(F.col("merged_id").alias("id"), compared_words("title_english", "abstract_english").alias("words")))
    links = found.select(F.col("id").alias("orig_id"), F.col("target_id").alias("merged_id"), "similarity")
    known = crosswalk(spark, base).withColumn("known", F.lit(True))
    return links.join(known, ["orig_id", "merged_id"], "left").select(
        "orig_id", "merged_id", "similarity", F.coalesce("known", F.lit(False)).alias("known"))


def link_quality(spark: SparkSession, base: str) -> DataFrame:
    """How the links found by text and the crosswalk agree, in one row: ``found`` and ``listed``
    links, ``both``, the share of found links that are listed, and of listed ones that were found."""
    found = sized(link_records(spark, base)).agg(F.count("*").alias("found"), F.count_if("known").alias("both"))
    listed = crosswalk(spark, base).agg(F.count("*").alias("listed"))
    # Both sides are one row.
    return found.join(listed, F.lit(True)).select(
        "found", "listed", "both", F.try_divide("both", "found").alias("found_listed"), F.try_divide("both", "listed").alias("listed_found"))


def tag_works(spark: SparkSession, base: str) -> DataFrame:
    """Every concept that a work's title or abstract names, and whether the work's own list has it."""
    return tagging.tag_works(read_table(spark, base, "works", ["id", "title", "abstract", "concepts"]), read_table(spark, base, "concepts"))
