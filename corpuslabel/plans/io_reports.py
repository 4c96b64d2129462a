"""Reports over the file hand-offs: scorer output lines, pending shards,
taxonomy pages and their CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslabel.operators import corpus, incremental
from corpuslabel.session import fresh_dir
from corpuslabel.sources import delimited, html, jsonl
from corpuslabel.sources.tables import read_table


def load_scorer_output(spark: SparkSession, base: str) -> DataFrame:
    """Parsed scorer output of the models that loaded and passed their id
    check."""
    rows, _ = jsonl.load_scorer_output(read_table(spark, base, "score_lines"))
    return rows


def scorer_output_report(spark: SparkSession, base: str) -> DataFrame:
    """Per model: lines, malformed lines, NULL and repeated ids, status."""
    _, report = jsonl.load_scorer_output(read_table(spark, base, "score_lines"))
    return report


def export_pending_shards(spark: SparkSession, base: str) -> DataFrame:
    """Pending primary inputs written as JSON-lines shards and read back."""
    pending = incremental.pending_inputs(
        corpus.eligible_primary(read_table(spark, base, "merged_papers")),
        read_table(spark, base, "paper_state"))
    out = fresh_dir(spark, "pending-shards")
    jsonl.write_jsonl(pending, out)
    return jsonl.read_jsonl(spark, out, jsonl.PENDING_SCHEMA)


def extract_category_records(spark: SparkSession, base: str) -> DataFrame:
    """Category code, name and description per taxonomy block."""
    return html.extract_category_records(read_table(spark, base, "taxonomy_pages"))


def export_category_csv(spark: SparkSession, base: str) -> DataFrame:
    """Category records written as CSV with a header and read back."""
    records = extract_category_records(spark, base).select("code", "name", "description")
    out = fresh_dir(spark, "category-csv")
    delimited.write_delimited(records, out)
    return delimited.read_delimited(spark, out, "code STRING, name STRING, description STRING")
