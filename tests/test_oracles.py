"""Queries against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from corpuslabel.plans import dataset_reports as dr
from corpuslabel.plans import refresh_reports as rr

TABLES = ["merged_papers", "model_logits", "works", "preprints", "concepts"]

CASES = [
    ("compose_text", rr.compose_text, rr.COMPOSE_TEXT_SQL),
    ("decode_logits", rr.decode_logits, rr.DECODE_LOGITS_SQL),
    ("project_works", rr.project_works, rr.PROJECT_WORKS_SQL),
    ("distinct_works", rr.distinct_works, rr.DISTINCT_WORKS_SQL),
    ("work_type_counts", rr.work_type_counts, rr.WORK_TYPE_COUNTS_SQL),
    ("parse_categories", dr.parse_categories, dr.PARSE_CATEGORIES_SQL),
    ("topic_labels", dr.topic_labels, dr.TOPIC_LABELS_SQL),
    ("dedupe_by_id", dr.dedupe_by_id, dr.DEDUPE_BY_ID_SQL),
    ("negative_frame", dr.negative_frame, dr.NEGATIVE_FRAME_SQL),
]


def _norm(value):
    """Comparable form: structs as tuples of field values, rounded doubles."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, query, sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, folder, name, query, sql):
    base = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = query(spark, base).collect()
    assert _rows(got) == _rows(expected)
