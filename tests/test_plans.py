"""Physical plans: no Cartesian products, no Python in native text work,
filters and column pruning reach the Parquet scan."""

import contextlib
import io
import os

import pytest

from corpuslabel.plans import dataset_reports as dr
from corpuslabel.plans import refresh_reports as rr
from corpuslabel.plans import text_reports as tr


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    tr.clean_text_train, tr.clean_text_serve, tr.mask_urls, rr.eligible_primary,
    rr.pending_inputs, rr.transfer_predictions, rr.merge_secondary, dr.negative_frame,
    dr.stratified_split, dr.topic_labels,
], ids=lambda q: q.__name__)
def test_no_cartesian_product_and_no_python(spark, data_dir, query):
    plan = _plan(query(spark, os.path.join(data_dir, "sf0.01")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(rr.eligible_primary(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2010)" in plan
    scan = _plan(dr.topic_labels(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<id:string,categories:string>" in scan
