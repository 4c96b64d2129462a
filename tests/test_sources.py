"""Readers and writers: JSON lines, CSV, HTML pages, scorer output."""

import pytest
from pyspark.sql import functions as F

from corpuslabel.session import fresh_dir
from corpuslabel.sources import delimited, html, jsonl
from corpuslabel.sources.tables import spread


def test_jsonl_round_trip_keeps_text_and_string_ids(spark):
    rows = [("1010.0220", 2011, 'a "quoted"\nline \\ with é and  '), ("x", None, None)]
    df = spark.createDataFrame(rows, "id string, year bigint, text string")
    out = fresh_dir(spark, "test-jsonl")
    jsonl.write_jsonl(df, out)
    back = jsonl.read_jsonl(spark, out, jsonl.PENDING_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(FileExistsError):
        jsonl.write_jsonl(df, out)


def test_scorer_output_rejects_bad_models(spark):
    # Made-up scorer output: model b has a truncated line, model c repeats an id.
    lines = [
        ("scores/a/output-00000-of-00001.jsonl", 1, '{"id": "1", "prediction": 1, "probability": 0.9}'),
        ("scores/a/output-00000-of-00001.jsonl", 2, "   "),
        ("scores/a/output-00000-of-00001.jsonl", 3, '{"probability": 0.6, "prediction": 0, "id": "2"}'),
        ("scores/b/output-00000-of-00001.jsonl", 1, '{"id": "1", "prediction": 1, "probab'),
        ("scores/c/output-00000-of-00001.jsonl", 1, '{"id": "1", "prediction": 1, "probability": 0.9}'),
        ("scores/c/output-00000-of-00001.jsonl", 2, '{"id": "1", "prediction": 1, "probability": 0.9}'),
    ]
    df = spark.createDataFrame(lines, "shard string, line_no bigint, line string")
    rows, report = jsonl.load_scorer_output(df)
    assert sorted((r.model, r.id) for r in rows.collect()) == [("a", "1"), ("a", "2")]
    status = {r.model: r.status for r in report.collect()}
    assert status == {"a": "loaded", "b": "malformed", "c": "failed_id_check"}


PAGE = (
    '<html><body><div class="columns divided">\n'
    '  <div class="column is-one-fifth"><h4>cs.AI <span>(Artificial Intelligence)</span></h4></div>\n'
    '  <div class="column"><p>Covers A &amp; B, <em>mostly</em>.</p>\n  <p>See also cs.LG.</p></div>\n'
    '</div>\n<div class="columns divided">\n'
    '  <div class="column is-one-fifth"><h4>cs.XX <span>No Parens</span></h4></div>\n'
    '  <div class="column"></div>\n</div></body></html>'
)


def test_extract_category_records_and_csv(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id bigint, html string")
    recs = html.extract_category_records(pages).orderBy("position").collect()
    assert [(r.position, r.code, r.name) for r in recs] == [
        (0, "cs.AI", "Artificial Intelligence"), (1, "cs.XX", "No Parens")]
    assert recs[0].description == "Covers A & B, mostly.\n  See also cs.LG."
    assert recs[1].description == ""
    out = fresh_dir(spark, "test-csv")
    df = html.extract_category_records(pages).select("code", "name", "description")
    delimited.write_delimited(df, out)
    back = delimited.read_delimited(spark, out, "code string, name string, description string")
    assert sorted(back.collect()) == sorted(df.collect())


def test_category_text_with_nested_elements_and_any_reference(spark):
    block = ('<div class="columns divided"><div class="column is-one-fifth"><h4>x.Y <span>(A &eacute; (B))</span></h4></div>'
             '<div class="column"><p>1 &lt; 2 &#233;&#x3b1;</p><div>in<div>ner</div></div> &amp;lt; end</div></div><p>after</p>')
    pages = spark.createDataFrame([(1, "<p>no block</p>"), (2, "head" + block + block), (3, None)], "page_id long, html string")
    rows = html.extract_category_records(pages).collect()
    assert [(r.page_id, r.position) for r in rows] == [(2, 0), (2, 1)]
    assert {(r.code, r["name"], r.description) for r in rows} == {("x.Y", "A é (B)", "1 < 2 éαinner &lt; end")}


def test_rows_of_one_row_group_are_spread_over_tasks(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, size in small.items():
            spark.conf.set(name, size)
        parts = spread(spark.read.parquet(path), "id").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
    sizes = [r["count"] for r in parts]
    assert sum(sizes) == 20_000 and len(sizes) > 3 and max(sizes) < 10_000
