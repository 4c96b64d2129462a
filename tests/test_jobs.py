"""Whole jobs over the small tables: what each must keep, whatever the data."""
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpuslabel.functions import text as T
from corpuslabel.functions.sql import SQL_FUNCTIONS, register_text_functions
from corpuslabel.operators import corpus
from corpuslabel.plans import dataset_reports, datasets, model_reports, refresh_reports
from corpuslabel.session import fresh_dir
from corpuslabel.sources import descriptions
from corpuslabel.sources.tables import read_table


@pytest.fixture(scope="module")
def training_set(spark, sf001):
    return dataset_reports.training_set(spark, sf001)


def test_splits_cover_the_prepared_corpus(spark, sf001, training_set):
    preprints = read_table(spark, sf001, "preprints")
    splits, prepared = training_set.splits.collect(), training_set.prepared.collect()
    assert sorted(r.id for r in splits) == sorted(r.id for r in prepared) and len({r.id for r in splits}) == len(splits)
    sizes = Counter(r.split for r in splits)
    assert sizes["train"] == pytest.approx(0.7 * len(splits), abs=2) and sizes["validation"] == pytest.approx(sizes["test"], abs=2)
    # Every source row is prepared, kept apart, too old or empty once cleaned.
    apart = training_set.quarantine.collect()
    rest = preprints.count() - len(prepared) - len(apart)
    usable = corpus.dedupe_by_id(preprints.filter(corpus.presence_ok(preprints)))
    dropped = usable.filter((F.year("created") < 2010) | (T.clean_text_train(F.concat("title", F.lit(". "), "abstract")) == "")).count()
    assert rest == dropped and {r.reason for r in apart} == {"presence", "older_repeat"}
    assert {(r.id, r.title) for r in apart if r.reason == "older_repeat"}.isdisjoint({(r.id, r.title) for r in usable.collect()})


def test_variant_examples_get_their_year_back(spark, sf001, training_set):
    years = {r.id: r.year for r in training_set.prepared.collect()}
    rows = dataset_reports.attach_metadata(spark, sf001).collect()
    variant = dataset_reports.dataset_variant(spark, training_set.splits).collect()
    assert sorted((r.split, r.id, r.label) for r in rows) == sorted((r.split, r.id, r.label) for r in variant)
    assert rows and all(r.year == years[r.id] for r in rows)


def test_mined_pool_comes_from_the_frame(spark, sf001):
    works, concepts = read_table(spark, sf001, "works"), read_table(spark, sf001, "concepts")
    frame = {r.id for r in datasets.negative_frame(works, concepts).collect()}
    mined = datasets.mine_weak_negatives(spark, works, concepts, fresh_dir(spark, "test-mined"), sample_pct=50, pool_size=20)
    pool, sampled = mined.pool.collect(), {r.id: r for r in mined.sampled.collect()}
    assert len(pool) == len({r.id for r in pool}) == 20 and {r.id for r in pool} <= set(sampled) <= frame
    assert {r.type: r.n for r in mined.type_counts.collect()} == Counter(r.type for r in sampled.values())
    texts = {r.id: r.text for r in datasets.clean_pool_text(mined.sampled).collect()}
    assert all(r.text == texts[r.id] for r in pool)
    with pytest.raises(ValueError):
        datasets.mine_weak_negatives(spark, works, concepts, fresh_dir(spark, "test-mined"), sample_pct=50, pool_size=len(frame) + 1)


def test_sql_functions_equal_the_column_functions(spark, sf001):
    papers = read_table(spark, sf001, "merged_papers").withColumn("t", F.col("abstract_english"))
    register_text_functions(spark)
    columns = {"drop_inline_math": T.drop_inline_math("t", "serve"), "drop_punctuation_serve": T.drop_punctuation_serve("t"),
               "mask_currency": T.mask_currency("t"), "fold_accents_serve": T.fold_accents("t", "serve"),
               "mask_numbers_serve": T.mask_numbers("t", profile="serve"), "squeeze_whitespace_serve": T.squeeze_whitespace("t", "serve"),
               "clean_text_serve": T.clean_text_serve("t")}
    assert set(columns) == set(SQL_FUNCTIONS)
    for name, column in columns.items():
        assert papers.filter(~F.expr(f"{name}(t)").eqNullSafe(column)).count() == 0, name
    papers.createOrReplaceTempView("papers_for_sql")
    nonempty = papers.filter(T.clean_text_serve("t") != "").count()
    assert spark.sql("select 1 from papers_for_sql where clean_text_serve(t) <> ''").count() == nonempty
    joined = spark.sql("select a.merged_id from papers_for_sql a join papers_for_sql b on a.merged_id = b.merged_id and clean_text_serve(a.t) = clean_text_serve(b.t)")
    assert joined.count() == papers.filter("t is not null").count()


def test_descriptions_stay_with_table_and_snapshot(spark, sf001):
    rows = refresh_reports.document_prediction_columns(spark, sf001).orderBy("position").collect()
    assert [(r.column_name, r.description) for r in rows] == list(descriptions.PRIMARY_PREDICTION_DESCRIPTIONS.items())
    path = fresh_dir(spark, "test-described")
    descriptions.document_columns(spark.range(1).withColumn("year", F.lit(1)), {"year": "Made up"}).write.parquet(path)
    assert [(r.column_name, r.description) for r in descriptions.list_column_descriptions(spark, spark.read.parquet(path)).collect()] == [
        ("id", None), ("year", "Made up")]


def test_holdout_predictions_follow_the_shuffled_test_split(spark, sf001, training_set):
    rows = sorted(model_reports.predict_holdout(spark, sf001).collect())
    test = dataset_reports.dataset_variant(spark, training_set.splits).filter("split = 'test'")
    assert [r["index"] for r in rows] == list(range(test.count())) and {r.id for r in rows} == {r.id for r in test.collect()}
    order = dataset_reports.sampling.seeded_shuffle(test, position_col="position").orderBy("position")
    assert [r.id for r in rows] == [r.id for r in order.collect()] and {r.prediction for r in rows} <= {"False", "True"}


def test_strict_text_needs_both_fields(spark):
    text = lambda title, abstract: spark.range(1).select(corpus.compose_strict(F.lit(title), F.lit(abstract))).collect()[0][0]
    assert text("A", "b") == "A. b"
    with pytest.raises(Exception, match="blank abstract"):
        text("A", " ")
