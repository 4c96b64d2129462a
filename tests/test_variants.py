"""Dataset variants and sampling cuts against plain Python."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuslabel.operators import sampling
from corpuslabel.operators.checks import CheckFailed
from corpuslabel.plans import variants
from corpuslabel.session import fresh_dir, materialize


@pytest.fixture(scope="module")
def splits(spark):
    """200 train, 30 validation and 25 test examples: every fifth is cs.AI, two
    train examples are cs.RO, none is cs.CR."""
    rows = []
    for split, n in (("train", 200), ("validation", 30), ("test", 25)):
        for i in range(n):
            codes = (["cs.AI"] if i % 5 == 0 else ["math.CO"]) + (["cs.RO"] if split == "train" and i in (1, 2) else [])
            rows.append((split, f"{split}{i}", f"text {i}", codes))
    return materialize(spark.createDataFrame(rows, "split string, id string, text string, categories array<string>"))


@pytest.fixture(scope="module")
def built(spark, splits):
    works = spark.createDataFrame(
        [(f"w{i}", "Title", None if i % 2 else "Body", "article") for i in range(12)] + [("train7", "T", "B", "article")],
        "id string, title string, abstract string, type string")
    return variants.build_variants(spark, splits, variants.catalogue(), fresh_dir(spark, "test-variants"),
                                   works, works.select("id"))


def test_catalogue_has_eleven_recipes_per_topic():
    names = [s.name for s in variants.catalogue()]
    assert len(set(names)) == 55
    assert "CV Undersample 2-to-1 with 1-pct Subsample" in names


def test_variant_sizes_and_failures(built):
    report = {(r.variant, r.split): (r.rows, r.positives, r.built) for r in built.report.collect()}
    assert len(report) == 165
    assert report[("AI", "train")] == (200, 42, True)
    assert report[("AI 10-pct Subsample", "validation")][0] == 3
    assert report[("AI 10-pct Subsample", "test")][0] == 2  # 2.5 rounds to even
    # 42 positives (two by cs.RO) would need 168 others for 4 to 1; 158 exist.
    assert report[("AI Undersample 4-to-1", "train")] == (0, 0, False)
    assert report[("AI Undersample 2-to-1", "train")] == (126, 42, True)
    assert report[("RO Undersample 4-to-1", "train")] == (10, 2, True)
    assert report[("Cyber Undersample 2-to-1", "test")] == (0, 0, False)
    assert "Cyber Undersample 2-to-1" in built.failed and "Cyber" not in built.failed
    # 20 weak negatives are wanted, 12 works are no example.
    assert report[("AI with 10-pct Weak Negatives", "train")] == (212, 42, True)
    assert report[("AI 10-pct Subsample with 10-pct Weak Negatives", "train")][0] == 22


def test_variants_share_subsamples_and_load_by_name(built):
    ids = {name: {r.id for r in built.load(name, "train").collect()} for name in (
        "AI 10-pct Subsample", "RO 10-pct Subsample", "AI 1-pct Subsample", "CV with 10-pct Weak Negatives")}
    assert ids["AI 10-pct Subsample"] == ids["RO 10-pct Subsample"]
    assert len(ids["AI 10-pct Subsample"]) == 20 and len(ids["AI 1-pct Subsample"]) == 2
    assert {f"w{i}" for i in range(12)} <= ids["CV with 10-pct Weak Negatives"]
    added = built.load("CV with 10-pct Weak Negatives").filter("id like 'w%'").select("text", "label").distinct()
    assert {tuple(r) for r in added.collect()} == {("Title. Body", 0), ("Title.", 0)}


def test_wrong_size_or_share_fails():
    spec = variants.VariantSpec("AI 10-pct Subsample", "ai", 10)
    variants.check_variants([(spec.name, "test", 25, 2, 1, 0.5, True)], [spec], {})
    with pytest.raises(CheckFailed):
        variants.check_variants([(spec.name, "test", 25, 3, 1, 0.3, True)], [spec], {})
    balanced = variants.VariantSpec("AI Undersample 4-to-1", "ai", ratio=4)
    with pytest.raises(CheckFailed):
        variants.check_variants([(balanced.name, "train", 25, 11, 2, 0.2, True)], [balanced], {})


def test_cuts_keep_the_first_ranked_rows(spark):
    rows = spark.range(3000).select(F.col("id").cast("string"), (F.col("id") % 3).cast("string").alias("g"))
    h = sampling.seeded_hash("id", 5, "t")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(h, "id")))
    quotas = {"0": 1, "1": 777, "2": 5000, "absent": 4}
    kept = {r.id for r in rows.filter(sampling.first_hashed(rows, F.col("g"), quotas, "id", 5, "t")).collect()}
    assert kept == {r.id for r in ranked.collect() if r["rank"] <= quotas[r.g]}
    assert rows.filter(sampling.first_hashed(rows, F.col("g"), {"0": 0}, "id", 5, "t")).count() == 0
