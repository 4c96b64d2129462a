"""Seeded sampling: exact sizes, partition independence, goldens."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuslabel.operators import sampling


def _ids(spark, n, prefix="p", extra=None):
    rows = [(f"{prefix}{i:05d}",) for i in range(n)]
    df = spark.createDataFrame(rows, "id string")
    return df if extra is None else df.withColumn(extra[0], F.lit(extra[1]))


def test_rank_equals_plain_window_and_ignores_partitioning(spark):
    df = _ids(spark, 3000).withColumn("g", (F.col("id").substr(-1, 1).cast("int") % 3))
    ranked = sampling.seeded_rank(df, "id", 7, "t", by=["g"], digits=2)
    h = sampling.seeded_hash("id", 7, "t")
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(h, "id")))
    assert ranked.select("id", "g", "rank").exceptAll(plain.select("id", "g", "rank")).count() == 0
    again = sampling.seeded_rank(df.repartition(13), "id", 7, "t", by=["g"], digits=2)
    assert ranked.select("id", "rank").exceptAll(again.select("id", "rank")).count() == 0


def test_stratified_split_goldens(spark):
    big = _ids(spark, 100, "a", ("stratum", "s1"))
    small = _ids(spark, 20, "b", ("stratum", "s2"))
    one = _ids(spark, 1, "c", ("stratum", "s3"))
    out = sampling.stratified_split(big.unionByName(small).unionByName(one))
    counts = {(r.stratum, r.split): r["count"] for r in out.groupBy("stratum", "split").count().collect()}
    assert (counts[("s1", "train")], counts[("s1", "validation")], counts[("s1", "test")]) == (70, 15, 15)
    assert (counts[("s2", "train")], counts[("s2", "validation")], counts[("s2", "test")]) == (14, 3, 3)
    assert out.count() == 121 and out.select("id").distinct().count() == 121
    # floor(0.3 * 121) = 36 rows go to the holdout.
    assert out.filter("split != 'train'").count() == 36


def test_subsample_rounds_half_even(spark):
    df = _ids(spark, 1000, extra=("split", "train")).unionByName(
        _ids(spark, 25, "v", ("split", "validation")))
    out = sampling.subsample_fraction(df, 10)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 100, "validation": 2}


def test_undersample_golden(spark):
    pos = _ids(spark, 100, "p", ("label", 1))
    neg = _ids(spark, 900, "n", ("label", 0))
    out = sampling.undersample_majority(pos.unionByName(neg), 4)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 100, 0: 400}


def test_add_weak_negatives_golden(spark):
    ex = _ids(spark, 1000).withColumn("text", F.lit("t")).withColumn("label", F.lit(1))
    pool = _ids(spark, 500, "w").withColumn("text", F.lit("w"))
    assert sampling.add_weak_negatives(ex, pool, 10).count() == 1100
    assert sampling.add_weak_negatives(ex, pool.limit(30), 10).count() == 1030


def test_sample_n_and_shuffle(spark):
    df = _ids(spark, 500)
    a = sampling.sample_n(df, 100)
    b = sampling.sample_n(df.repartition(7), 100)
    assert a.count() == 100 and a.exceptAll(b).count() == 0
    pos = sampling.seeded_shuffle(df)
    assert sorted(r.position for r in pos.collect()) == list(range(1, 501))


def test_sample_approx_within_tolerance(spark):
    df = _ids(spark, 5000)
    n = sampling.sample_approx(df, 10).count()
    assert abs(n - 500) <= 4 * (5000 * 0.1 * 0.9) ** 0.5 + 1


def test_cap_rows(spark):
    df = _ids(spark, 50, extra=("split", "train")).unionByName(_ids(spark, 5, "t", ("split", "test")))
    capped = sampling.cap_rows(sampling.seeded_shuffle(df), {"train": 10, "test": None})
    counts = {r.split: r["count"] for r in capped.groupBy("split").count().collect()}
    assert counts == {"train": 10, "test": 5}


def test_bucketed_rank_orders_by_key(spark):
    rows = [(f"w{i:03d}", (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "w string, n long")
    key = F.concat(F.lpad((100 - F.col("n")).cast("string"), 20, "0"), F.col("w"))
    ranked = sampling.bucketed_rank(df, key, "w", digits=21)
    got = [r.w for r in ranked.orderBy("rank").collect()]
    assert got == [w for w, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 201))
