"""Seeded, exact sampling that does not depend on partitioning.

Every draw orders rows by ``h = md5(seed:purpose:id)`` with the id as a
tie-break and keeps the first rows of each group (a split, a stratum, a
label). Only the key of the last row kept is looked for: rows are counted by
the first hex digits of ``h``, the running totals show in which of these
buckets a quota ends, and only that bucket's keys are sorted. Choosing rows is
then a comparison with that key, so whole texts are neither shuffled nor
sorted. The search reads its input several times; give it a stored table.

Positions (:func:`seeded_shuffle`) need the rank of every row. They come from
the same buckets, so a group holding most of the rows is still spread over
many tasks.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslabel.session import sized

DEFAULT_SEED = 20230216
BUCKET_HEX_DIGITS = 3  # 4096 buckets per group when every row is ranked
CUT_HEX_DIGITS = 4  # 65536 buckets per group when only a cut is looked for


def seeded_hash(id_col, seed: int, purpose: str) -> Column:
    """Hex md5 of ``seed:purpose:id``; the same row always gets the same value."""
    idc = id_col if isinstance(id_col, Column) else F.col(id_col)
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), idc.cast("string")))


def bucketed_rank(df: DataFrame, key: Column, tiebreak: str, by=(), rank_col: str = "rank",
                  digits: int = BUCKET_HEX_DIGITS) -> DataFrame:
    """Add ``rank_col``: 1..n within each ``by`` group, ordered by the
    string ``key`` and then ``tiebreak``. Rows are bucketed by the first
    ``digits`` characters of ``key``; bucket sizes (a small table) become
    running offsets, and each rank is an offset plus the row number inside
    the bucket, so no group is ever ranked in a single task."""
    by = list(by)
    with_k = df.withColumn("_k", key).withColumn("_bucket", F.substring("_k", 1, digits))
    sizes = with_k.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offset_w = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select(*by, "_bucket", (F.sum("_n").over(offset_w) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy(*by, "_bucket").orderBy("_k", F.col(tiebreak))
    return (
        with_k.join(offsets, [*by, "_bucket"], "inner")
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(inner)).cast("bigint"))
        .drop("_k", "_bucket", "_offset")
    )


def seeded_rank(df: DataFrame, id_col: str, seed: int, purpose: str, by=(),
                rank_col: str = "rank", digits: int = BUCKET_HEX_DIGITS) -> DataFrame:
    """Add ``rank_col``: 1..n within each ``by`` group in seeded order
    (the seeded hash, then the id)."""
    return bucketed_rank(df, seeded_hash(id_col, seed, purpose), id_col, by, rank_col, digits)


def cut_points(rows: DataFrame, quotas: DataFrame, by, key: Column, bucket: Column,
               id_col: str = "id") -> DataFrame:
    """Where each quota ends: the columns of ``quotas`` but ``quota``, and
    ``cut``, the (key, id) of the last row that it keeps in ``key`` order.

    ``quotas`` holds the ``by`` columns, ``quota`` and, if a group has several
    quotas, columns that tell them apart. ``bucket`` never falls as ``key``
    rises. A quota above the group's size ends at its last row; a quota of 0 or
    an absent group gives no row."""
    by, names = list(by), [c for c in quotas.columns if c != "quota"]
    keyed = rows.select(*by, key.alias("key"), F.col(id_col).alias("id"), bucket.alias("bucket"))
    group = Window.partitionBy(*by)
    upto = F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0))
    running = keyed.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "*", (upto - F.col("n")).alias("before"), F.sum("n").over(group).alias("size"))
    rest = F.least("quota", "size") - F.col("before")
    ends = sized(running.join(quotas, by).withColumn("rest", rest)
                 .filter(F.col("rest").between(1, F.col("n"))).select(*names, "bucket", "rest"))
    order = Window.partitionBy(*names).orderBy("key", "id")
    return sized(keyed.join(ends, [*by, "bucket"]).withColumn("rank", F.row_number().over(order))
                 .filter(F.col("rank") == F.col("rest")).select(*names, F.struct("key", "id").alias("cut")))


def up_to(cut, key: Column, id_col: str = "id") -> Column:
    """Is the row at or before ``cut``, a column or a collected row? Nothing
    is before a missing cut."""
    here = F.struct(key.alias("key"), F.col(id_col).alias("id"))
    if not isinstance(cut, Column):
        if cut is None:
            return F.lit(False)
        cut = F.struct(F.lit(cut["key"]).alias("key"), F.lit(cut["id"]).alias("id"))
    return F.coalesce(here <= cut, F.lit(False))


def hash_bucket(h: Column) -> Column:
    return F.substring(h, 1, CUT_HEX_DIGITS)


def first_rows(df: DataFrame, group: Column, quotas: dict, id_col: str, key: Column,
               bucket: Column) -> Column:
    """Condition that holds for the first ``quotas[g]`` rows of each group
    ``g`` in ``key`` order. One key per entry of ``quotas`` is collected."""
    if not quotas:
        return F.lit(False)
    wanted = df.sparkSession.createDataFrame(
        [(str(g), n) for g, n in quotas.items()], "sample_group string, quota bigint")
    rows = df.withColumn("sample_group", group.cast("string"))
    cuts = cut_points(rows, wanted, ["sample_group"], key, bucket, id_col).collect()
    kept = F.lit(False)
    for row in cuts:
        kept = kept | ((group.cast("string") == row["sample_group"]) & up_to(row["cut"], key, id_col))
    return F.coalesce(kept, F.lit(False))


def first_hashed(df: DataFrame, group: Column, quotas: dict, id_col: str, seed: int, purpose: str) -> Column:
    """:func:`first_rows` in seeded order."""
    h = seeded_hash(id_col, seed, purpose)
    return first_rows(df, group, quotas, id_col, h, hash_bucket(h))


def half_even(n: int, pct) -> int:
    """``pct`` percent of ``n``, rounded to the nearest integer, halves to even."""
    return round(n * _fraction(pct) / 100)


def group_sizes(df: DataFrame, column: str) -> dict:
    """Rows per value of a column with few values, such as a split or label."""
    return {r[0]: r[1] for r in df.groupBy(column).agg(F.count(F.lit(1))).collect()}


def _fraction(share) -> Fraction:
    return Fraction(share).limit_denominator(1_000_000)


def largest_remainder(sizes: DataFrame, group: str, n_col: str, share, out_col: str) -> DataFrame:
    """Per group, ``floor(share * n)`` plus one for the groups with the
    largest fractional parts (ties by group name ascending) until the total
    is ``floor(share * N)``. Integer arithmetic, so the result is exact.
    Runs on the small table of group sizes."""
    fr = _fraction(share)
    num, den = fr.numerator, fr.denominator
    scaled = F.col(n_col) * F.lit(num)
    base = sizes.select(
        "*",
        F.floor(scaled / F.lit(den)).cast("bigint").alias("_floor"),
        F.pmod(scaled, F.lit(den)).alias("_rem"),
    )
    total = F.floor(F.sum(n_col).over(Window.partitionBy()) * F.lit(num) / F.lit(den))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(group).asc_nulls_first())
    ranked = base.select(
        "*",
        (total - F.sum("_floor").over(Window.partitionBy())).alias("_deficit"),
        F.row_number().over(order).alias("_order"),
    )
    return ranked.select(
        *sizes.columns,
        (F.col("_floor") + F.when(F.col("_order") <= F.col("_deficit"), 1).otherwise(0))
        .cast("bigint").alias(out_col),
    )


def stratified_split(corpus: DataFrame, id_col: str = "id", stratum_col: str = "stratum",
                     holdout_share=0.3, test_share=0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Split into train, validation and test by stratum: ``holdout_share``
    of the rows go to a holdout, then ``test_share`` of the holdout to
    test, the rest to validation, with per-stratum quotas by largest
    remainder. Adds a ``split`` column."""
    sizes = corpus.groupBy(stratum_col).agg(F.count(F.lit(1)).alias("n"))
    hold = largest_remainder(sizes, stratum_col, "n", holdout_share, "n_holdout")
    test = largest_remainder(hold, stratum_col, "n_holdout", test_share, "n_test")
    return split_by_quotas(corpus, test, id_col, stratum_col, seed)


def split_by_quotas(corpus: DataFrame, quotas: DataFrame, id_col: str, stratum_col: str,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: of each stratum the first ``n_test`` rows in seeded order are test, those up
    to ``n_holdout`` validation, and the rest train."""
    quotas = quotas.unpivot(stratum_col, ["n_holdout", "n_test"], "part", "quota")
    h = seeded_hash(id_col, seed, "split")
    cuts = cut_points(corpus, quotas, [stratum_col], h, hash_bucket(h), id_col)
    ends = sized(cuts.groupBy(stratum_col).agg(
        F.max(F.when(F.col("part") == "n_test", F.col("cut"))).alias("test_end"),
        F.max(F.when(F.col("part") == "n_holdout", F.col("cut"))).alias("holdout_end")))
    return (
        corpus.join(ends, stratum_col, "left")
        .withColumn(
            "split",
            F.when(up_to(F.col("test_end"), h, id_col), "test")
            .when(up_to(F.col("holdout_end"), h, id_col), "validation")
            .otherwise("train"),
        )
        .drop("test_end", "holdout_end")
    )


def subsample_fraction(df: DataFrame, pct, id_col: str = "id", split_col: str = "split",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep exactly round-half-even(n * pct / 100) rows of every split."""
    quotas = {split: half_even(n, pct) for split, n in group_sizes(df, split_col).items()}
    return df.filter(first_hashed(df, F.col(split_col), quotas, id_col, seed, "subsample"))


def balance(n_positive: int, n_negative: int, ratio: int) -> tuple[int, int]:
    """The label with fewer rows (a tie: 1), and how many rows of the other
    make it ``ratio`` to 1. Raises if there are too few."""
    minority = 1 if n_positive <= n_negative else 0
    few, many = sorted((n_positive, n_negative))
    if ratio * few > many:
        raise ValueError(f"majority label has {many} rows, fewer than {ratio} x {few}")
    return minority, ratio * few


def undersample_majority(df: DataFrame, ratio: int = 4, id_col: str = "id",
                         label_col: str = "label", seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every row of the minority label and ``ratio`` times as many
    rows of the majority label; see :func:`balance`."""
    sizes = group_sizes(df, label_col)
    minority, wanted = balance(sizes.get(1, 0), sizes.get(0, 0), ratio)
    label = F.col(label_col)
    chosen = first_hashed(df, label, {1 - minority: wanted}, id_col, seed, "undersample")
    return df.filter((label == minority) | chosen)


def seeded_shuffle(df: DataFrame, id_col: str = "id", seed: int = DEFAULT_SEED,
                   position_col: str = "position") -> DataFrame:
    """Positions 1..N in a seeded order that does not depend on partitioning."""
    return seeded_rank(df, id_col, seed, "shuffle", rank_col=position_col)


def cap_rows(df: DataFrame, caps: dict, split_col: str = "split",
             position_col: str = "position", id_col: str = "id") -> DataFrame:
    """Per split, keep the ``min(n, cap)`` rows of smallest position; a split
    without a cap (or a cap of None) keeps every row."""
    capped = {s: c for s, c in caps.items() if c is not None}
    last = df.agg(F.max(position_col)).first()[0]
    if not capped or last is None:
        return df
    split, position = F.col(split_col), F.col(position_col)
    width = last // 16 ** CUT_HEX_DIGITS + 1
    kept = first_rows(df, split, capped, id_col, position, F.floor(position / width))
    return df.filter(~split.isin(list(capped)) | kept)


def sample_n(ids: DataFrame, n: int, id_col: str = "id", seed: int = 20230315,
             purpose: str = "sample") -> DataFrame:
    """Exactly ``n`` distinct ids in seeded order. Fewer than ``n`` distinct
    ids is an error."""
    distinct = sized(ids.select(id_col).distinct())
    got = distinct.count()
    if got < n:
        raise ValueError(f"asked for {n} rows but only {got} distinct ids exist")
    return distinct.filter(first_hashed(distinct, F.lit("all"), {"all": n}, id_col, seed, purpose))


def uniform_draw(id_col, seed: int, purpose: str) -> Column:
    """A reproducible value in [0, 1) per id, from 52 bits of its hash."""
    return F.conv(F.substring(seeded_hash(id_col, seed, purpose), 1, 13), 16, 10) \
        .cast("double") / F.lit(float(16 ** 13))


def sample_approx(ids: DataFrame, percent, id_col: str = "id", seed: int = DEFAULT_SEED,
                  purpose: str = "approx") -> DataFrame:
    """Keep each id independently with probability ``percent`` / 100; a
    narrow filter, no shuffle."""
    return ids.filter(uniform_draw(id_col, seed, purpose) < F.lit(percent / 100.0))


def add_weak_negatives(examples: DataFrame, pool: DataFrame, pct, id_col: str = "id",
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Append round-half-even(pct / 100 * n) pool rows (at most the pool)
    with label 0; a pool id equal to an example id keeps the example.
    Returned in a seeded order."""
    quota = half_even(examples.count(), pct)
    chosen = pool.filter(first_hashed(pool, F.lit("all"), {"all": quota}, id_col, seed, "weak_negatives")) \
        .select(id_col, "text", F.lit(0).alias("label"))
    chosen = chosen.join(examples.select(id_col), id_col, "left_anti")
    out = examples.select(id_col, "text", F.col("label").cast("int")).unionByName(chosen)
    return out.withColumn("_h", seeded_hash(id_col, seed, "order")).orderBy("_h", id_col).drop("_h")


def label_quotas(sizes: dict[tuple, int], shares: dict[str, float]) -> dict[tuple, dict[str, int]]:
    """How many rows of each combination of labels every split gets, so that each label is spread
    by ``shares``, not only the combinations.

    A combination's rows are dealt by share, rounded down. The few left over go one by one to the
    split that lacks most rows of a label, the rarest label first; ties are settled by the
    rows that the split lacks in all, then by the order of ``shares``."""
    sizes = dict(sorted(sizes.items()))
    quotas = {labels: {split: int(n * share + 1e-9) for split, share in shares.items()} for labels, n in sizes.items()}
    left = {labels: n - sum(quotas[labels].values()) for labels, n in sizes.items()}
    lacking, open_rows, having = defaultdict(lambda: dict.fromkeys(shares, 0.0)), defaultdict(int), defaultdict(list)
    for labels, n in sizes.items():
        for label in ("", *labels):  # the empty label stands for all rows
            for split, share in shares.items():
                lacking[label][split] += n * share - quotas[labels][split]
            open_rows[label] += left[labels]
            having[label].append(labels)
    order = [(n, label) for label, n in open_rows.items() if label]
    heapify(order)
    while order:
        n, label = heappop(order)
        if n != open_rows[label]:
            heappush(order, (open_rows[label], label))
            continue
        for labels in having[label]:
            for _ in range(left.pop(labels, 0)):
                split = max(shares, key=lambda s: (round(lacking[label][s], 6), round(lacking[""][s], 6)))
                quotas[labels][split] += 1
                for other in ("", *labels):
                    lacking[other][split] -= 1
                    open_rows[other] -= 1
    for labels, n in left.items():  # rows without any label
        for _ in range(n):
            split = max(shares, key=lambda s: round(lacking[""][s], 6))
            quotas[labels][split] += 1
            lacking[""][split] -= 1
    moved = True
    while moved:
        moved = False
        for labels, n in sizes.items():
            among = [lacking[label] for label in ("", *labels)]
            for here, there in permutations(shares, 2):
                # What the sum of squared lacks would change by, halved.
                while quotas[labels][here] > int(n * shares[here] + 1e-9) and sum(x[here] - x[there] + 1 for x in among) < -1e-6:
                    quotas[labels][here] -= 1
                    quotas[labels][there] += 1
                    for x in among:
                        x[here] += 1
                        x[there] -= 1
                    moved = True
    return quotas


def multilabel_split(corpus: DataFrame, id_col: str = "id", labels_col: str = "categories",
                     shares: tuple = (("train", 0.7), ("validation", 0.15), ("test", 0.15)), seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``, with all labels of a row spread by ``shares``; see :func:`label_quotas`.

    Only the number of rows of each distinct combination of labels is collected. Order and repeats of labels
    don't matter; NULL is no label."""
    combined = corpus.withColumn("combination", F.array_join(F.array_sort(F.array_distinct(F.coalesce(labels_col, F.array().cast("array<string>")))), " "))
    sizes = {tuple(filter(None, key.split(" "))): n for key, n in group_sizes(combined, "combination").items()}
    quotas = label_quotas(sizes, dict(shares))
    table = corpus.sparkSession.createDataFrame(
        [(" ".join(labels), q["validation"] + q["test"], q["test"]) for labels, q in quotas.items()],
        "combination string, n_holdout bigint, n_test bigint")
    return split_by_quotas(combined, table, id_col, "combination", seed).drop("combination")


def weighted_sample(rows: DataFrame, n: int, weight: str, id_col: str = "id", seed: int = DEFAULT_SEED,
                    purpose: str = "weighted") -> DataFrame:
    """``n`` rows drawn one after another without replacement, each draw in proportion to weight.

    Each row waits for an exponential time, the shorter the greater its weight, and the first
    ``n`` are kept. So one pass and one cut give the draw, reproducibly. Rows without a positive weight are
    never drawn; if too few have one, all of those are."""
    wait = -F.log(1 - uniform_draw(id_col, seed, purpose)) / F.col(weight)
    drawable = rows.filter(F.col(weight) > 0)
    bucket = F.floor(F.log2(wait + F.lit(1e-12)) * 64)
    return drawable.filter(first_rows(drawable, F.lit("all"), {"all": n}, id_col, wait, bucket))
