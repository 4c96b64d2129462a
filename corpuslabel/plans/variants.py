"""Binary dataset variants of the training set.

A variant takes one topic's label and a recipe: subsample every split, balance
the train split, add weak negatives to it. ``catalogue`` names all of them.

``build_variants`` builds any number of variants in one pass over the examples.
What a recipe keeps depends on a few cut points per split or topic, found
beforehand; each example then lists the variants that it belongs to. The result
is written partitioned by variant and split without a shuffle, so one variant
or split can be loaded by name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions.labels import TOPIC_CATEGORIES, binary_label
from corpuslabel.operators import sampling
from corpuslabel.operators.checks import CheckFailed
from corpuslabel.plans.datasets import SPLITS, clean_pool_text, one_row_per_work
from corpuslabel.session import sized

# Topic names in variant names, with the label task of each.
TOPIC_NAMES = {"AI": "ai", "CV": "cv", "NLP": "nlp", "RO": "ro", "Cyber": "cyber"}
EXAMPLE_SCHEMA = "id string, text string, label int, variant string, split string"
REPORT_SCHEMA = ("variant string, split string, base_rows bigint, rows bigint, positives bigint, "
                 "positive_share double, built boolean")


@dataclass(frozen=True)
class VariantSpec:
    name: str
    topic: str
    sample_pct: int = 100
    ratio: int | None = None
    negatives_pct: int | None = None


def catalogue() -> list[VariantSpec]:
    """Every topic in eleven recipes of subsampling, balancing and weak negatives."""
    specs = []
    for name, topic in TOPIC_NAMES.items():
        specs.append(VariantSpec(name, topic))
        specs += [VariantSpec(f"{name} {pct}-pct Subsample", topic, pct) for pct in (10, 1)]
        for ratio in (4, 2):
            balanced = f"{name} Undersample {ratio}-to-1"
            specs.append(VariantSpec(balanced, topic, ratio=ratio))
            specs += [VariantSpec(f"{balanced} with {pct}-pct Subsample", topic, pct, ratio) for pct in (10, 1)]
        specs.append(VariantSpec(f"{name} with 10-pct Weak Negatives", topic, negatives_pct=10))
        specs.append(VariantSpec(f"{name} 10-pct Subsample with 10-pct Weak Negatives", topic, 10, negatives_pct=10))
    return specs


@dataclass
class Variants:
    """Stored examples, the reason of each variant that failed, and a report
    of one row per variant and split."""
    examples: DataFrame
    failed: dict
    report: DataFrame

    def load(self, name: str, split: str | None = None) -> DataFrame:
        rows = self.examples.filter(F.col("variant") == name)
        return rows if split is None else rows.filter(F.col("split") == split)


def build_variants(spark: SparkSession, splits: DataFrame, specs: list[VariantSpec], out: str,
                   works: DataFrame | None = None, frame: DataFrame | None = None,
                   need_both_labels: bool = True, seed: int = sampling.DEFAULT_SEED) -> Variants:
    """Build ``specs`` from the stored ``splits`` (split, id, text, categories)
    and write them under ``out``. Weak negatives are ``frame`` ids that no
    example has, with the text of their ``works`` row.

    A variant that cannot be balanced fails alone and has no rows. So does one
    to balance whose train split lacks a label; without ``need_both_labels`` its
    train split is empty and the others stay. One that breaks its sizes or class share raises :class:`CheckFailed`."""
    if any(s.negatives_pct for s in specs) and (works is None or frame is None):
        raise ValueError("variants with weak negatives need works and their sampling frame")
    base = sampling.group_sizes(splits, "split")
    split, hashed = F.col("split"), sampling.seeded_hash("id", seed, "undersample")
    in_train = split == "train"
    label = {t: binary_label("categories", TOPIC_CATEGORIES[t]) for t in {s.topic for s in specs}}
    sampled = {100: F.lit(True)}
    for pct in {s.sample_pct for s in specs} - {100}:
        quotas = {name: sampling.half_even(n, pct) for name, n in base.items()}
        sampled[pct] = sampling.first_hashed(splits, split, quotas, "id", seed, "subsample")

    minority, cuts, failed = _balance(splits.filter(in_train), specs, label, sampled, hashed, need_both_labels)
    member = []
    for s in specs:
        if s.name in failed:
            continue
        kept = sampled[s.sample_pct]
        if s.ratio:
            kept = kept & (~in_train | (label[s.topic] == minority[s.name])
                           | sampling.up_to(cuts.get(s.name), hashed))
        member.append(F.when(kept, F.struct(F.lit(s.name).alias("variant"), label[s.topic].alias("label"))))
    examples = spark.createDataFrame([], EXAMPLE_SCHEMA)
    if member:
        examples = splits.select("split", "id", "text", F.explode(F.array_compact(F.array(*member))).alias("v")) \
            .select("id", "text", "v.label", "v.variant", "split")

    extra = {s.name: sampling.half_even(sampling.half_even(base.get("train", 0), s.sample_pct), s.negatives_pct)
             for s in specs if s.negatives_pct}
    if extra:
        unused = sized(frame.select("id").distinct().join(splits.select("id"), "id", "left_anti"))
        available = unused.count()
        extra = {name: min(n, available) for name, n in extra.items()}
        examples = examples.unionByName(_weak_negatives(unused, works, extra, seed))

    examples.write.mode("errorifexists").partitionBy("variant", "split").parquet(f"{out}/variants")
    stored = spark.read.schema(EXAMPLE_SCHEMA).parquet(f"{out}/variants").select(
        "variant", "split", "id", "text", "label")
    rows = _report(stored, specs, base, failed)
    check_variants(rows, specs, extra)
    return Variants(stored, failed, spark.createDataFrame(rows, REPORT_SCHEMA))


def _balance(train: DataFrame, specs, label: dict, sampled: dict, hashed, need_both: bool):
    """For each variant with a ratio: its rarer label, the last row of the other
    label that it keeps, or why it fails. Only keys are counted and compared,
    once per topic and subsample."""
    specs = [s for s in specs if s.ratio]
    if not specs:
        return {}, {}, {}
    groups = {f"{s.topic} {s.sample_pct}": s for s in specs}
    counts = train.agg(*[
        F.count_if(sampled[s.sample_pct] & (label[s.topic] == value)).alias(f"{group} {value}")
        for group, s in groups.items() for value in (0, 1)]).first()
    minority, quotas, failed = {}, [], {}
    for s in specs:
        group = f"{s.topic} {s.sample_pct}"
        ones, zeros = counts[f"{group} 1"], counts[f"{group} 0"]
        if need_both and not (ones and zeros):
            failed[s.name] = "the train split lacks a label"
            continue
        try:
            minority[s.name], wanted = sampling.balance(ones, zeros, s.ratio)
        except ValueError as reason:
            failed[s.name] = str(reason)
            continue
        quotas.append((f"{group} {1 - minority[s.name]}", s.name, wanted))
    if not quotas:
        return minority, {}, failed
    majority = F.array_compact(F.array(*[
        F.when(sampled[s.sample_pct], F.concat(F.lit(f"{group} "), label[s.topic].cast("string")))
        for group, s in groups.items()]))
    rows = train.select("id", F.explode(majority).alias("group")).filter(
        F.col("group").isin(sorted({q[0] for q in quotas})))
    wanted = train.sparkSession.createDataFrame(quotas, "group string, variant string, quota bigint")
    cuts = sampling.cut_points(rows, wanted, ["group"], hashed, sampling.hash_bucket(hashed))
    return minority, {r["variant"]: r["cut"] for r in cuts.collect()}, failed


def _weak_negatives(ids: DataFrame, works: DataFrame, quotas: dict, seed: int) -> DataFrame:
    """The first ids of a seeded order for each variant, with cleaned text and label 0."""
    member = F.array_compact(F.array(*[
        F.when(sampling.first_hashed(ids, F.lit("all"), {"all": n}, "id", seed, "weak_negatives"),
               F.array(*[F.lit(name) for name, m in quotas.items() if m == n]))
        for n in sorted(set(quotas.values()))]))
    chosen = sized(ids.select("id", F.flatten(member).alias("variants")).filter(F.size("variants") > 0))
    texts = clean_pool_text(one_row_per_work(works, chosen.select("id")))
    return texts.join(chosen, "id").select(
        "id", "text", F.lit(0).alias("label"), F.explode("variants").alias("variant"), F.lit("train").alias("split"))


def _report(examples: DataFrame, specs, base: dict, failed: dict) -> list[tuple]:
    """One tuple per variant and split, also where there are no rows."""
    counted = {(r["variant"], r["split"]): r for r in examples.groupBy("variant", "split").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("ones"),
        F.count_if(F.col("label") == 0).alias("zeros")).collect()}
    rows = []
    for s in specs:
        for split in SPLITS:
            got = counted.get((s.name, split))
            n, ones = (got["n"], got["ones"]) if got else (0, 0)
            if got and ones + got["zeros"] != n:
                raise CheckFailed(f"{s.name}, {split}: labels outside 0 and 1")
            rows.append((s.name, split, base.get(split, 0), n, ones, ones / n if n else None, s.name not in failed))
    return rows


def check_variants(report: list[tuple], specs: list[VariantSpec], extra: dict) -> None:
    """Raise :class:`CheckFailed` if a built variant's split has a wrong size, a
    balanced one a wrong class share, or weak negatives changed the positives.
    ``extra`` gives the weak negatives that a variant's train split gained."""
    by_name = {s.name: s for s in specs}
    positives = {(by_name[r[0]].topic, by_name[r[0]].sample_pct, r[1]): r[4] for r in report
                 if not by_name[r[0]].ratio and not by_name[r[0]].negatives_pct}
    for name, split, base_rows, rows, ones, _, built in report:
        s = by_name[name]
        if not built:
            right = rows == 0
        elif s.ratio and split == "train":
            right = rows == min(ones, rows - ones) * (s.ratio + 1)
        else:
            right = rows == sampling.half_even(base_rows, s.sample_pct) + (extra.get(name, 0) if split == "train" else 0)
            right = right and ones == positives.get((s.topic, s.sample_pct, split), ones)
        if not right:
            raise CheckFailed(f"{name}, {split}: {rows} rows with {ones} positives from {base_rows}")
