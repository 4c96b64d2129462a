"""Change detection and merging for the incremental predictions refresh.

A paper is rescored only when its id is new or when the serving-cleaned
title or abstract changed since the state was written. Those cleaned forms
are compared through fixed-size digests (``title_key`` and
``abstract_key``), so the joins shuffle 64 bytes per row instead of whole
texts. Every join has an equality key; no join emits pairs beyond equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.functions.labels import (
    FLAG_COLUMNS, FLAG_OF_MODEL, FLAGS, MODELS, logit_prediction, logit_probability,
)
from corpuslabel.functions.text import norm
from corpuslabel.operators.corpus import repeated_ids, with_ids
from corpuslabel.session import sized

ENGLISH = "en"


def text_key(col) -> Column:
    """Digest of the change-detection form of a field (NULL reads as '')."""
    return F.unhex(F.sha2(norm(col), 256))


def with_keys(df: DataFrame, title: str, abstract: str) -> DataFrame:
    """Add ``title_key`` and ``abstract_key`` unless already present (jobs
    store them with the eligible and state rows so each field is cleaned
    once per run)."""
    if "title_key" in df.columns and "abstract_key" in df.columns:
        return df
    return df.withColumn("title_key", text_key(title)).withColumn("abstract_key", text_key(abstract))


def state_keys(state: DataFrame, id_col: str, title: str, abstract: str, id_as: str = "id") -> DataFrame:
    """id and text keys of a state table (reusing stored keys if present)."""
    keyed = with_keys(state, title, abstract)
    return keyed.select(F.col(id_col).alias(id_as), "title_key", "abstract_key")


def pending_inputs(eligible: DataFrame, state: DataFrame) -> DataFrame:
    """Eligible primary papers with no state row of equal id and equal
    change-detection title and abstract: (id, year, text)."""
    e = with_keys(eligible, "title_english", "abstract_english").withColumnRenamed("merged_id", "id")
    s = state_keys(state, "merged_id", "title_english", "abstract_english")
    return e.join(s, ["id", "title_key", "abstract_key"], "left_anti").select("id", "year", "text")


def carry_forward(eligible: DataFrame, state: DataFrame, pending: DataFrame) -> DataFrame:
    """State rows of papers still eligible with unchanged text and not
    pending; the state's year, flags and legacy id are kept."""
    e = with_keys(eligible, "title_english", "abstract_english") \
        .select("merged_id", "title_key", "abstract_key")
    s = with_keys(state, "title_english", "abstract_english")
    kept = s.join(e, ["merged_id", "title_key", "abstract_key"], "inner")
    kept = kept.join(pending.select(F.col("id").alias("merged_id")), "merged_id", "left_anti")
    return kept.select("merged_id", "year", *FLAG_COLUMNS, "legacy_id")


def decode_wide(scores: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id with ``<model>_prediction`` and ``<model>_probability``
    for each model, from a table of two-logit arrays per model."""
    cols = [F.col(id_col)]
    for m in MODELS:
        cols.append(logit_prediction(m).alias(f"{m}_prediction"))
        cols.append(logit_probability(m).alias(f"{m}_probability"))
    return scores.select(*cols)


def decode_long(logits: DataFrame, models=MODELS) -> DataFrame:
    """One row per id and model: (id, model, prediction, probability)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("logits")) for m in models])
    long = logits.select("id", F.inline(pairs))
    return long.select(
        "id", "model", logit_prediction("logits").alias("prediction"),
        logit_probability("logits").alias("probability"),
    )


def score_pending(pending: DataFrame, logits: DataFrame) -> DataFrame:
    """Score pending rows with the five models: each model reads the
    id's logit pair. Pending ids without logits are dropped."""
    return decode_wide(pending.select("id").join(logits, "id", "inner"))


def flags_from_scores(scored: DataFrame, key: str) -> list:
    """Boolean flag columns (and their deprecated copies) from the
    ``<model>_prediction`` columns."""
    cols = []
    for m in MODELS:
        cols.append((F.col(f"{m}_prediction") == 1).alias(FLAG_OF_MODEL[m]))
    for f in FLAGS:
        model = [m for m, flag in FLAG_OF_MODEL.items() if flag == f][0]
        cols.append((F.col(f"{model}_prediction") == 1).alias(f"{f}_filtered"))
    return cols


def assemble_predictions(pending: DataFrame, scored: DataFrame) -> DataFrame:
    """Wide flag rows for scored pending papers: merged_id, year, flags and
    legacy_id (= merged_id)."""
    joined = pending.select("id", "year").join(scored, "id", "inner")
    return joined.select(
        F.col("id").alias("merged_id"), "year", *flags_from_scores(joined, "id"),
        F.col("id").alias("legacy_id"),
    )


def merge_primary(new: DataFrame, carried: DataFrame) -> DataFrame:
    """Distinct union of new and carried primary predictions."""
    cols = ["merged_id", "year", *FLAG_COLUMNS, "legacy_id"]
    return new.select(*cols).unionByName(carried.select(*cols)).distinct()


def build_state(predictions: DataFrame, eligible: DataFrame, key: str = "merged_id",
                title: str = "title_english", abstract: str = "abstract_english") -> DataFrame:
    """Published predictions with the current raw title and abstract."""
    return predictions.join(eligible.select(key, title, abstract), key, "inner")


# ---------------------------------------------------------------------------
# Secondary corpus
# ---------------------------------------------------------------------------


def transfer_predictions(
    primary_predictions: DataFrame, eligible_primary: DataFrame, links: DataFrame,
    projected_works: DataFrame, languages: DataFrame, dataset: str = "openalex",
) -> DataFrame:
    """Published primary flags for linked secondary records whose text
    matches the merged paper's: per field, the change-detection forms are
    equal, or the primary field is NULL and the record's field is known to
    be foreign. Output: orig_id, flags, the record's title, abstract, year."""
    prim = with_keys(eligible_primary, "title_english", "abstract_english").select(
        "merged_id", F.col("title_english").isNull().alias("p_title_null"),
        F.col("abstract_english").isNull().alias("p_abstract_null"),
        F.col("title_key").alias("p_title_key"), F.col("abstract_key").alias("p_abstract_key"),
    )
    link = links.filter(F.col("dataset") == dataset).select("merged_id", "orig_id")
    works = projected_works.withColumnRenamed("id", "orig_id")
    if "title_key" not in works.columns:
        # Only linked works are cleaned, and each of them once.
        works = sized(with_keys(works.join(link, "orig_id", "left_semi"), "title", "abstract"))
    keys = ["orig_id", "title_key", "abstract_key"]
    langs = languages.select(F.col("id").alias("orig_id"), "title_lang", "abstract_lang")
    tl, al = F.col("title_lang"), F.col("abstract_lang")
    title_ok = (F.col("title_key") == F.col("p_title_key")) | (
        F.col("p_title_null") & tl.isNotNull() & (tl != ENGLISH))
    abstract_ok = (F.col("abstract_key") == F.col("p_abstract_key")) | (
        F.col("p_abstract_null") & al.isNotNull() & (al != ENGLISH))
    # Ids, keys and flags find the matches; texts are attached to those alone.
    matched = (
        primary_predictions.select("merged_id", *FLAG_COLUMNS)
        .join(prim, "merged_id").join(link, "merged_id").join(works.select(*keys), "orig_id")
        .join(langs, "orig_id", "left").filter(title_ok & abstract_ok).select(*keys, *FLAG_COLUMNS).distinct()
    )
    found = works.join(matched, keys).select("orig_id", *FLAG_COLUMNS, "title", "abstract", "year")
    repeated = repeated_ids(works, "orig_id")
    return with_ids(found, repeated, "left_anti", "orig_id").union(
        with_ids(found, repeated, "left_semi", "orig_id").distinct())


def rows_of_eligible(projected_works: DataFrame, eligible: DataFrame) -> DataFrame:
    """All rows of the works that ``eligible`` has, with their text keys.

    Eligible rows have theirs already. Only an id with several rows can have others, so
    few are cleaned here; works that can't be published are not cleaned at all."""
    ids = eligible.select(F.col("orig_id").alias("id"))
    several = with_ids(projected_works, repeated_ids(projected_works), "left_semi").join(ids, "id", "left_semi")
    own = with_keys(eligible, "title", "abstract").withColumnRenamed("orig_id", "id")
    columns = ["id", "title", "abstract", "year", "title_key", "abstract_key"]
    return own.select(*columns).union(with_keys(several, "title", "abstract").select(*columns))


def pending_inputs_linked(eligible: DataFrame, state: DataFrame, transferred: DataFrame) -> DataFrame:
    """Eligible secondary records with no state row of equal id and text
    keys, excluding records that receive a transferred prediction:
    (id, text, year), distinct as the eligible rows are."""
    e = with_keys(eligible, "title", "abstract").withColumnRenamed("orig_id", "id")
    s = state_keys(state, "orig_id", "title", "abstract")
    t = transferred.select(F.col("orig_id").alias("id"))
    return (
        e.join(s, ["id", "title_key", "abstract_key"], "left_anti")
        .join(t, "id", "left_anti")
        .select("id", "text", "year")
    )


def merge_secondary(
    new_scored: DataFrame, pending: DataFrame, projected_works: DataFrame,
    transferred: DataFrame, eligible: DataFrame, state: DataFrame,
) -> DataFrame:
    """Distinct union of new, transferred-and-eligible and carried secondary
    predictions (orig_id, year, flags). Carried rows take the current year."""
    cols = ["orig_id", "year", *FLAG_COLUMNS]
    new_ids = pending.select("id").distinct().join(new_scored, "id", "inner")
    years = projected_works.select("id", "year")
    new = new_ids.join(years, "id", "left").select(
        F.col("id").alias("orig_id"), "year", *flags_from_scores(new_ids, "id"),
    )
    eligible_ids = eligible.select("orig_id").distinct()
    moved = transferred.join(eligible_ids, "orig_id", "left_semi").select(*cols)
    carried = carried_secondary(eligible, state, pending, transferred)
    return new.select(*cols).unionByName(moved).unionByName(carried).distinct()


def carried_secondary(eligible: DataFrame, state: DataFrame, pending: DataFrame,
                      transferred: DataFrame) -> DataFrame:
    """The carried part of the secondary merge, for reporting."""
    cols = ["orig_id", "year", *FLAG_COLUMNS]
    e = with_keys(eligible, "title", "abstract").select("orig_id", "title_key", "abstract_key", "year")
    s = with_keys(state.drop("year"), "title", "abstract")
    return (
        s.join(e, ["orig_id", "title_key", "abstract_key"], "inner")
        .join(pending.select(F.col("id").alias("orig_id")), "orig_id", "left_anti")
        .join(transferred.select("orig_id"), "orig_id", "left_anti")
        .select(*cols)
    )


def build_secondary_state(predictions: DataFrame, eligible: DataFrame) -> DataFrame:
    """Secondary predictions with the eligible row's raw title, abstract
    and year, for the next run, which need not clean them again if the
    eligible row has its text keys."""
    texts = ["title", "abstract", "year", *[c for c in ("title_key", "abstract_key") if c in eligible.columns]]
    return predictions.drop("year").join(eligible.select("orig_id", *texts), "orig_id", "inner") \
        .select("orig_id", *FLAG_COLUMNS, *texts)


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (added) or holds with other values
    (changed), and keys that only ``old`` has (removed, other columns NULL).
    Both tables have one row per key and the same columns."""
    values = [c for c in new.columns if c != key]
    sides = old.select(key, F.struct(*values).alias("before")).join(
        new.select(key, F.struct(*values).alias("after")), key, "full")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return sides.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        key, change.alias("change"), *[F.col(f"after.{c}").alias(c) for c in values])
