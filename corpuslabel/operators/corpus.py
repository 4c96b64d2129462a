"""Selecting, composing and tidying corpus rows.

All operators are narrow (no shuffle) unless they de-duplicate; filters are
written before the text expressions so that Catalyst can push them into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslabel.functions.columns import as_column
from corpuslabel.functions.labels import parse_categories
from corpuslabel.functions.text import SPACE_U, clean_text_serve, clean_text_train
from corpuslabel.session import sized

MIN_YEAR = 2010
ENGLISH = "en"
SEPARATOR = ". "


def is_blank(c: Column) -> Column:
    """NULL or only Unicode whitespace."""
    return c.isNull() | (F.regexp_replace(c, f"{SPACE_U}+", "") == "")


# ---------------------------------------------------------------------------
# Composing text from title and abstract
# ---------------------------------------------------------------------------


def compose_fill(title, abstract) -> Column:
    """Title, ". ", abstract with NULL read as ''; two NULLs give ". "."""
    return F.concat(
        F.coalesce(as_column(title), F.lit("")), F.lit(SEPARATOR),
        F.coalesce(as_column(abstract), F.lit("")),
    )


def compose_fallback(title, abstract) -> Column:
    """Title alone if the abstract is NULL, abstract alone if the title is,
    both joined otherwise; NULL when both are NULL."""
    t, a = as_column(title), as_column(abstract)
    return (
        F.when(a.isNull(), t)
        .when(t.isNull(), a)
        .otherwise(F.concat(t, F.lit(SEPARATOR), a))
    )


def compose_strict(title, abstract) -> Column:
    """Title, ". ", abstract; a NULL or blank field raises an error."""
    t, a = as_column(title), as_column(abstract)
    return (
        F.when(is_blank(t), F.raise_error(F.lit("blank title in strict text composition")))
        .when(is_blank(a), F.raise_error(F.lit("blank abstract in strict text composition")))
        .otherwise(F.concat(t, F.lit(SEPARATOR), a))
    )


def compose_by_language(title, abstract, title_lang, abstract_lang, english=ENGLISH) -> Column:
    """Title alone if the abstract is NULL or known not English; else the
    abstract alone if the title is NULL or known not English; else both.
    A NULL language code is unknown, neither English nor foreign."""
    t, a = as_column(title), as_column(abstract)
    tl, al = as_column(title_lang), as_column(abstract_lang)
    foreign_a = al.isNotNull() & (al != english)
    foreign_t = tl.isNotNull() & (tl != english)
    return (
        F.when(a.isNull() | foreign_a, t)
        .when(t.isNull() | foreign_t, a)
        .otherwise(F.concat(t, F.lit(SEPARATOR), a))
    )


# ---------------------------------------------------------------------------
# Eligibility
# ---------------------------------------------------------------------------


def encode_labels(df: DataFrame, index: DataFrame, label_col: str = "label",
                  out_col: str = "label_id", unlabelled: int = -1) -> DataFrame:
    """Replace label names by their numbers from a label index (label,
    label_id); rows whose label is ``unlabelled`` or unknown get
    ``unlabelled``. The index has one row per distinct label."""
    joined = df.join(index.select(F.col("label").alias("_name"), F.col("label_id").alias("_id")),
                     F.col(label_col) == F.col("_name"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_id"), F.lit(unlabelled)).cast("int")) \
        .drop("_name", "_id")


def eligible_primary(papers: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Merged papers from ``min_year`` on with a title or an abstract (an
    empty string counts as present), plus their serving-cleaned text."""
    t, a = F.col("title_english"), F.col("abstract_english")
    return papers.filter(
        (F.col("year") >= min_year) & (t.isNotNull() | a.isNotNull())
    ).select(
        "merged_id", "title_english", "abstract_english",
        clean_text_serve(compose_fallback(t, a)).alias("text"),
        F.col("year").cast("bigint").alias("year"),
    )


def project_works(works: DataFrame) -> DataFrame:
    """id, title, abstract and the calendar year of the publication date."""
    return works.select(
        "id", "title", "abstract",
        F.year("publication_date").cast("bigint").alias("year"),
    )


def eligible_secondary(
    works: DataFrame, languages: DataFrame, min_year: int = MIN_YEAR,
    english: str = ENGLISH, pre_clean=None,
) -> DataFrame:
    """Source records from ``min_year`` on with a present English field,
    with text composed by language and serving-cleaned. Exact repeats
    collapse. ``pre_clean`` optionally rewrites the projected works first."""
    projected = project_works(works)
    if pre_clean is not None:
        projected = pre_clean(projected)
    return eligible_secondary_projected(projected, languages, min_year, english)


def eligible_secondary_projected(
    projected: DataFrame, languages: DataFrame, min_year: int = MIN_YEAR, english: str = ENGLISH,
) -> DataFrame:
    """:func:`eligible_secondary` over works already projected to
    (id, title, abstract, year). Stored text keys are passed on.

    Only an id with several works or language rows can give repeats, so only
    the rows of such ids are compared and shuffled with their texts."""
    keys = [c for c in ("title_key", "abstract_key") if c in projected.columns]
    langs = languages.select("id", "title_lang", "abstract_lang")
    t, a = F.col("title"), F.col("abstract")
    tl, al = F.col("title_lang"), F.col("abstract_lang")
    rows = (
        projected.filter(F.col("year") >= min_year)
        .join(langs, "id", "left")
        .filter((t.isNotNull() & (tl == english)) | (a.isNotNull() & (al == english)))
    )
    repeated = repeated_ids(projected).union(repeated_ids(langs))

    def cleaned(how: str) -> DataFrame:
        return with_ids(rows, repeated, how).select(
            F.col("id").alias("orig_id"), "title", "abstract",
            clean_text_serve(compose_by_language(t, a, tl, al, english)).alias("text"), "year", *keys)

    return cleaned("left_anti").union(cleaned("left_semi").distinct())


# ---------------------------------------------------------------------------
# The labelled source
# ---------------------------------------------------------------------------


def repeated_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids that more than one row has, NULL included, stored as ``repeated``."""
    return sized(df.groupBy(F.col(id_col).alias("repeated")).count().filter("count > 1").select("repeated"))


def with_ids(df: DataFrame, ids: DataFrame, how: str, id_col: str = "id") -> DataFrame:
    """Rows whose id is (``left_semi``) or is not (``left_anti``) among the repeated ``ids``."""
    return df.join(ids, F.col(id_col).eqNullSafe(F.col("repeated")), how)


def latest_rows(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id: the latest updated, then the greatest title, then the
    greatest of the other columns; NULL is lowest.

    A max over a struct is aggregated partially before the shuffle, so an id
    repeated many times does not end up whole in one task."""
    order = ["updated", "title"] + [c for c in df.columns if c not in (id_col, "updated", "title")]
    best = df.groupBy(id_col).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(c if c == id_col else f"_best.{c}").alias(c) for c in df.columns])


def dedupe_by_id(df: DataFrame, id_col: str = "id", repeated: DataFrame | None = None) -> DataFrame:
    """Keep one row per id, as :func:`latest_rows` chooses it.

    Only rows of repeated ids are compared and shuffled; the others pass as
    they are. ``repeated`` may hold the repeated ids, or more than those."""
    if repeated is None:
        repeated = repeated_ids(df, id_col)
    return with_ids(df, repeated, "left_anti", id_col).unionByName(
        latest_rows(with_ids(df, repeated, "left_semi", id_col), id_col))


def presence_ok(df: DataFrame) -> Column:
    """Title and abstract present and not blank; at least one category."""
    return (
        ~is_blank(F.col("title")) & ~is_blank(F.col("abstract"))
        & (F.coalesce(F.size(parse_categories("categories")), F.lit(0)) > 0)
    )


def prepare_corpus(preprints: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Clean, filter and parse the labelled source: rows with present text
    and categories, the latest row per id, from ``min_year`` on, with
    training-cleaned title, abstract and joined text; empty text dropped.

    Only the rows that stay are cleaned, most of them where they are scanned."""
    usable = preprints.filter(presence_ok(preprints))
    year = F.year("created").cast("bigint")
    latest = dedupe_by_id(usable, repeated=repeated_ids(preprints)).filter(year >= min_year)
    return latest.select(
        "id", "created", "updated", clean_text_train("title").alias("title"),
        clean_text_train("abstract").alias("abstract"), parse_categories("categories").alias("categories"),
        clean_text_train(F.concat("title", F.lit(SEPARATOR), "abstract")).alias("text"),
        year.alias("year")).filter(F.col("text") != "")


def value_counts(df: DataFrame, column: str, count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Count and share of each value of ``column`` (NULL is its own group).

    The total is a scalar subquery, evaluated once by Spark; no value is
    collected by hand."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        column, count_col,
        F.try_divide(F.col(count_col).cast("double"), total).alias(share_col),
    )
