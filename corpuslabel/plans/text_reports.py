"""Text operators applied to the primary corpus.

Each report reads the merged papers and applies one cleaning operator to
their abstracts, one output row per paper: ``merged_id`` and ``value``.
These are the building blocks of the two cleaners, exposed over a whole
table so their behaviour can be inspected and compared at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslabel.functions import text as T
from corpuslabel.sources.tables import read_table, spread


def _abstracts(spark: SparkSession, base: str, fn) -> DataFrame:
    papers = read_table(spark, base, "merged_papers", ["merged_id", "abstract_english"])
    return papers.select("merged_id", fn(F.col("abstract_english")).alias("value"))


def drop_inline_math(spark: SparkSession, base: str) -> DataFrame:
    """Inline math spans removed from abstracts."""
    return _abstracts(spark, base, T.drop_inline_math)


def unicode_form(spark: SparkSession, base: str) -> DataFrame:
    """Abstracts in Unicode NFKC."""
    return _abstracts(spark, base, lambda c: T.unicode_form(c, "NFKC"))


def drop_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Every punctuation character of the abstracts replaced by a space."""
    return _abstracts(spark, base, T.drop_punctuation)


def drop_punctuation_keep_periods(spark: SparkSession, base: str) -> DataFrame:
    """Punctuation other than the full stop replaced by spaces."""
    return _abstracts(spark, base, T.drop_punctuation_keep_periods)


def drop_marks(spark: SparkSession, base: str) -> DataFrame:
    """Runs of , ; : ( ) replaced by one space."""
    return _abstracts(spark, base, lambda c: T.drop_marks(c, ",;:()"))


def drop_punctuation_serve(spark: SparkSession, base: str) -> DataFrame:
    """Serving-profile punctuation removal."""
    return _abstracts(spark, base, T.drop_punctuation_serve)


def fold_accents(spark: SparkSession, base: str) -> DataFrame:
    """Accents folded under the default, fast and serving profiles."""
    papers = read_table(spark, base, "merged_papers", ["merged_id", "abstract_english"])
    a = F.col("abstract_english")
    return papers.select(
        "merged_id",
        T.fold_accents(a, "default").alias("value_default"),
        T.fold_accents(a, "fast").alias("value_fast"),
        T.fold_accents(a, "serve").alias("value_serve"),
    )


def mask_currency(spark: SparkSession, base: str) -> DataFrame:
    """Currency symbols replaced by ``_CUR_``."""
    return _abstracts(spark, base, T.mask_currency)


def mask_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Numbers replaced by ``_NUMBER_`` (Unicode classes)."""
    return _abstracts(spark, base, T.mask_numbers)


def squeeze_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """Whitespace runs collapsed, ends trimmed."""
    return _abstracts(spark, base, T.squeeze_whitespace)


def join_hyphenated(spark: SparkSession, base: str) -> DataFrame:
    """Words broken by a hyphen and whitespace rejoined."""
    return _abstracts(spark, base, T.join_hyphenated)


def ascii_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Typographic quotes replaced by ASCII quotes."""
    return _abstracts(spark, base, T.ascii_quotes)


def mask_urls(spark: SparkSession, base: str) -> DataFrame:
    """Web addresses replaced by ``_URL_``."""
    return _abstracts(spark, base, T.mask_urls)


def mask_emails(spark: SparkSession, base: str) -> DataFrame:
    """E-mail addresses replaced by ``_EMAIL_``."""
    return _abstracts(spark, base, T.mask_emails)


def mask_phones(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers replaced by ``_PHONE_``."""
    return _abstracts(spark, base, T.mask_phones)


def mask_handles(spark: SparkSession, base: str) -> DataFrame:
    """User handles replaced by ``_USER_``."""
    return _abstracts(spark, base, T.mask_handles)


def mask_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags replaced by ``_TAG_``."""
    return _abstracts(spark, base, T.mask_hashtags)


def mask_emoji(spark: SparkSession, base: str) -> DataFrame:
    """Emoji and pictographs replaced by ``_EMOJI_``."""
    return _abstracts(spark, base, T.mask_emoji)


def drop_copyright(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased abstracts with copyright notices cut."""
    return _abstracts(spark, base, T.drop_copyright)


def clean_text_train(spark: SparkSession, base: str) -> DataFrame:
    """Training-profile cleaner over abstracts."""
    return _abstracts(spark, base, T.clean_text_train)


def clean_text_serve(spark: SparkSession, base: str) -> DataFrame:
    """Serving-profile cleaner over abstracts."""
    return _abstracts(spark, base, T.clean_text_serve)


def clean_profile_diff(spark: SparkSession, base: str) -> DataFrame:
    """How many texts the training and serving cleaners turn into different
    strings, per source table: one aggregation pass per table, unioned."""
    sources = [
        ("merged_papers", "merged_id", "abstract_english"),
        ("works", "id", "abstract"),
        ("preprints", "id", "abstract"),
    ]
    parts = []
    for label, key, column in sources:
        c = F.col(column)
        df = read_table(spark, base, label, [key, column]).filter(c.isNotNull())
        cleaned = spread(df, key).select(T.clean_text_train(c).alias("t"), T.clean_text_serve(c).alias("s"))
        parts.append(cleaned.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_texts"),
            F.count_if(F.col("t") != F.col("s")).cast("bigint").alias("n_differ"),
        ).select(F.lit(label).alias("source"), "n_texts", "n_differ"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(
        "share", F.coalesce(F.try_divide(F.col("n_differ").cast("double"), F.col("n_texts")), F.lit(0.0)))


def sql_text_functions(spark: SparkSession, base: str) -> DataFrame:
    """The serving cleaner applied to titles and abstracts through the
    registered SQL functions."""
    from corpuslabel.functions.sql import register_text_functions
    register_text_functions(spark)
    view = "corpuslabel_merged_papers"
    read_table(spark, base, "merged_papers", ["merged_id", "title_english", "abstract_english"]) \
        .createOrReplaceTempView(view)
    return spark.sql(
        "SELECT merged_id, clean_text_serve(title_english) AS title_clean, "
        f"clean_text_serve(abstract_english) AS abstract_clean FROM {view}")
