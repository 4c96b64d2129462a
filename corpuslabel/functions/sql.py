"""SQL-callable text functions.

``register_text_functions`` makes the serving cleaner and its steps
callable from SQL for the rest of the session. The Unicode steps use the
vectorised pandas normalizer, which Spark treats as deterministic, so the
functions may appear in WHERE clauses and in join conditions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from corpuslabel.functions import text as T

# SQL names of the registered functions.
SQL_FUNCTIONS = (
    "drop_inline_math", "drop_punctuation_serve", "mask_currency", "fold_accents_serve",
    "mask_numbers_serve", "squeeze_whitespace_serve", "clean_text_serve",
)


def _sql_literal(pattern: str) -> str:
    """A Java regex as a SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_text_functions(spark: SparkSession) -> list[str]:
    """Register the serving cleaner and its six steps as SQL functions."""
    spark.udf.register("unicode_nfkc", T._python_normalizer("NFKC"))
    spark.udf.register("unicode_nfkd", T._python_normalizer("NFKD"))
    bodies = {
        "drop_inline_math": (
            f"regexp_replace(text, {_sql_literal(T.SPACE_INLINE_A + '*' + chr(92) + '$[^$]+' + chr(92) + '$' + T.SPACE_INLINE_A + '*')}, ' ')"),
        "drop_punctuation_serve": f"regexp_replace(text, {_sql_literal(r'[\p{P}&&[^.\-\\]]+')}, ' ')",
        "mask_currency": f"regexp_replace(text, {_sql_literal(T.CURRENCY_CLASS)}, '_CUR_')",
        "fold_accents_serve": f"regexp_replace(unicode_nfkd(text), {_sql_literal(r'\p{M}')}, '')",
        "mask_numbers_serve": f"regexp_replace(text, {_sql_literal(T.number_pattern('serve'))}, '_NUMBER_')",
        "squeeze_whitespace_serve": f"trim(regexp_replace(text, {_sql_literal(T.SPACE_A + '+')}, ' '))",
        "clean_text_serve": (
            "squeeze_whitespace_serve(mask_numbers_serve(fold_accents_serve(mask_currency("
            "drop_punctuation_serve(unicode_nfkc(drop_inline_math(text)))))))"),
    }
    for name in SQL_FUNCTIONS:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
            f"RETURN {bodies[name]}"
        )
    return list(SQL_FUNCTIONS)
