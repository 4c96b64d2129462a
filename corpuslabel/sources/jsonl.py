"""JSON-lines sources and sinks with declared schemas.

Records are parsed with a declared schema (never inferred), so an id such
as ``1010.0220`` stays a string. Malformed lines are detected through the
parser's corrupt-record column rather than by dropping them silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslabel.functions.text import SPACE_U
from corpuslabel.sources.store import folder_is_empty

CORRUPT = "_corrupt_record"
SCORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
])
PENDING_SCHEMA = "id STRING, year BIGINT, text STRING"


def read_jsonl(spark: SparkSession, path: str, schema, fail_fast: bool = True) -> DataFrame:
    """Read a folder or glob of JSON lines with a declared schema. Blank
    lines are skipped; a malformed line, such as one with two objects, fails
    the job unless ``fail_fast`` is off (then it yields NULL fields)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    rows = parse_lines(spark.read.text(path).select(F.col("value").alias("_line")), "_line", schema)
    if fail_fast:
        wrong = F.raise_error(F.concat(F.lit("malformed JSON line: "), F.substring("_line", 1, 200)))
        rows = rows.filter(F.when(F.col("malformed"), wrong.cast("boolean")).otherwise(True))
    return rows.select(*[F.when(~F.col("malformed"), F.col(f.name)).alias(f.name) for f in schema.fields])


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON-lines shards into a new or empty folder;
    a folder that already holds files is refused."""
    spark = df.sparkSession
    if not folder_is_empty(spark, path):
        raise FileExistsError(f"refusing to write into non-empty folder {path}")
    df.write.mode("append").option("encoding", "UTF-8").json(path)


def parse_lines(lines: DataFrame, line_col: str = "line", schema: T.StructType = SCORE_SCHEMA) -> DataFrame:
    """Parse text lines holding one JSON object each. Blank lines are
    dropped. Adds the schema's fields and ``malformed`` (true when the
    line is not a JSON object of the declared types)."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    text = F.col(line_col)
    kept = lines.filter(F.regexp_replace(text, f"{SPACE_U}+", "") != "")
    parsed = kept.withColumn(
        "_parsed", F.from_json(text, with_corrupt, {"mode": "PERMISSIVE",
                                                   "columnNameOfCorruptRecord": CORRUPT}))
    # A parser stops after the first object. In brackets, whatever follows it
    # makes the line a longer array or none at all.
    objects = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>"))
    malformed = (F.col("_parsed").isNull() | F.col(f"_parsed.{CORRUPT}").isNotNull()
                 | (F.coalesce(objects, F.lit(0)) != 1))
    return parsed.select(
        *[c for c in lines.columns],
        *[F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields],
        malformed.alias("malformed"),
    )


def model_of_shard(shard_col: str = "shard"):
    """The model name: the path segment after ``scores/``."""
    return F.regexp_extract(F.col(shard_col), r"(?:^|/)scores/([^/]+)/", 1)


def score_load_report(parsed: DataFrame) -> DataFrame:
    """Per model: lines, malformed lines, NULL ids, repeated ids and the
    resulting status (``loaded``, ``malformed`` or ``failed_id_check``)."""
    per_id = parsed.filter(~F.col("malformed")).groupBy("model", "id").agg(
        F.count(F.lit(1)).alias("n"))
    ids = per_id.groupBy("model").agg(
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("n_null_ids"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n") - 1).otherwise(0))
        .alias("n_repeated_ids"))
    lines = parsed.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("malformed").alias("n_malformed"))
    report = lines.join(ids, "model", "left").fillna(0, ["n_null_ids", "n_repeated_ids"])
    return report.withColumn(
        "status",
        F.when(F.col("n_malformed") > 0, "malformed")
        .when((F.col("n_null_ids") + F.col("n_repeated_ids")) > 0, "failed_id_check")
        .otherwise("loaded"),
    )


def load_scorer_output(score_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw scorer output lines (shard, line_no, line). Returns the rows
    of models that loaded and passed their id check, and the per-model
    report. A failure of one model leaves the others loaded."""
    parsed = parse_lines(score_lines.withColumn("model", model_of_shard("shard")))
    report = score_load_report(parsed)
    good = report.filter(F.col("status") == "loaded").select("model")
    rows = parsed.join(good, "model", "left_semi").select("model", "id", "prediction", "probability")
    return rows, report


def load_jsonl_table(spark: SparkSession, path: str, schema, required=(), store=None,
                     table: str | None = None) -> DataFrame:
    """Load JSON-lines shards with a declared schema into a table. Fields
    listed in ``required`` must never be NULL (the reader itself does not
    enforce NOT NULL); a violation raises before anything is stored. With
    a ``store`` the rows replace ``table`` there and are read back."""
    rows = read_jsonl(spark, path, schema)
    if required:
        nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
        bad = {c: nulls[c] for c in required if nulls[c]}
        if bad:
            raise ValueError(f"required fields hold NULL values: {bad}")
    if store is not None:
        return store.write(table, rows)
    return rows
