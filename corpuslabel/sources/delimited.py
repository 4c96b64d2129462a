"""Delimited text sinks (CSV with a header, TSV).

Empty strings are written as a quoted empty field and NULL as ``\\N``, so
both survive a round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuslabel.sources.store import folder_is_empty

NULL_MARK = "\\N"


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write with a header line, quoting fields that hold the separator,
    quotes or newlines; a folder that already holds files is refused."""
    if not folder_is_empty(df.sparkSession, path):
        raise FileExistsError(f"refusing to write into non-empty folder {path}")
    (df.write.mode("append").option("header", True).option("sep", sep)
     .option("nullValue", NULL_MARK).option("emptyValue", '""')
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read back what :func:`write_delimited` wrote, multi-line fields included."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("nullValue", NULL_MARK).option("emptyValue", "")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
