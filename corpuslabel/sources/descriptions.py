"""Column descriptions stored as Spark column metadata.

Spark keeps ``metadata["comment"]`` in the Parquet schema it writes, so the
descriptions travel with the published table and its snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Descriptions of the published primary predictions, in table order.
PRIMARY_PREDICTION_DESCRIPTIONS = {
    "merged_id": "Merged paper ID",
    "year": "Publication year restricted to 2010+ for predictions",
    "ai": "AI classifier prediction",
    "cyber": "Cyber classifier prediction",
    "nlp": "NLP classifier prediction",
    "cv": "CV classifier prediction",
    "robotics": "Robotics classifier prediction",
    "ai_filtered": "Deprecated. Same as 'ai' but included for backwards compatibility",
    "cyber_filtered": "Deprecated. Same as 'cyber' but included for backwards compatibility",
    "nlp_filtered": "Deprecated. Same as 'nlp' but included for backwards compatibility",
    "cv_filtered": "Deprecated. Same as 'cv' but included for backwards compatibility",
    "robotics_filtered": "Deprecated. Same as 'robotics' but included for backwards compatibility",
    "legacy_id": "Deprecated. Same as 'merged_id' but included for backwards compatibility",
}

# Descriptions of the published secondary predictions, in table order.
SECONDARY_PREDICTION_DESCRIPTIONS = {
    "orig_id": "Source work ID",
    "year": "Publication year of the source work",
    "ai": "AI classifier prediction",
    "cyber": "Cyber classifier prediction",
    "nlp": "NLP classifier prediction",
    "cv": "CV classifier prediction",
    "robotics": "Robotics classifier prediction",
    "ai_filtered": "Deprecated. Same as 'ai' but included for backwards compatibility",
    "cyber_filtered": "Deprecated. Same as 'cyber' but included for backwards compatibility",
    "nlp_filtered": "Deprecated. Same as 'nlp' but included for backwards compatibility",
    "cv_filtered": "Deprecated. Same as 'cv' but included for backwards compatibility",
    "robotics_filtered": "Deprecated. Same as 'robotics' but included for backwards compatibility",
}


def document_columns(df: DataFrame, descriptions: dict) -> DataFrame:
    """Attach each known description as the column's ``comment`` metadata."""
    for name in df.columns:
        if name in descriptions:
            meta = dict(df.schema[name].metadata)
            meta["comment"] = descriptions[name]
            df = df.withMetadata(name, meta)
    return df


def list_column_descriptions(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: name, stored description, position.

    Reads only the schema, never the rows."""
    rows = [
        (f.name, f.metadata.get("comment"), i) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "column_name string, description string, position int")
