"""Scans of the stored tables, each with its declared schema.

A table named ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a
folder of part files).  Reading with an explicit schema keeps identifiers as
strings and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewpulse.schema import (
    APPLIED_BATCHES_SCHEMA,
    COUNTRY_DAYNIGHT_SCHEMA,
    MESSAGE_SCHEMA,
    PRIOR_PUBLISHER_CLIPS_SCHEMA,
    PRIOR_PUBLISHER_TOTALS_SCHEMA,
    VIEW_EVENT_SCHEMA,
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "view_events": VIEW_EVENT_SCHEMA,
    "view_messages": MESSAGE_SCHEMA,
    "prior_publisher_totals": PRIOR_PUBLISHER_TOTALS_SCHEMA,
    "prior_publisher_clips": PRIOR_PUBLISHER_CLIPS_SCHEMA,
    "prior_country_daynight": COUNTRY_DAYNIGHT_SCHEMA,
    "applied_batches": APPLIED_BATCHES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def view_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_events")


def view_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_messages")


def prior_publisher_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_publisher_totals")


def prior_publisher_clips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_publisher_clips")


def prior_country_daynight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prior_country_daynight")


def applied_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applied_batches")


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Events from Parquet or JSON-lines files at ``path`` with the declared event schema.

    JSON input may omit ``batch_id`` (it is then null) and may hold extra
    fields (ignored); single quotes and ``NaN`` are accepted.
    """
    if fmt == "parquet":
        return spark.read.schema(VIEW_EVENT_SCHEMA).parquet(path)
    if fmt == "json":
        return (
            spark.read.schema(VIEW_EVENT_SCHEMA)
            .option("allowSingleQuotes", "true")
            .option("allowNonNumericNumbers", "true")
            .option("mode", "PERMISSIVE")
            .json(path)
        )
    raise ValueError(f"unsupported event format {fmt!r}")
