"""Per-country day/night statistics and event labels over ``view_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.time import daynight, wall_time
from viewpulse.operators import history as H
from viewpulse.operators import reports as RP
from viewpulse.operators import statistics as S
from viewpulse.schema import EVENT_ID, TIMESTAMP
from viewpulse.sources.tables import view_events


def event_daynight_label(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Every event with its wall-clock time in ``tz`` and its day/night label."""
    events = view_events(spark, tables_dir)
    return events.select(
        EVENT_ID, TIMESTAMP, wall_time(TIMESTAMP, tz).alias("wall_time"), daynight(TIMESTAMP, tz).alias("daynight")
    )


def country_daynight_views(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Views per country and day/night (UTC by default)."""
    return S.country_daynight_counts(view_events(spark, tables_dir), tz)


def country_daynight_views_tz(spark: SparkSession, tables_dir: str, tz: str = "Europe/Rome") -> DataFrame:
    """Views per country and day/night in a given zone, daylight saving included."""
    return S.country_daynight_counts(view_events(spark, tables_dir), tz)


def country_daynight_pivot(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One row per country with day and night counts side by side."""
    events = view_events(spark, tables_dir)
    labelled = events.select("country", daynight(TIMESTAMP, tz).alias("daynight")).where(
        F.col("country").isNotNull() & F.col("daynight").isNotNull()
    )
    return labelled.groupBy("country").agg(
        F.count_if(F.col("daynight") == "day").cast("bigint").alias("day"),
        F.count_if(F.col("daynight") == "night").cast("bigint").alias("night"),
    )


def cumulative_country_daynight(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Views per country and day/night as they stood after each delivery batch."""
    return H.cumulative_country_daynight(view_events(spark, tables_dir), tz)


def records_roundtrip(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The country statistic nested as a list of records and expanded back."""
    counts = S.country_daynight_counts(view_events(spark, tables_dir), tz)
    return RP.from_records(RP.to_records(counts))
