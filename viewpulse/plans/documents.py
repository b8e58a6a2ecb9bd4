"""The statistics document over all events, in the records and the map layout.

Both layouts are long tables, one row per record with a ``section`` column,
built from the aggregated statistics (one row per key), so the document
stays distributed however many publishers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.operators import reports as RP
from viewpulse.operators import statistics as S
from viewpulse.sources.tables import view_events


def statistics_document(
    spark: SparkSession, tables_dir: str, n: int = 10, tz: str = "UTC", update_time: float | None = None
) -> DataFrame:
    """The records layout: one row per record of the four statistics, with the update time."""
    events = view_events(spark, tables_dir)
    return RP.statistics_records(
        *S.time_and_count_per_publisher(events),
        S.clip_set_per_publisher(events),
        S.country_daynight_counts(events, tz),
        n,
        update_time,
    )


def statistics_map_document(
    spark: SparkSession, tables_dir: str, n: int = 10, tz: str = "UTC", update_time: float | None = None
) -> DataFrame:
    """The map layout: one row per (section, key), with the update time."""
    events = view_events(spark, tables_dir)
    return RP.statistics_map_records(
        *S.time_and_count_per_publisher(events),
        S.clip_set_per_publisher(events),
        S.country_daynight_pivot(S.country_daynight_counts(events, tz)),
        n,
        update_time,
    )
