"""Folding new events into stored running totals.

Stored totals and the partial statistics of new events are combined by a
union followed by one re-aggregation on the key.  This is the same as a full
outer join with a missing side taken as the identity, but it merges any number
of partial results in a single shuffle and keeps map-side combining.

Stored inputs are cleaned on the way in: a null or NaN stored total counts as
zero, a null stored count as zero, a null stored clip set as empty (null
elements dropped), and the stored ``unique_clips_count`` is ignored because it
can be stale.  Stored rows that repeat a key are copies of one logical row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.measures import stored_total
from viewpulse.functions.sets import sorted_set_union
from viewpulse.operators import statistics as S
from viewpulse.schema import CLIP, COUNTRY, DAYNIGHT, PUBLISHER_ID, TOTAL_TYPE, VIEWABLE_TIME


def stored_publisher_totals(prior: DataFrame) -> DataFrame:
    """Stored totals as ``publisher_id, viewable_time decimal(38,6), count bigint``."""
    return (
        prior.where(F.col(PUBLISHER_ID).isNotNull())
        .select(
            PUBLISHER_ID,
            stored_total(VIEWABLE_TIME).alias(VIEWABLE_TIME),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .dropDuplicates([PUBLISHER_ID])
    )


def stored_clip_pairs(prior_clips: DataFrame) -> DataFrame:
    """Stored clip sets exploded to ``(publisher_id, clip)`` rows.

    A publisher with a null or empty set keeps a ``(publisher_id, NULL)`` row.
    """
    return prior_clips.where(F.col(PUBLISHER_ID).isNotNull()).select(
        PUBLISHER_ID, F.explode_outer("unique_clips").alias(CLIP)
    )


def stored_country_counts(prior_country: DataFrame) -> DataFrame:
    return (
        prior_country.where(F.col(COUNTRY).isNotNull() & F.col(DAYNIGHT).isNotNull())
        .select(COUNTRY, DAYNIGHT, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
        .dropDuplicates([COUNTRY, DAYNIGHT])
    )


def merge_publisher_totals(stored: DataFrame, new_events: DataFrame) -> DataFrame:
    """Stored totals (already clean, decimal) plus the totals of new events."""
    fresh = S.publisher_totals(new_events)
    return (
        stored.select(PUBLISHER_ID, F.col(VIEWABLE_TIME).cast(TOTAL_TYPE).alias(VIEWABLE_TIME), "count")
        .unionByName(fresh)
        .groupBy(PUBLISHER_ID)
        .agg(F.sum(VIEWABLE_TIME).cast(TOTAL_TYPE).alias(VIEWABLE_TIME), F.sum("count").cast("bigint").alias("count"))
    )


def merge_country_counts(stored: DataFrame, new_events: DataFrame, tz: str = "UTC") -> DataFrame:
    fresh = S.country_daynight_counts(new_events, tz)
    return (
        stored.select(COUNTRY, DAYNIGHT, "count")
        .unionByName(fresh)
        .groupBy(COUNTRY, DAYNIGHT)
        .agg(F.sum("count").cast("bigint").alias("count"))
    )


def merge_clip_set_tables(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two per-publisher clip-set tables (``publisher_id, unique_clips``).

    The row-wise form of the merge: an equi-join of two tables with one row
    per publisher, then a null-safe union of the two arrays in each row.
    Returns ``publisher_id, unique_clips, unique_clips_count``.
    """
    a = stored.select(PUBLISHER_ID, F.col("unique_clips").alias("_a")).where(F.col(PUBLISHER_ID).isNotNull())
    b = new.select(PUBLISHER_ID, F.col("unique_clips").alias("_b")).where(F.col(PUBLISHER_ID).isNotNull())
    merged = a.join(b, PUBLISHER_ID, "full").select(PUBLISHER_ID, sorted_set_union("_a", "_b").alias("unique_clips"))
    return merged.withColumn("unique_clips_count", F.size("unique_clips").cast("bigint"))
