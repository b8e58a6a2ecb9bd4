"""The per-publisher and per-country statistics over a table of events.

Each function takes any DataFrame with the event columns (a whole table, one
delivery batch or a streaming micro-batch) and returns an aggregated
DataFrame.  Keys are exact strings; a null key is not a group.  Measures skip
null and NaN; repeated rows count again (there is no deduplication of events).

Plans: every aggregate is a partial ``HashAggregate`` on the map side, one hash
exchange on the key and a final aggregate, so a publisher holding a third of
all rows costs one partial row per map task, not a hot reducer.  Distinct-clip
statistics first deduplicate on ``(publisher_id, clip)``, which spreads a hot
publisher over many reducers by clip before anything is grouped per publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.measures import amount_total, total_to_double
from viewpulse.functions.time import daynight, has_time
from viewpulse.schema import CLIP, COUNTRY, DAYNIGHT, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEWABLE_TIME


def _with_publisher(events: DataFrame) -> DataFrame:
    return events.where(F.col(PUBLISHER_ID).isNotNull())


def publisher_totals(events: DataFrame) -> DataFrame:
    """``publisher_id, viewable_time decimal(38,6), count bigint`` in one aggregate.

    ``count`` counts rows with a non-null ``event_id``; a publisher whose rows
    all lack one still has a row with count 0.
    """
    return (
        _with_publisher(events)
        .groupBy(PUBLISHER_ID)
        .agg(amount_total(VIEWABLE_TIME).alias(VIEWABLE_TIME), F.count(EVENT_ID).alias("count"))
    )


def time_and_count_per_publisher(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Viewable time and events per publisher as two tables that share one aggregate."""
    # The test holds for every row but reads both totals: column pruning then
    # leaves both tables the same aggregate, and its exchange is reused.
    totals = publisher_totals(events).where((F.col("count") >= 0) | (F.col(VIEWABLE_TIME) >= 0))
    return totals.select(PUBLISHER_ID, total_to_double(VIEWABLE_TIME).alias(VIEWABLE_TIME)), totals.select(PUBLISHER_ID, "count")


def viewable_time_per_publisher(events: DataFrame) -> DataFrame:
    """Total viewable time per publisher: ``publisher_id, viewable_time double``."""
    return (
        _with_publisher(events)
        .groupBy(PUBLISHER_ID)
        .agg(amount_total(VIEWABLE_TIME).alias("_t"))
        .select(PUBLISHER_ID, total_to_double("_t").alias(VIEWABLE_TIME))
    )


def event_count_per_publisher(events: DataFrame) -> DataFrame:
    """Events per publisher: ``publisher_id, count bigint`` (non-null event ids)."""
    return _with_publisher(events).groupBy(PUBLISHER_ID).agg(F.count(EVENT_ID).alias("count"))


def publisher_clip_pairs(events: DataFrame) -> DataFrame:
    """Distinct ``(publisher_id, clip)`` pairs, the stored form of the clip sets.

    A publisher with rows but no non-null clip keeps one ``(publisher_id,
    NULL)`` row so that it still reports zero clips.
    """
    pairs = _with_publisher(events).groupBy(PUBLISHER_ID, CLIP).agg(F.count(F.lit(1)).alias("_n"))
    # Both branches read the aggregate's ``_n``: Catalyst then cannot push
    # the null-clip test below the distinct in one branch only, the two
    # branches keep one identical exchange, and the events are scanned once.
    clips = pairs.where(F.col(CLIP).isNotNull() | (F.col("_n") < 0)).select(PUBLISHER_ID, CLIP)
    empty = (
        pairs.groupBy(PUBLISHER_ID)
        .agg(F.count(F.when(F.col("_n") > 0, F.col(CLIP))).alias("_c"))
        .where(F.col("_c") == 0)
        .select(PUBLISHER_ID, F.lit(None).cast("string").alias(CLIP))
    )
    return clips.unionByName(empty)


def pairs_with_placeholders(pairs: DataFrame) -> DataFrame:
    """From distinct pairs that may hold null clips, keep a null clip only where
    the publisher has no other clip."""
    clips = pairs.where(F.col(CLIP).isNotNull())
    empty = (
        pairs.groupBy(PUBLISHER_ID)
        .agg(F.count(CLIP).alias("_n"))
        .where(F.col("_n") == 0)
        .select(PUBLISHER_ID, F.lit(None).cast("string").alias(CLIP))
    )
    return clips.unionByName(empty)


def clip_sets_from_pairs(pairs: DataFrame) -> DataFrame:
    """``publisher_id, unique_clips`` from distinct pairs: sorted array, never null."""
    return pairs.groupBy(PUBLISHER_ID).agg(
        F.array_sort(F.collect_list(CLIP)).alias("unique_clips")
    )


def clip_set_per_publisher(events: DataFrame) -> DataFrame:
    """Distinct non-null clips per publisher, sorted in binary order."""
    pairs = _with_publisher(events).select(PUBLISHER_ID, CLIP).distinct()
    return clip_sets_from_pairs(pairs)


def clip_counts_from_pairs(pairs: DataFrame) -> DataFrame:
    """``publisher_id, unique_clips_count`` from distinct pairs."""
    return pairs.groupBy(PUBLISHER_ID).agg(F.count(CLIP).alias("unique_clips_count"))


def clip_count_per_publisher(events: DataFrame) -> DataFrame:
    """Exact number of distinct non-null clips per publisher (0 when none)."""
    return (
        _with_publisher(events)
        .groupBy(PUBLISHER_ID)
        .agg(F.count_distinct(CLIP).alias("unique_clips_count"))
    )


def label_daynight(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add the ``daynight`` label of each event's time in ``tz``."""
    return events.withColumn(DAYNIGHT, daynight(TIMESTAMP, tz))


def country_daynight_counts(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """Views per ``(country, daynight)``; events without country or time are left out."""
    return (
        events.where(F.col(COUNTRY).isNotNull() & has_time(TIMESTAMP))
        .select(COUNTRY, daynight(TIMESTAMP, tz).alias(DAYNIGHT))
        .groupBy(COUNTRY, DAYNIGHT)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def country_daynight_pivot(counts: DataFrame) -> DataFrame:
    """One row per country with ``day`` and ``night`` counts side by side (0 if none)."""
    return counts.groupBy(COUNTRY).agg(
        F.coalesce(F.sum(F.when(F.col(DAYNIGHT) == "day", F.col("count"))), F.lit(0)).cast("bigint").alias("day"),
        F.coalesce(F.sum(F.when(F.col(DAYNIGHT) == "night", F.col("count"))), F.lit(0)).cast("bigint").alias("night"),
    )
