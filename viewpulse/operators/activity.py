"""What events add to the running totals, in a form that can also be taken back.

Activity has a row for each publisher and clip with exact time and counts;
country counts have one for each country and time of day.  Both are sums, so
segments of them merge in any order, and a change with the opposite sign undoes
another.  A publisher, clip or country is there while events of it are left.

Events may have a column ``sign``: 1 adds an event, -1 takes it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.functions.measures import exact_amount, stored_total, total_to_double
from viewpulse.functions.time import daynight, has_time
from viewpulse.operators.merge import stored_clip_pairs, stored_country_counts, stored_publisher_totals
from viewpulse.schema import BATCH_ID, CLIP, COUNTRY, DAYNIGHT, EVENT_ID, PUBLISHER_ID, TIMESTAMP, TOTAL_TYPE, VIEWABLE_TIME

SIGN = "sign"
_SUMS = (VIEWABLE_TIME, "count", "rows")


def _sum(column: str) -> Column:
    return F.sum(column).cast(TOTAL_TYPE if column == VIEWABLE_TIME else "bigint").alias(column)


def _signed(events: DataFrame) -> DataFrame:
    return events if SIGN in events.columns else events.withColumn(SIGN, F.lit(1))


def event_activity(events: DataFrame, batch: Column) -> DataFrame:
    """Activity of ``events``; ``batch`` tells which rows a batch can be taken back by."""
    amount = F.coalesce(exact_amount(VIEWABLE_TIME), F.lit(0))
    rows = _signed(events).where(F.col(PUBLISHER_ID).isNotNull()).select(
        PUBLISHER_ID, CLIP, batch.cast("bigint").alias(BATCH_ID),
        F.when(F.col(SIGN) < 0, -amount).otherwise(amount).alias(VIEWABLE_TIME),
        F.when(F.col(EVENT_ID).isNotNull(), F.col(SIGN)).otherwise(0).alias("count"), F.col(SIGN).alias("rows"))
    return rows.groupBy(PUBLISHER_ID, CLIP, BATCH_ID).agg(*map(_sum, _SUMS))


def event_country_counts(events: DataFrame, batch: Column, tz: str) -> DataFrame:
    """Views by country and time of day; events without country or time are left out."""
    return (_signed(events).where(F.col(COUNTRY).isNotNull() & has_time(TIMESTAMP))
            .select(COUNTRY, daynight(TIMESTAMP, tz).alias(DAYNIGHT), batch.cast("bigint").alias(BATCH_ID), F.col(SIGN).alias("count"))
            .groupBy(COUNTRY, DAYNIGHT, BATCH_ID).agg(_sum("count")))


def stored_activity(totals: DataFrame, clips: DataFrame) -> DataFrame:
    """Activity of publishers known only by their stored totals and clip sets."""
    entry = F.lit(1).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias(BATCH_ID)
    sums = stored_publisher_totals(totals).select(PUBLISHER_ID, F.lit(None).cast("string").alias(CLIP), VIEWABLE_TIME, "count", *entry)
    pairs = stored_clip_pairs(clips).distinct()
    return sums.unionByName(pairs.select(PUBLISHER_ID, CLIP, stored_total(F.lit(0.0)).alias(VIEWABLE_TIME), F.lit(0).cast("bigint").alias("count"), *entry))


def stored_countries(counts: DataFrame) -> DataFrame:
    return stored_country_counts(counts).where("count <> 0").withColumn(BATCH_ID, F.lit(None).cast("bigint"))


def merged_activity(activity: DataFrame) -> DataFrame:
    """One row for each publisher and clip, without those that add nothing."""
    merged = activity.groupBy(PUBLISHER_ID, CLIP).agg(*map(_sum, _SUMS))
    return merged.where(" or ".join(f"{c} <> 0" for c in _SUMS)).withColumn(BATCH_ID, F.lit(None).cast("bigint"))


def merged_country_counts(counts: DataFrame) -> DataFrame:
    merged = counts.groupBy(COUNTRY, DAYNIGHT).agg(_sum("count"))
    return merged.where("count <> 0").withColumn(BATCH_ID, F.lit(None).cast("bigint"))


def taken_back(changes: DataFrame) -> DataFrame:
    """The opposite of activity or country counts."""
    return changes.withColumns({c: -F.col(c) for c in _SUMS if c in changes.columns})


def publisher_report(activity: DataFrame) -> DataFrame:
    """``publisher_id, viewable_time, count, unique_clips_count`` from activity."""
    clips = F.count_if(F.col(CLIP).isNotNull() & (F.col("rows") > 0)).alias("unique_clips_count")
    # Sums by pair first: a publisher with very many events is one row a clip by then.
    return (activity.groupBy(PUBLISHER_ID, CLIP).agg(*map(_sum, _SUMS)).groupBy(PUBLISHER_ID).agg(clips, *map(_sum, _SUMS))
            .where("rows > 0").select(PUBLISHER_ID, total_to_double(VIEWABLE_TIME).alias(VIEWABLE_TIME), "count", "unique_clips_count"))
