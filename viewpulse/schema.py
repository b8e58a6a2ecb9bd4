"""Schemas of events, channel messages and stored state.

Every schema is declared, never inferred: identifiers stay strings so that
leading zeros, case and spaces are part of the value, and every column is
nullable because players and channels deliver dirty records.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of one view event, in the order the players emit them.
CLIP = "clip"
COUNTRY = "country"
EVENT_ID = "event_id"
PUBLISHER_ID = "publisher_id"
VIEWABLE_TIME = "viewable_time"
TIMESTAMP = "timestamp"
BATCH_ID = "batch_id"
DAYNIGHT = "daynight"

EVENT_FIELDS = (CLIP, COUNTRY, EVENT_ID, PUBLISHER_ID, VIEWABLE_TIME, TIMESTAMP)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(CLIP, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(EVENT_ID, T.StringType()),
        T.StructField(PUBLISHER_ID, T.StringType()),
        T.StructField(VIEWABLE_TIME, T.DoubleType()),
        T.StructField(TIMESTAMP, T.DoubleType()),
    ]
)

# A decoded event as it lands in the events table: the six fields plus the
# delivery batch it arrived in.
VIEW_EVENT_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField(BATCH_ID, T.LongType())])

# A raw message of the events channel, as a subscriber receives it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Exact amounts: each viewable time is taken to six decimals; per-batch sums
# use decimal(28,6) inputs and stored totals are kept at the widest precision
# so that merging any number of batches never changes the scale.
AMOUNT_TYPE = T.DecimalType(28, 6)
TOTAL_TYPE = T.DecimalType(38, 6)

# Running state: what events add to each publisher and clip.  ``rows`` counts all
# of them, also those without an event id; ``batch_id`` is null once batches are merged.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField(PUBLISHER_ID, T.StringType()),
        T.StructField(CLIP, T.StringType()),
        T.StructField(VIEWABLE_TIME, TOTAL_TYPE),
        T.StructField("count", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField(BATCH_ID, T.LongType()),
    ]
)
COUNTRY_DAYNIGHT_SCHEMA = T.StructType(
    [
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(DAYNIGHT, T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
APPLIED_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_ID, T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("tz", T.StringType()),
    ]
)

# Stored totals as an earlier run left them (doubles, possibly NaN or null).
PRIOR_PUBLISHER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField(PUBLISHER_ID, T.StringType()),
        T.StructField(VIEWABLE_TIME, T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)
PRIOR_PUBLISHER_CLIPS_SCHEMA = T.StructType(
    [
        T.StructField(PUBLISHER_ID, T.StringType()),
        T.StructField("unique_clips", T.ArrayType(T.StringType())),
        T.StructField("unique_clips_count", T.LongType()),
    ]
)
