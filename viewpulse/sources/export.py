"""Keyed JSON export: each event as JSON text under a key, a later event winning.

For every key the kept row is the one with the greatest ``timestamp`` (null
and NaN lowest); remaining ties go to the greatest ``viewable_time`` (NaN
above every number), then ``clip``, ``country`` and ``publisher_id`` (nulls
lowest).  The choice is a ``max`` over a struct, combined map-side, so a key
repeated a million times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.schema import CLIP, COUNTRY, EVENT_FIELDS, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEWABLE_TIME
from viewpulse.sources.messages import event_json


def keyed_events(events: DataFrame, key: str = EVENT_ID) -> DataFrame:
    """``key string, value string``: one JSON event per distinct non-null key."""
    ts_rank = F.nanvl(F.col(TIMESTAMP), F.lit(None).cast("double"))
    ranked = (VIEWABLE_TIME, CLIP, COUNTRY, PUBLISHER_ID)
    order = F.struct(
        ts_rank.alias("_ts"),
        *ranked,
        *[f for f in EVENT_FIELDS if f not in ranked],
    )
    best = events.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(order).alias("_b"))
    return best.select(
        "key", event_json(*[f"_b.{f}" for f in EVENT_FIELDS]).alias("value")
    )

