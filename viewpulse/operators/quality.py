"""Whether the events of a delivery batch can be trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.schema import BATCH_ID, COUNTRY, EVENT_FIELDS, EVENT_ID, TIMESTAMP, VIEWABLE_TIME

#: The country codes that players report.
COUNTRIES = ("IT", "FR", "EN", "US", "CH", "RU", "DE", "NE", "JP")


def delivery_quality(events: DataFrame) -> DataFrame:
    """``batch_id, events, incomplete, unknown_country, repeated``, one row for each batch.

    An event lacks a field that is null or NaN.  Its first delivery, that of the
    smallest batch, is no repeat; every further row with its id is.
    """
    missing = [F.col(c).isNull() for c in EVENT_FIELDS] + [F.isnan(c) for c in (VIEWABLE_TIME, TIMESTAMP)]
    batches = events.groupBy(BATCH_ID).agg(
        F.count("*").alias("events"),
        F.count_if(reduce(lambda a, b: a | b, missing)).alias("incomplete"),
        F.count_if(~F.col(COUNTRY).isin(*COUNTRIES)).alias("unknown_country"),
        F.count(EVENT_ID).alias("named"))
    first = events.where(F.col(EVENT_ID).isNotNull()).groupBy(EVENT_ID).agg(F.min(BATCH_ID).alias(BATCH_ID))
    first = first.groupBy(BATCH_ID).agg(F.count("*").alias("first"))
    return batches.join(first, BATCH_ID, "left").select(
        BATCH_ID, "events", "incomplete", "unknown_country", (F.col("named") - F.coalesce("first", F.lit(0))).alias("repeated"))
