"""Synthetic view events with uniform domains, for load tests.

Each field of event ``id`` is derived from ``md5("<seed>:<field>:<id>")``, so
the table depends only on ``(n, seed)`` and not on how Spark partitions the
range.  Domains follow the players' generator: clip ids ``0``..``10**w - 1``
zero-padded to ``clip_length`` digits, publisher ids likewise with
``publisher_length`` digits, one of nine country codes, viewable time
``0.0``..``29.9`` in steps of 0.1, and a UUID-shaped event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine country codes players report.
COUNTRIES = ("IT", "FR", "EN", "US", "CH", "RU", "DE", "NE", "JP")


def _hash_int(seed: int, field: str, idx: Column, start: int = 1) -> Column:
    """An unsigned 32-bit integer from 8 hex digits of the md5 of ``seed:field:id``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{field}:"), idx.cast("string")))
    return F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")


def synthetic_events(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    clip_length: int = 4,
    publisher_length: int = 2,
    start_ts: float = 1772323200.0,
    span_seconds: float = 30 * 86400.0,
    batches: int = 30,
) -> DataFrame:
    """``n`` events with the six event fields plus ``batch_id``.

    Event times spread uniformly over ``span_seconds`` from ``start_ts`` and
    ``batch_id`` splits that span into ``batches`` equal delivery batches.
    """
    idx = F.col("id")
    countries = F.array(*[F.lit(c) for c in COUNTRIES])
    digest = F.md5(F.concat(F.lit(f"{seed}:event_id:"), idx.cast("string")))
    event_id = F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("4"), F.substring(digest, 14, 3)),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
    offset = (_hash_int(seed, "timestamp", idx) % F.lit(1_000_000_000)).cast("double") / F.lit(1e9) * F.lit(span_seconds)
    ts = F.round(F.lit(start_ts) + offset, 6)
    return spark.range(n).select(
        F.format_string(f"%0{clip_length}d", _hash_int(seed, "clip", idx) % F.lit(10**clip_length)).alias("clip"),
        F.element_at(countries, (_hash_int(seed, "country", idx) % F.lit(len(COUNTRIES)) + 1).cast("int")).alias("country"),
        event_id.alias("event_id"),
        F.format_string(
            f"%0{publisher_length}d", _hash_int(seed, "publisher_id", idx) % F.lit(10**publisher_length)
        ).alias("publisher_id"),
        ((_hash_int(seed, "viewable_time", idx) % F.lit(300)).cast("double") / F.lit(10.0)).alias("viewable_time"),
        ts.alias("timestamp"),
        F.floor(offset / F.lit(span_seconds / batches)).cast("bigint").alias("batch_id"),
    )
