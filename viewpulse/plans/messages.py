"""Channel messages, payload packing, keyed export and synthetic events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.schema import EVENT_FIELDS
from viewpulse.session import run_folder
from viewpulse.sources import tables as TB
from viewpulse.sources.export import keyed_events
from viewpulse.sources.messages import decode_messages, encode_events
from viewpulse.sources.synthetic import synthetic_events
from viewpulse.sources.versioned import VersionedTable


def decode_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event of every decodable ``message`` payload, with offset and position."""
    return decode_messages(TB.view_messages(spark, tables_dir)).events.select("offset", "position", *EVENT_FIELDS)


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``message`` rows whose payload is not a list of event objects."""
    return decode_messages(TB.view_messages(spark, tables_dir)).rejects


def publish_event_messages(spark: SparkSession, tables_dir: str, max_events: int = 10_000) -> DataFrame:
    """The view events packed into payloads of at most ``max_events`` events."""
    return encode_events(TB.view_events(spark, tables_dir), max_events)


def keyed_event_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each event as JSON under its event id, written as the new current export.

    The export at ``root`` (a fresh run folder by default) is replaced by a
    new version; the returned DataFrame reads that version back.
    """
    table = VersionedTable(spark, root or run_folder(spark, "keyed_event_export"))
    table.write(keyed_events(TB.view_events(spark, tables_dir)))
    return table.read()


def synthetic_view_events(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic events as ``view_events`` holds, with uniform domains.

    The row count of the stored table sets the size, so the load grows with
    the data; the events themselves depend only on ``(n, seed)``.
    """
    n = TB.view_events(spark, tables_dir).count()
    return synthetic_events(spark, n, seed)
