"""Channel messages: decoding payloads into events and packing events into payloads.

A ``message`` payload is a JSON array of event objects.  Single-quoted strings
and bare ``NaN`` numbers are accepted (the JSON reader allows both), while
Python tokens such as ``None`` or ``nan``, bare numbers, ``null``, objects,
truncated text and arrays holding anything but objects are rejects.  Control
messages (``subscribe`` and the like) are neither decoded nor rejected.

Decoding is one ``from_json`` with the declared event schema followed by
``posexplode``: it runs in the JVM, per row, with no Python and no shuffle.
The JSON reader stops after the first value of a text, so the payload is parsed
inside an object that ends with a field named by the payload's own hash.  No
payload can name that field, so one that closes the object itself, or adds
fields to it, is recognised.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.schema import EVENT_FIELDS, EVENT_SCHEMA

MESSAGE_TYPE = "message"
EVENT_LIST = T.ArrayType(EVENT_SCHEMA)
_WRAPPED = T.MapType(T.StringType(), T.ArrayType(EVENT_LIST))

# JSON writer options: keep null fields as JSON null instead of dropping them.
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}


class DecodedMessages(NamedTuple):
    """Events of decodable payloads and the rejected messages."""

    events: DataFrame
    rejects: DataFrame


def _payload_events(data: Column) -> Column:
    """The decoded event array, or null when the payload is not a list of objects."""
    end = F.xxhash64(data).cast("string")
    wrapped = F.from_json(F.concat(F.lit('{"payload":['), data, F.lit('],"'), end, F.lit('":[]}')), _WRAPPED)

    def only_list(parsed: Column) -> Column:
        lists = F.get(F.map_values(parsed), F.lit(0))
        events = F.get(lists, F.lit(0))
        whole = (F.size(parsed) == 2) & F.array_contains(F.map_keys(parsed), end) & (F.size(lists) == 1) & ~F.exists(events, lambda e: e.isNull())
        return F.when(whole & data.rlike(r"^\s*\[") & data.rlike(r"\]\s*$"), events)

    # As the element of a transformed array the parsed value is computed once, however often it is used.
    return F.transform(F.array(wrapped), only_list)[0]


def decode_payloads(messages: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DataFrame:
    """The ``message`` rows with their parsed payload, for ``split_payloads``."""
    return messages.where(F.col("type") == F.lit(MESSAGE_TYPE)).select(
        *{c: None for c in (*keep, "offset", "received_at", "data")}.keys(),
        _payload_events(F.col("data")).alias("_events"),
    )


def split_payloads(payloads: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DecodedMessages:
    """Events and rejects of parsed payloads, which a caller that needs both can persist."""
    # A filter on the position, unlike one on the events, does not parse the payload again.
    events = payloads.select(*keep, F.posexplode_outer("_events").alias("position", "_e")).where(
        F.col("position").isNotNull()
    ).select(*keep, "position", *[F.col("_e")[f].alias(f) for f in EVENT_FIELDS])
    rejects = payloads.where(F.col("_events").isNull()).select("offset", "received_at", "data")
    return DecodedMessages(events, rejects)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("offset",)) -> DecodedMessages:
    """Split ``message`` rows into decoded events and rejects.

    ``events`` has the columns in ``keep`` (taken from the message), then
    ``position`` (0-based index in the payload array) and the six event
    fields.  ``rejects`` has ``offset``, ``received_at`` and ``data`` of every
    ``message`` row whose payload does not decode.  ``[]`` decodes to no rows
    and is not a reject.
    """
    return split_payloads(decode_payloads(messages, keep), keep)


def bare_non_numeric(json_text: Column) -> Column:
    """Write NaN and infinities of the numeric event fields as bare JSON tokens.

    The JSON writer quotes them (``"NaN"``); readers of the channel expect
    ``NaN``.  Inside a JSON string every quote is escaped, so the pattern
    ``"viewable_time":"NaN"`` can only be the field itself.
    """
    return F.regexp_replace(
        json_text, r'"(viewable_time|timestamp)":"(NaN|Infinity|-Infinity)"', r'"$1":$2'
    )


def event_json(*fields: str) -> Column:
    """An event as a JSON object with the given fields (nulls kept, NaN as NaN)."""
    return bare_non_numeric(F.to_json(F.struct(*[F.col(f) for f in fields]), _JSON_WRITE_OPTIONS))


def encode_events(events: DataFrame, max_events: int = 10_000) -> DataFrame:
    """Pack events into message payloads of at most ``max_events`` events each.

    Events are chunked within each input partition: the row index inside the
    partition decides the message, so no key can make a message grow past the
    limit and every message is assembled map-side by partial aggregation
    before the single shuffle.  Returns ``message_id bigint, data string``; no
    event is lost or duplicated, and empty input gives no messages.
    """
    if max_events < 1:
        raise ValueError("max_events must be at least 1")
    # monotonically_increasing_id: partition index in the upper 31 bits, row
    # index within the partition in the lower 33.
    row_id = F.monotonically_increasing_id()
    part = F.shiftright(row_id, 33)
    index = row_id.bitwiseAND(F.lit((1 << 33) - 1))
    chunks_per_partition = -(-(1 << 33) // max_events)
    message_id = part * F.lit(chunks_per_partition) + F.floor(index / F.lit(max_events))
    ev = F.struct(*[F.col(f) for f in EVENT_FIELDS])
    return (
        events.select(message_id.alias("message_id"), ev.alias("_e"))
        .groupBy("message_id")
        .agg(bare_non_numeric(F.to_json(F.collect_list("_e"), _JSON_WRITE_OPTIONS)).alias("data"))
    )


def as_channel_messages(packed: DataFrame, channel: str = "events", offset_base: int = 0) -> DataFrame:
    """Packed payloads as channel messages: ``offset, type, channel, data, received_at``.

    The offset is ``offset_base`` plus the message id; the publish time is the
    arrival time.
    """
    return packed.select(
        (F.lit(int(offset_base)) + F.col("message_id")).alias("offset"),
        F.lit(MESSAGE_TYPE).alias("type"),
        F.lit(channel).alias("channel"),
        F.col("data"),
        F.current_timestamp().alias("received_at"),
    )


def publish_messages(
    events: DataFrame, folder: str, max_events: int = 10_000, channel: str = "events", offset_base: int = 0
) -> None:
    """Pack ``events`` and land them as new message files in ``folder``.

    Files are appended (never overwriting); each appears at job commit, so a
    message stream reading ``folder`` picks them up as new files.  Offsets are
    unique within one call; successive calls pass an ``offset_base`` above the
    previous offsets.
    """
    packed = encode_events(events, max_events)
    as_channel_messages(packed, channel, offset_base).write.mode("append").parquet(folder)
