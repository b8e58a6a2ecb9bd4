"""Continuously updated statistics over the message channel and event files.

Two kinds of streaming job:

* **Running totals** (``running_statistics``, ``fold_event_files``): each
  micro-batch is decoded and folded into the versioned running totals by
  ``foreachBatch``.  Publisher activity and country counts are committed
  together, once per epoch; a replayed epoch is recognised by its
  id and changes nothing, so a restart from the checkpoint neither loses nor
  double-counts a message.
* **Single statistics** (``aggregate_updates``, ``top_n_updates``): a native
  streaming aggregation whose state lives in Spark's state store
  (RocksDB-backed when the session selects that provider), run in ``update``
  mode so that each epoch writes only the keys it changed.

There is no watermark anywhere: event time only labels day or night, so late
and out-of-order events always count.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from viewpulse.operators import ranking as R
from viewpulse.operators import reports as RP
from viewpulse.operators import statistics as S
from viewpulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA, PUBLISHER_ID
from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.messages import decode_messages, decode_payloads, split_payloads
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.storage import stream_id
from viewpulse.sources.versioned import VersionedTable

if TYPE_CHECKING:
    from viewpulse.streaming.update_log import UpdateLog

# Quarantined messages: offset, arrival time and the raw payload.
REJECTS_SCHEMA = T.StructType([MESSAGE_SCHEMA[c] for c in ("offset", "received_at", "data")])


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def _write_if_any(log: EpochLog, rows: DataFrame, epoch: int, owner: str, takeover: bool) -> None:
    """Append an epoch's rows, which are at hand, unless there are none."""
    if log.expects(epoch, owner, takeover) and not rows.isEmpty():
        log.write(rows, epoch, owner, takeover)


def running_statistics(
    messages: DataFrame,
    store: RunningTotalsStore,
    checkpoint: str,
    quarantine: EpochLog,
    document: VersionedTable | None = None,
    tz: str = "UTC",
    trigger: dict | None = None,
    top: int = 10,
    takeover: bool = False,
) -> StreamingQuery:
    """Fold decoded channel messages into the running totals, one commit per epoch.

    Undecodable payloads go to ``quarantine`` with their offset.  The statistics
    document (records layout, one row per record) has the version of the commit
    it shows; after each epoch it is written if it is behind the newest one, so
    a crash between the two leaves nothing stale.
    """

    def fold(batch: DataFrame, epoch: int) -> None:
        owner = stream_id(batch.sparkSession, checkpoint)
        payloads = decode_payloads(batch).persist()
        try:
            decoded = split_payloads(payloads)
            store.apply_epoch(decoded.events, epoch, tz, owner, takeover)
            _write_if_any(quarantine, decoded.rejects, epoch, owner, takeover)
            commit = store.last_commit()
            shown = document.version() if document is not None else None
            if document is not None and commit is not None and (shown is None or shown < commit.version):
                state = store.read()
                totals = state.totals_report()
                doc = RP.statistics_records(
                    totals.select(PUBLISHER_ID, "viewable_time"),
                    totals.select(PUBLISHER_ID, "count"),
                    S.clip_sets_from_pairs(state.publisher_clips),
                    state.country_daynight,
                    top,
                    commit.updated_at,
                )
                document.write(doc, commit.version)
        finally:
            payloads.unpersist()

    return _start(messages.writeStream.foreachBatch(fold), checkpoint, trigger)


def fold_event_files(
    events: DataFrame, store: RunningTotalsStore, checkpoint: str, tz: str = "UTC", trigger: dict | None = None,
    takeover: bool = False,
) -> StreamingQuery:
    """Fold each micro-batch of landed event files into the running totals."""

    def fold(batch: DataFrame, epoch: int) -> None:
        store.apply_epoch(batch, epoch, tz, stream_id(batch.sparkSession, checkpoint), takeover)

    return _start(events.writeStream.foreachBatch(fold), checkpoint, trigger)


def ingest_messages(
    messages: DataFrame, events_log: EpochLog, quarantine: EpochLog, checkpoint: str, trigger: dict | None = None,
    takeover: bool = False,
) -> StreamingQuery:
    """Land decoded events (with offset, position and arrival time) and quarantine rejects."""

    def land(batch: DataFrame, epoch: int) -> None:
        owner = stream_id(batch.sparkSession, checkpoint)
        keep = ("offset", "received_at")
        payloads = decode_payloads(batch, keep).persist()
        try:
            decoded = split_payloads(payloads, keep)
            _write_if_any(events_log, decoded.events.select("offset", "position", "received_at", *EVENT_FIELDS), epoch, owner, takeover)
            _write_if_any(quarantine, decoded.rejects, epoch, owner, takeover)
        finally:
            payloads.unpersist()

    return _start(messages.writeStream.foreachBatch(land), checkpoint, trigger)


def aggregate_updates(
    aggregate: DataFrame, log: EpochLog | UpdateLog, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregation in ``update`` mode, appending changed rows per epoch.

    Each epoch writes only the keys whose value changed (with the epoch id)
    to ``log``; ``latest_values`` reads the current value of every key.  The
    cost of an epoch grows with the keys it touched, not with all keys ever
    seen.
    """

    def publish(changed: DataFrame, epoch: int) -> None:
        log.write(changed.withColumn("epoch", F.lit(epoch).cast("bigint")), epoch, stream_id(changed.sparkSession, checkpoint))

    return _start(aggregate.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def update_log_schema(aggregate: DataFrame) -> T.StructType:
    """The schema of an update log: the aggregate's columns plus ``epoch``."""
    return T.StructType(aggregate.schema.fields + [T.StructField("epoch", T.LongType())])


def newest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key in an update log (combined map-side per key)."""
    values = [c for c in updates.columns if c not in keys]
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_v"))
    return newest.select(*keys, "_v.*").select(*updates.columns)


def latest_values(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest value of every key, without its epoch."""
    return newest_values(updates, keys).drop("epoch")


def top_n_updates(
    counts: DataFrame, output: VersionedTable, checkpoint: str, n: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the all-time top ``n`` of a streaming per-publisher count.

    Counts only grow, so a publisher in the top ``n`` after an epoch either
    changed in that epoch or was already in the previous top ``n``: each epoch
    ranks the previous top ``n`` together with the changed publishers only.
    """

    def publish(changed: DataFrame, epoch: int) -> None:
        fresh = changed.select(PUBLISHER_ID, "count")
        previous = output.read()
        if previous is not None:
            fresh = previous.select(PUBLISHER_ID, "count").unionByName(fresh)
        best = fresh.groupBy(PUBLISHER_ID).agg(F.max("count").alias("count"))
        output.write(R.top_n(best, n), epoch)

    return _start(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


def latest_message_top(
    messages: DataFrame, output: VersionedTable, checkpoint: str, n: int = 10, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the top ``n`` publishers of the newest message holding a publisher.

    Each epoch ranks the publishers of its own newest such message, then keeps
    whichever of that and the stored ranking has the greater offset, so the
    result does not depend on how messages are split into micro-batches.
    """

    def keep_latest(batch: DataFrame, epoch: int) -> None:
        events = decode_messages(batch).events.where(F.col(PUBLISHER_ID).isNotNull())
        newest = events.select(F.max("offset"))
        latest = events.where(F.col("offset") == newest.scalar())
        counts = latest.groupBy(PUBLISHER_ID).agg(F.count("event_id").alias("count"))
        mine = R.top_n(counts, n).select("rank", PUBLISHER_ID, "count", newest.scalar().alias("offset"))
        stored = output.read()
        candidates = mine if stored is None else stored.unionByName(mine)
        best = candidates.select(F.max("offset"))
        output.write(candidates.where(F.col("offset") == best.scalar()), epoch)

    return _start(messages.writeStream.foreachBatch(keep_latest), checkpoint, trigger)
