"""The streaming jobs run over the stored channel and event tables until caught up.

Each function runs its stream until every available file is processed and
returns the job's output as a DataFrame.  State, checkpoint and output lie in
``root``: a later call with the same ``root`` reads only what is new and goes on
from there.  By default a run has a fresh folder under the session's checkpoint
folder.  With a ``trigger`` such as ``{"processingTime": "10 seconds"}`` the
stream keeps going, and the function returns only after it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.functions.measures import exact_amount, total_to_double
from viewpulse.functions.time import daynight
from viewpulse.operators.sketches import HLL_LG_K
from viewpulse.operators.statistics import clip_sets_from_pairs
from viewpulse.plans.incremental import seeded_store
from viewpulse.schema import CLIP, COUNTRY, DAYNIGHT, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEWABLE_TIME
from viewpulse.session import checkpoint_root, run_folder
from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.messages import decode_messages
from viewpulse.sources.recovery import recovered_events
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.tables import table_path
from viewpulse.sources.versioned import VersionedTable
from viewpulse.streaming import jobs as J
from viewpulse.streaming.sources import event_file_stream, message_stream
from viewpulse.streaming.update_log import UpdateLog

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(CLIP, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(EVENT_ID, T.StringType()),
        T.StructField(PUBLISHER_ID, T.StringType()),
        T.StructField(VIEWABLE_TIME, T.DoubleType()),
        T.StructField(TIMESTAMP, T.DoubleType()),
    ]
)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_stream(spark, table_path(tables_dir, "view_messages"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events of the message stream (no state: a per-row expansion)."""
    return decode_messages(_messages(spark, tables_dir)).events


def _channel_statistics(spark: SparkSession, tables_dir: str, store: RunningTotalsStore, run: str, tz: str, trigger: dict | None) -> DataFrame:
    quarantine = EpochLog(spark, f"{run}/quarantine", J.REJECTS_SCHEMA)
    document = VersionedTable(spark, f"{run}/document", fmt="json")
    q = J.running_statistics(_messages(spark, tables_dir), store, f"{run}/checkpoint", quarantine, document, tz, trigger)
    J.run_to_end(q)
    return store.read().publisher_report()


def running_statistics_stream(spark: SparkSession, tables_dir: str, tz: str = "UTC", root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """All-time publisher and country statistics over the channel, from the stored totals."""
    run = root or run_folder(spark, "running_statistics_stream")
    return _channel_statistics(spark, tables_dir, seeded_store(spark, tables_dir, f"{run}/state", tz), run, tz, trigger)


def continuous_statistics(spark: SparkSession, tables_dir: str, name: str = "continuous_statistics", tz: str = "UTC", root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Publisher and country statistics over the channel from empty totals, kept under the job's name.

    A later start under the same ``name`` reads only messages not yet counted.
    The statistics document is in the folder ``document`` of the job, which by
    default lies in ``viewpulse/jobs/<name>`` under the checkpoint folder.
    """
    run = root or f"{checkpoint_root(spark)}/viewpulse/jobs/{name}"
    return _channel_statistics(spark, tables_dir, RunningTotalsStore(spark, f"{run}/state"), run, tz, trigger)


def running_statistics_from_files(spark: SparkSession, tables_dir: str, tz: str = "UTC", root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """All-time publisher statistics over event files as they land, from empty totals."""
    run = root or run_folder(spark, "running_statistics_from_files")
    store = RunningTotalsStore(spark, f"{run}/state")
    events = event_file_stream(spark, table_path(tables_dir, "view_events"))
    J.run_to_end(J.fold_event_files(events, store, f"{run}/checkpoint", tz, trigger))
    return store.read().publisher_report()


def message_ingest_stream(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Decoded events landed from the channel, each exactly once."""
    run = root or run_folder(spark, "message_ingest_stream")
    landed = EpochLog(spark, f"{run}/events", LANDED_SCHEMA)
    quarantine = EpochLog(spark, f"{run}/quarantine", J.REJECTS_SCHEMA)
    J.run_to_end(J.ingest_messages(_messages(spark, tables_dir), landed, quarantine, f"{run}/checkpoint", trigger))
    return landed.read()


def compact_landed_events(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The landed events after their many small files are merged, as are those of the quarantine.

    The channel is ingested first, as ``message_ingest_stream`` does in the same ``root``.
    """
    run = root or run_folder(spark, "compact_landed_events")
    message_ingest_stream(spark, tables_dir, run)
    landed = EpochLog(spark, f"{run}/events", LANDED_SCHEMA)
    for log in (landed, EpochLog(spark, f"{run}/quarantine", J.REJECTS_SCHEMA)):
        log.compact()
    return landed.read()


def recover_rejected_messages(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Events of quarantined messages that are written in Python notation, landed with the others.

    The channel is ingested first, as ``message_ingest_stream`` does in the same
    ``root``.  Messages recovered by an earlier run are not landed again.
    """
    run = root or run_folder(spark, "recover_rejected_messages")
    message_ingest_stream(spark, tables_dir, run)
    landed = EpochLog(spark, f"{run}/events", LANDED_SCHEMA)
    known = landed.read(source="recovery").select("offset").distinct()
    rejects = EpochLog(spark, f"{run}/quarantine", J.REJECTS_SCHEMA).read().join(known, "offset", "left_anti")
    landed.append(recovered_events(rejects), "recovery")
    return landed.read(source="recovery").drop("received_at")


def _latest(
    spark: SparkSession, job: str, aggregate: DataFrame, keys: list[str], root: str | None, trigger: dict | None
) -> DataFrame:
    """Run ``aggregate`` over the whole stream in update mode and read each key's newest value."""
    run = root or run_folder(spark, job)
    log = UpdateLog(spark, run, aggregate, keys)
    J.run_to_end(J.aggregate_updates(aggregate, log, f"{run}/checkpoint", trigger))
    return log.read()


def streaming_viewable_time(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Total viewable time per publisher, kept current over the message stream."""
    agg = (
        _events(spark, tables_dir)
        .where(F.col(PUBLISHER_ID).isNotNull())
        .groupBy(PUBLISHER_ID)
        .agg(F.sum(exact_amount(VIEWABLE_TIME)).alias("_t"))
    )
    latest = _latest(spark, "streaming_viewable_time", agg, [PUBLISHER_ID], root, trigger)
    return latest.select(PUBLISHER_ID, total_to_double("_t").alias(VIEWABLE_TIME))


def streaming_top_publishers(spark: SparkSession, tables_dir: str, n: int = 10, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """All-time top ``n`` publishers by event count over the message stream."""
    counts = (
        _events(spark, tables_dir)
        .where(F.col(PUBLISHER_ID).isNotNull())
        .groupBy(PUBLISHER_ID)
        .agg(F.count(EVENT_ID).alias("count"))
    )
    run = root or run_folder(spark, "streaming_top_publishers")
    out = VersionedTable(spark, f"{run}/output")
    J.run_to_end(J.top_n_updates(counts, out, f"{run}/checkpoint", n, trigger))
    result = out.read()
    if result is None:
        return spark.createDataFrame([], "rank int, publisher_id string, count bigint")
    return result


def streaming_clip_count(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Exact distinct clips per publisher over the stream (pairs deduplicated in state)."""
    agg = (
        _events(spark, tables_dir)
        .where(F.col(PUBLISHER_ID).isNotNull())
        .select(PUBLISHER_ID, CLIP)
        .dropDuplicates([PUBLISHER_ID, CLIP])
        .groupBy(PUBLISHER_ID)
        .agg(F.count(CLIP).alias("unique_clips_count"))
    )
    return _latest(spark, "streaming_clip_count", agg, [PUBLISHER_ID], root, trigger)


def streaming_clip_sets(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Distinct clips per publisher over the stream, sorted.

    State and log hold single pairs, so a publisher with very many clips is
    spread over the tasks, and a new clip costs one row.
    """
    pairs = (
        _events(spark, tables_dir)
        .where(F.col(PUBLISHER_ID).isNotNull())
        .select(PUBLISHER_ID, CLIP)
        .dropDuplicates([PUBLISHER_ID, CLIP])
    )
    return clip_sets_from_pairs(_latest(spark, "streaming_clip_sets", pairs, [PUBLISHER_ID, CLIP], root, trigger))


def streaming_country_daynight(spark: SparkSession, tables_dir: str, tz: str = "UTC", root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Views per country and day/night over the stream."""
    agg = (
        _events(spark, tables_dir)
        .select(COUNTRY, daynight(TIMESTAMP, tz).alias(DAYNIGHT))
        .where(F.col(COUNTRY).isNotNull() & F.col(DAYNIGHT).isNotNull())
        .groupBy(COUNTRY, DAYNIGHT)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _latest(spark, "streaming_country_daynight", agg, [COUNTRY, DAYNIGHT], root, trigger)


def streaming_approx_clip_count(spark: SparkSession, tables_dir: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Estimated distinct clips per publisher over the stream; state is one sketch per publisher."""
    agg = (
        _events(spark, tables_dir)
        .where(F.col(PUBLISHER_ID).isNotNull())
        .groupBy(PUBLISHER_ID)
        .agg(F.hll_sketch_agg(CLIP, HLL_LG_K).alias("sketch"))
    )
    latest = _latest(spark, "streaming_approx_clip_count", agg, [PUBLISHER_ID], root, trigger)
    return latest.select(
        PUBLISHER_ID, F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("approx_clips")
    )


def streaming_latest_message_top(spark: SparkSession, tables_dir: str, n: int = 10, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Top ``n`` publishers of the newest message that has any publisher."""
    run = root or run_folder(spark, "streaming_latest_message_top")
    out = VersionedTable(spark, f"{run}/output")
    J.run_to_end(J.latest_message_top(_messages(spark, tables_dir), out, f"{run}/checkpoint", n, trigger))
    result = out.read()
    if result is None:
        return spark.createDataFrame([], "rank int, publisher_id string, count bigint")
    return result.select("rank", PUBLISHER_ID, "count")
