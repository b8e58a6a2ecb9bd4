"""Per-publisher statistics over the whole ``view_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.measures import amount_total, total_to_double
from viewpulse.operators import history as H
from viewpulse.operators import quality as Q
from viewpulse.operators import ranking as R
from viewpulse.operators import reports as RP
from viewpulse.operators import sketches as SK
from viewpulse.operators import statistics as S
from viewpulse.schema import BATCH_ID, CLIP, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEWABLE_TIME
from viewpulse.sources.tables import view_events

TOP_N = 10


def viewable_time_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total viewable time per publisher (exact six-decimal sum, NaN and null skipped)."""
    return S.viewable_time_per_publisher(view_events(spark, tables_dir))


def event_count_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events (non-null event ids) per publisher."""
    return S.event_count_per_publisher(view_events(spark, tables_dir))


def top_publishers(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` publishers with the most events over the whole table, ranked."""
    return R.top_n(S.event_count_per_publisher(view_events(spark, tables_dir)), n)


def publisher_leaderboard(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """Comma-joined ids of the top ``n`` publishers in rank order (one row)."""
    return RP.leaderboard(top_publishers(spark, tables_dir, n))


def latest_batch_top_publishers(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` publishers within the newest batch only.

    The newest batch id is a scalar subquery over the (pruned) ``batch_id``
    column; the filter on it is then applied to the scan.
    """
    events = view_events(spark, tables_dir)
    newest = events.select(F.max(BATCH_ID))
    latest = events.where(F.col(BATCH_ID) == newest.scalar())
    return R.top_n(S.event_count_per_publisher(latest), n)


def top_publishers_per_batch(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The top ``n`` publishers within each delivery batch."""
    return H.top_publishers_per_batch(view_events(spark, tables_dir), n)


def clip_set_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct non-null clips per publisher (empty array when none)."""
    return S.clip_set_per_publisher(view_events(spark, tables_dir))


def clip_count_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null clips per publisher."""
    return S.clip_count_per_publisher(view_events(spark, tables_dir))


def clip_list_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-joined distinct clips per publisher with their number."""
    return RP.clip_list(S.clip_set_per_publisher(view_events(spark, tables_dir)))


def publisher_clip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (publisher, clip) pairs; a publisher without clips keeps a null clip."""
    return S.publisher_clip_pairs(view_events(spark, tables_dir))


def publisher_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewable time, event count, distinct clips and rank by events, per publisher.

    One aggregate computes all three measures (the distinct count first
    shuffles on ``(publisher_id, clip)``), and the rank is a distributed
    row number in ranking order.
    """
    events = view_events(spark, tables_dir).where(F.col(PUBLISHER_ID).isNotNull())
    summary = events.groupBy(PUBLISHER_ID).agg(
        total_to_double(amount_total(VIEWABLE_TIME)).alias(VIEWABLE_TIME),
        F.count(EVENT_ID).alias("count"),
        F.count_distinct(CLIP).alias("unique_clips_count"),
    )
    ranked = R.global_rank(summary, R.ranking_order())
    return ranked.select(PUBLISHER_ID, VIEWABLE_TIME, "count", "unique_clips_count", "rank")


def delivery_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each delivery batch, how many events are incomplete, repeated or from unknown countries."""
    return Q.delivery_quality(view_events(spark, tables_dir))


def latest_event_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event with the latest event time per publisher, as a keyed export keeps it.

    Latest means greatest timestamp (null and NaN lowest), then greatest event
    id (null lowest).  ``max`` over a struct is combined map-side, so a hot
    publisher costs one partial row per task.
    """
    events = view_events(spark, tables_dir).where(F.col(PUBLISHER_ID).isNotNull())
    ts_key = F.nanvl(F.col(TIMESTAMP), F.lit(None).cast("double"))
    best = events.groupBy(PUBLISHER_ID).agg(
        F.max(F.struct(ts_key.alias("k"), F.col(EVENT_ID).alias("e"), F.col(TIMESTAMP).alias("t"))).alias("_b")
    )
    return best.select(PUBLISHER_ID, F.col("_b.e").alias(EVENT_ID), F.col("_b.t").alias(TIMESTAMP))


def cumulative_publisher_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running event count and viewable time per publisher after each batch."""
    return H.cumulative_publisher_totals(view_events(spark, tables_dir))


def leaderboard_history(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The all-time top-``n`` leaderboard string after each batch."""
    return H.leaderboard_history(view_events(spark, tables_dir), n)


def approx_clip_count_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clips per publisher from HLL sketches."""
    return SK.approx_clip_count_per_publisher(view_events(spark, tables_dir))


def approx_top_publishers(spark: SparkSession, tables_dir: str, k: int = TOP_N, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter publishers by event count from mergeable Misra-Gries summaries."""
    return SK.approx_top_publishers(view_events(spark, tables_dir), k, eps)
