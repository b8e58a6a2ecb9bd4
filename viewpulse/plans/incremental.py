"""Folding new events into stored totals, and the versioned running-totals jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.measures import total_to_double
from viewpulse.operators import merge as M
from viewpulse.operators import ranking as R
from viewpulse.operators import statistics as S
from viewpulse.schema import PUBLISHER_ID, VIEWABLE_TIME
from viewpulse.session import run_folder
from viewpulse.sources import tables as TB
from viewpulse.sources.changes import ChangedStatistics
from viewpulse.sources.corrections import CorrectedTotalsStore
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.takeover import read_statistics_document

TOP_N = 10


def _merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = M.stored_publisher_totals(TB.prior_publisher_totals(spark, tables_dir))
    return M.merge_publisher_totals(stored, TB.view_events(spark, tables_dir))


def merge_viewable_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-publisher viewable time plus that of all events, as one new batch."""
    return _merged_totals(spark, tables_dir).select(PUBLISHER_ID, total_to_double(VIEWABLE_TIME).alias(VIEWABLE_TIME))


def merge_publisher_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-publisher event counts plus those of all events, over all publishers."""
    return _merged_totals(spark, tables_dir).select(PUBLISHER_ID, "count")


def merged_top_publishers(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """All-time top ``n`` from stored counts plus new events (cut only after merging)."""
    return R.top_n(merge_publisher_counts(spark, tables_dir), n)


def merge_clip_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clip sets united with the clips of new events, recounted."""
    stored = M.stored_clip_pairs(TB.prior_publisher_clips(spark, tables_dir))
    fresh = TB.view_events(spark, tables_dir).where(F.col(PUBLISHER_ID).isNotNull()).select(PUBLISHER_ID, "clip")
    # Distinct pairs, null clips included: collect_list skips them, so a
    # publisher with no clip gets an empty set without a separate pass.
    pairs = stored.unionByName(fresh).distinct()
    return S.clip_sets_from_pairs(pairs).select(
        PUBLISHER_ID, "unique_clips", F.size("unique_clips").cast("bigint").alias("unique_clips_count")
    )


def merge_country_counts(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Stored country day/night counts plus those of new events."""
    stored = M.stored_country_counts(TB.prior_country_daynight(spark, tables_dir))
    return M.merge_country_counts(stored, TB.view_events(spark, tables_dir), tz)


def seeded_store(spark: SparkSession, tables_dir: str, root: str, tz: str = "UTC") -> RunningTotalsStore:
    """A running-totals store at ``root`` seeded with the stored ``prior_*`` tables."""
    store = RunningTotalsStore(spark, root)
    store.initialize(
        TB.prior_publisher_totals(spark, tables_dir),
        TB.prior_publisher_clips(spark, tables_dir),
        TB.prior_country_daynight(spark, tables_dir),
        TB.applied_batches(spark, tables_dir),
        tz,
    )
    return store


def incremental_batch_update(
    spark: SparkSession, tables_dir: str, root: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Fold every delivery batch not yet applied into the stored totals and read them back.

    The store at ``root`` (a fresh run folder by default) is seeded from the
    stored tables, the pending batches are committed as one new version, and
    the publisher totals of the newest version are returned.
    """
    store = seeded_store(spark, tables_dir, root or run_folder(spark, "running_totals"), tz)
    store.apply_batches(TB.view_events(spark, tables_dir), tz)
    return store.read().publisher_report()


def reset_running_totals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reset the stored totals to nothing and read the publisher totals back (no rows)."""
    store = seeded_store(spark, tables_dir, root or run_folder(spark, "running_totals"))
    store.reset()
    return store.read().totals_report()


def running_totals_after_reset_and_refold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Totals of the batches above the last applied one, after a reset of the stored totals."""
    store = seeded_store(spark, tables_dir, root or run_folder(spark, "running_totals"))
    store.reset()
    store.apply_batches(TB.view_events(spark, tables_dir))
    return store.read().publisher_report()


def publisher_statistics_with_corrections(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publisher statistics in which the last delivery of an event replaces the earlier ones.

    A later call with the same ``root`` folds in only the batches that are new.
    """
    store = CorrectedTotalsStore(spark, root or run_folder(spark, "corrected_totals"))
    store.apply_batches(TB.view_events(spark, tables_dir))
    return store.read().publisher_report()


def withdraw_delivery_batch(spark: SparkSession, tables_dir: str, batch_id: int = 12, root: str | None = None) -> DataFrame:
    """Publisher totals of all delivery batches after the faulty batch ``batch_id`` is taken back out."""
    store = RunningTotalsStore(spark, root or run_folder(spark, "withdraw_delivery_batch"))
    store.apply_batches(TB.view_events(spark, tables_dir))
    store.withdraw(batch_id)
    return store.read().publisher_report()


def changed_statistics_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The publisher entries that change when pending batches are folded into the stored totals.

    The export in ``root`` also holds the changed country counts and leaderboard.
    """
    run = root or run_folder(spark, "changed_statistics_export")
    store = seeded_store(spark, tables_dir, f"{run}/state")
    export = ChangedStatistics(store, f"{run}/export")
    export.send()
    store.apply_batches(TB.view_events(spark, tables_dir))
    export.send()
    return export.last("publishers")


def take_over_statistics(spark: SparkSession, tables_dir: str, document: str, root: str | None = None) -> DataFrame:
    """Running totals that start from another subscriber's ``document`` and go on with the stored events."""
    store = RunningTotalsStore(spark, root or run_folder(spark, "take_over_statistics"))
    store.initialize(*read_statistics_document(spark, document))
    store.apply_batches(TB.view_events(spark, tables_dir))
    return store.read().publisher_report()


def audit_stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishers with what their stored totals lack of the batches recorded as applied.

    Stored totals may cover older events too, so only a shortfall is a fault:
    fewer events than the applied batches hold, or clips missing in the set.
    """
    applied = TB.applied_batches(spark, tables_dir).select("batch_id").distinct()
    events = TB.view_events(spark, tables_dir).join(applied, "batch_id", "left_semi").where(F.col(PUBLISHER_ID).isNotNull())
    counts = events.groupBy(PUBLISHER_ID).agg(F.count("event_id").alias("applied_count"))
    stored_counts = TB.prior_publisher_totals(spark, tables_dir).select(PUBLISHER_ID, F.col("count").alias("stored_count"))
    stored_pairs = M.stored_clip_pairs(TB.prior_publisher_clips(spark, tables_dir)).distinct()
    pairs = events.where("clip is not null").select(PUBLISHER_ID, "clip").distinct()
    missing = pairs.join(stored_pairs, [PUBLISHER_ID, "clip"], "left_anti").groupBy(PUBLISHER_ID).agg(F.count("*").alias("missing_clips"))
    known = TB.prior_publisher_clips(spark, tables_dir).select(PUBLISHER_ID).distinct()
    joined = stored_counts.join(known, PUBLISHER_ID, "full").join(counts, PUBLISHER_ID, "full").join(missing, PUBLISHER_ID, "left")
    filled = joined.fillna(0, ["stored_count", "applied_count", "missing_clips"])
    faulty = (F.col("applied_count") > F.col("stored_count")) | (F.col("missing_clips") > 0)
    return filled.select(PUBLISHER_ID, "stored_count", "applied_count", "missing_clips", faulty.alias("incomplete"))
