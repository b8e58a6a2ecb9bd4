"""Statistics as they stood after each delivery batch.

An incremental fold stores, after each batch, the all-time totals so far.
These operators compute the same history from the events in one job:

* ``cumulative_publisher_totals`` aggregates per ``(batch_id, publisher_id)``
  (map-side combined), then runs a running sum per publisher ordered by batch.
  A hot publisher's window partition holds one row per batch, not its events.
* ``leaderboard_history`` gives the all-time top-N string after every batch
  without ranking every publisher at every batch.  A publisher in the top N
  after batch ``b`` was also in the top N after its own last update ``b' <= b``
  (its count is unchanged since, everyone else's can only have grown), and then
  it ranked in the top N among the publishers updated in ``b'``.  So the
  candidates are the top N of each batch's updated publishers, at most N per
  batch, each valid until that publisher's next update.  The batches are cut
  into blocks of about the square root of their number: a candidate is expanded
  only within its block, and each block starts with the top N at the end of the
  one before, found in the same way with whole blocks in place of batches.
  That makes at most about ``2 * N * batches**1.5`` rows whatever the data
  size, and the exact top N of each batch is taken among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.functions.measures import amount_total, total_to_double
from viewpulse.functions.time import daynight
from viewpulse.operators.ranking import _check_n, top_n_per_group
from viewpulse.schema import BATCH_ID, COUNTRY, DAYNIGHT, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEWABLE_TIME


def batch_publisher_partials(events: DataFrame) -> DataFrame:
    """Per ``(batch_id, publisher_id)``: ``count`` and exact ``viewable_time`` (decimal)."""
    return (
        events.where(F.col(PUBLISHER_ID).isNotNull())
        .groupBy(BATCH_ID, PUBLISHER_ID)
        .agg(F.count(EVENT_ID).alias("count"), amount_total(VIEWABLE_TIME).alias(VIEWABLE_TIME))
    )


def cumulative_publisher_totals(events: DataFrame) -> DataFrame:
    """``batch_id, publisher_id, count, viewable_time``: totals over batches <= batch_id."""
    w = Window.partitionBy(PUBLISHER_ID).orderBy(BATCH_ID).rowsBetween(Window.unboundedPreceding, 0)
    return batch_publisher_partials(events).select(
        BATCH_ID,
        PUBLISHER_ID,
        F.sum("count").over(w).cast("bigint").alias("count"),
        total_to_double(F.sum(VIEWABLE_TIME).over(w)).alias(VIEWABLE_TIME),
    )


def cumulative_country_daynight(events: DataFrame, tz: str = "UTC") -> DataFrame:
    """``batch_id, country, daynight, count``: views over batches <= batch_id.

    One row per (batch, country, daynight) where that pair has views in the
    batch; the running sum per pair is ordered by batch.
    """
    labelled = events.select(BATCH_ID, COUNTRY, daynight(TIMESTAMP, tz).alias(DAYNIGHT)).where(
        F.col(COUNTRY).isNotNull() & F.col(DAYNIGHT).isNotNull()
    )
    per_batch = labelled.groupBy(BATCH_ID, COUNTRY, DAYNIGHT).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(COUNTRY, DAYNIGHT).orderBy(BATCH_ID).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(BATCH_ID, COUNTRY, DAYNIGHT, F.sum("count").over(w).cast("bigint").alias("count"))


def top_publishers_per_batch(events: DataFrame, n: int = 10) -> DataFrame:
    """``batch_id, rank, publisher_id, count``: the top ``n`` within each batch."""
    counts = events.where(F.col(PUBLISHER_ID).isNotNull()).groupBy(BATCH_ID, PUBLISHER_ID).agg(
        F.count(EVENT_ID).alias("count")
    )
    return top_n_per_group(counts, BATCH_ID, n)


def _batch_index(events: DataFrame) -> DataFrame:
    """Distinct batch ids with a dense 0-based index, their number and the number of batches in a block.

    One row per batch: the window runs over the batch list, which grows with
    the number of deliveries, not with their size.
    """
    batches = events.select(BATCH_ID).distinct()
    return batches.select(
        BATCH_ID,
        (F.row_number().over(Window.orderBy(BATCH_ID)) - 1).cast("bigint").alias("_idx"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("_batches"),
    ).withColumn("_size", F.ceil(F.sqrt("_batches")))


def _each_from(start: Column | str, stop: Column) -> Column:
    """A row for each index from ``start`` up to ``stop``, exclusive; ``stop`` lies above ``start``."""
    return F.explode(F.sequence(start, stop - 1))


def standing_candidates(events: DataFrame, n: int = 10) -> DataFrame:
    """``_at, publisher_id, count``: for each batch index, rows that include the all-time top ``n`` after it."""
    by_publisher = Window.partitionBy(PUBLISHER_ID).orderBy("_idx")
    counts = events.where(F.col(PUBLISHER_ID).isNotNull()).groupBy(BATCH_ID, PUBLISHER_ID).agg(
        F.count(EVENT_ID).alias("count")
    )
    # One window pass: the running count and the publisher's next update, or the end of the history.
    updates = counts.join(_batch_index(events), BATCH_ID).select(
        "_idx",
        PUBLISHER_ID,
        F.sum("count").over(by_publisher.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
        F.coalesce(F.lead("_idx").over(by_publisher), "_batches").alias("_stop"),
        F.floor(F.col("_idx") / F.col("_size")).alias("_block"),
        "_size",
    )
    next_block = (F.col("_block") + 1) * F.col("_size")
    updated = top_n_per_group(updates, "_idx", n, keep=("_stop", "_block", "_size"))
    within = updated.select(_each_from("_idx", F.least("_stop", next_block)).alias("_at"), PUBLISHER_ID, "count")

    # Whole blocks in place of batches: a publisher's last count in a block opens all blocks that start before its next update.
    last = top_n_per_group(updates.where(F.col("_stop") > next_block), "_block", n, keep=("_stop", "_size"))
    opening = last.select(
        _each_from(F.col("_block") + 1, F.ceil(F.col("_stop") / F.col("_size"))).alias("_block"),
        PUBLISHER_ID, "count", "_stop", "_size",
    )
    opening = top_n_per_group(opening, "_block", n, keep=("_stop", "_size"))
    opened = opening.select(
        _each_from(F.col("_block") * F.col("_size"), F.least("_stop", next_block)).alias("_at"), PUBLISHER_ID, "count"
    )
    return within.unionAll(opened)


def standing_top_n(events: DataFrame, n: int = 10) -> DataFrame:
    """``batch_id, rank, publisher_id, count``: all-time top ``n`` after each batch."""
    _check_n(n)
    top = top_n_per_group(standing_candidates(events, n), "_at", n)
    index = _batch_index(events).select(BATCH_ID, F.col("_idx").alias("_at"))
    return top.join(index, "_at").select(BATCH_ID, "rank", PUBLISHER_ID, "count")


def leaderboard_history(events: DataFrame, n: int = 10) -> DataFrame:
    """``batch_id, publishers``: comma-joined all-time top ``n`` after each batch.

    Every distinct batch id of the table gets a row; the string is empty while
    no publisher has rows yet.
    """
    standing = standing_top_n(events, n)
    boards = standing.groupBy(BATCH_ID).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", PUBLISHER_ID))), lambda x: x[PUBLISHER_ID]),
            ",",
        ).alias("publishers")
    )
    return (
        events.select(BATCH_ID)
        .distinct()
        .join(boards, BATCH_ID, "left")
        .select(BATCH_ID, F.coalesce(F.col("publishers"), F.lit("")).alias("publishers"))
    )
