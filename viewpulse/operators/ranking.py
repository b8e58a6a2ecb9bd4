"""Top-N and ranking of publishers by event count.

Ranking order everywhere: ``count`` descending, then ``publisher_id``
ascending in binary string order, so there are no ties and ranks run 1..n.

* ``top_n`` is a ``TakeOrderedAndProject``: each map task keeps its own best
  ``n`` rows and only those are merged, never a full sort.
* ``top_n_per_group`` filters a ``row_number`` window at ``n``, which Spark
  plans with a partial ``WindowGroupLimit`` before the shuffle, so a group
  ships at most ``n`` rows per map task.
* ``global_rank`` numbers every row without moving the data to one partition:
  a range-partitioned sort written once as a checkpoint, the row index inside
  each sorted partition, and a tiny per-partition offset table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewpulse.schema import PUBLISHER_ID
from viewpulse.session import ensure_checkpoint_dir


def ranking_order(count_col: str = "count", key_col: str = PUBLISHER_ID) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def _check_n(n: int) -> None:
    if n < 0:
        raise ValueError(f"n must be zero or positive, got {n}")


def top_n(counts: DataFrame, n: int = 10, count_col: str = "count", key_col: str = PUBLISHER_ID) -> DataFrame:
    """The first ``n`` rows by ranking order as ``rank int, <key>, <count>``."""
    _check_n(n)
    order = ranking_order(count_col, key_col)
    best = counts.select(key_col, count_col).orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key_col, count_col
    )


def top_n_per_group(
    counts: DataFrame,
    group_col: str,
    n: int = 10,
    count_col: str = "count",
    key_col: str = PUBLISHER_ID,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The first ``n`` rows of each group as ``<group>, rank int, <key>, <count>, *keep``."""
    _check_n(n)
    w = Window.partitionBy(group_col).orderBy(*ranking_order(count_col, key_col))
    return (
        counts.select(group_col, key_col, count_col, *keep, F.row_number().over(w).alias("_rn"))
        .where(F.col("_rn") <= n)
        .select(group_col, F.col("_rn").cast("int").alias("rank"), key_col, count_col, *keep)
    )


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole DataFrame.

    ``order`` must be a total order (end with a unique key).  The sort is
    range-partitioned across the cluster; each row's rank is the number of
    rows in earlier partitions plus its index in its own partition.

    The sorted rows are checkpointed (to the session's checkpoint folder)
    before their partitions are counted: a range partitioning is sampled at
    run time, so counting and numbering must read the very same partitions,
    also when a task is retried.  The offset table has one row per
    partition, so broadcasting it is bounded by the partition count, not by
    the data.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", 33))
        .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_rid")
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_idx") + 1).cast("int"))
        .drop("_part", "_idx", "_before")
    )
