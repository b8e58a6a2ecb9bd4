"""Bounded-memory estimates: distinct clips per publisher and heavy hitters.

Distinct clips use HyperLogLog sketches (``hll_sketch_agg``).  A sketch is a
few kilobytes whatever the number of clips, is merged by ``hll_union_agg``
(so partial sketches combine map-side and stored sketches combine with new
ones), ignores repeated values and is deterministic.  At small cardinalities
the sketch keeps the exact values, so the estimate is exact there.

Heavy hitters use mergeable Misra-Gries summaries.  Each task folds its rows,
one Arrow batch at a time, into at most ``k`` counters; a counter undercounts
by at most the total amount subtracted in that task, which is at most
``rows / (k + 1)``.  Summaries of all tasks are then merged by a plain
group-by, so the final estimate ``sum of counters + sum of subtractions``
never undercounts and overcounts by at most ``eps * N``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.schema import CLIP, EVENT_ID, PUBLISHER_ID

# log2 of the number of HLL buckets: 2**12 buckets, about 1.6% relative error.
HLL_LG_K = 12


def clip_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``publisher_id, sketch binary``: one HLL sketch of non-null clips per publisher.

    A publisher with only null clips gets a null sketch (estimate 0).
    """
    return (
        events.where(F.col(PUBLISHER_ID).isNotNull())
        .groupBy(PUBLISHER_ID)
        .agg(F.hll_sketch_agg(CLIP, lg_k).alias("sketch"))
    )


def merge_clip_sketches(*sketch_tables: DataFrame) -> DataFrame:
    """Union per-publisher sketches from several tables (stored state and new data)."""
    union = sketch_tables[0].select(PUBLISHER_ID, "sketch")
    for t in sketch_tables[1:]:
        union = union.unionByName(t.select(PUBLISHER_ID, "sketch"))
    return union.groupBy(PUBLISHER_ID).agg(F.hll_union_agg("sketch", True).alias("sketch"))


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """``publisher_id, approx_clips bigint`` from per-publisher sketches."""
    est = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
    return sketches.select(PUBLISHER_ID, est.cast("bigint").alias("approx_clips"))


def approx_clip_count_per_publisher(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    return sketch_estimates(clip_sketches(events, lg_k))


_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("counter", T.LongType())]
)


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over batches of one string column ``key``.

    Emits up to ``capacity`` (key, counter) rows plus one row with a null key
    holding the total subtracted in this task.  At least ``capacity`` keys (or
    all keys seen, if fewer) are kept, counter zero included, so the union of
    all summaries always offers enough candidates.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        subtracted = 0
        for batch in batches:
            if batch.empty:
                continue
            counts = batch["key"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest counter from all counters.
                cut = int(np.partition(counters.to_numpy(), len(counters) - capacity - 1)[len(counters) - capacity - 1])
                subtracted += cut
                counters = (counters - cut).clip(lower=0)
                frame = pd.DataFrame({"key": counters.index, "counter": counters.to_numpy()})
                frame = frame.sort_values(["counter", "key"], ascending=[False, True]).head(capacity)
                counters = pd.Series(frame["counter"].to_numpy(), index=frame["key"].to_numpy(), dtype="int64")
        out = pd.DataFrame({"key": counters.index.astype(object), "counter": counters.to_numpy(dtype="int64")})
        yield pd.concat([out, pd.DataFrame({"key": [None], "counter": [subtracted]})], ignore_index=True)

    return fold


def approx_top_publishers(events: DataFrame, k: int = 10, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter publishers: ``rank int, publisher_id, est_count bigint``.

    For every reported publisher ``c <= est_count <= c + eps * N`` where ``c``
    counts its rows with a non-null event id and ``N`` sums ``c`` over all
    publishers.  Every publisher beating the true k-th count by more than
    ``2 * eps * N`` is reported.
    """
    if not 0 < eps < 1:
        raise ValueError("eps must be in (0, 1)")
    if k < 0:
        raise ValueError(f"k must be zero or positive, got {k}")
    capacity = max(int(np.ceil(1.0 / eps)), k)
    keys = events.where(F.col(PUBLISHER_ID).isNotNull() & F.col(EVENT_ID).isNotNull()).select(
        F.col(PUBLISHER_ID).alias("key")
    )
    summaries = keys.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("key").agg(F.sum("counter").alias("counter"))
    # One pass: the row with a null key (the sum of every task's subtractions,
    # the common overcount bound) sorts first, followed by the k best
    # publishers; the bound is then added to those at most k rows.
    best = merged.orderBy(F.col("key").isNull().desc(), F.col("counter").desc(), F.col("key").asc()).limit(k + 1)
    slack = F.max(F.when(F.col("key").isNull(), F.col("counter"))).over(Window.partitionBy())
    estimates = best.select("key", "counter", F.coalesce(slack, F.lit(0)).alias("_slack")).where(
        F.col("key").isNotNull()
    )
    ranked = estimates.select(
        F.row_number().over(Window.orderBy(F.col("counter").desc(), F.col("key").asc())).cast("int").alias("rank"),
        F.col("key").alias(PUBLISHER_ID),
        (F.col("counter") + F.col("_slack")).cast("bigint").alias("est_count"),
    )
    return ranked
