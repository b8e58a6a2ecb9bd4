"""Hard negatives for contrastive training: other labels' vectors that score just below a positive.

An anchor's positives are the highest-scoring vectors of its own label.  For each of
them the negatives are the highest-scoring vectors of other labels whose scores lie
within a given part of the positive's.  The score is the inner product.

Both are searched for by length and coordinates:

1. Vectors are dealt out by length, and those of similar length form a bucket with a
   sorted list of the values of every coordinate.
2. An anchor passes through the buckets from the longest vectors on.  What it has
   found so far sets the least score that still matters, and it stops where no
   vector is long enough to reach it.
3. A score bounds each coordinate of a vector.  For the anchor's largest coordinates
   the lists give the vectors within bounds, and only those that are in all of these
   ranges are scored.

Rows with a null id, label or vector, or with null or non-finite numbers, take no
part.  Rows are told apart even if they repeat an id; of equal scores the smaller id
comes first.  A vector shorter than another counts as if it ended in zeros.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace

POSITIVES, NEGATIVES = 5, 3
#: Negatives score from this to this percentage of the positive.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Anchors searched for together, vectors dealt to them at once, and vectors in a bucket.
ANCHORS, DEALT, BUCKET = 1_024, 4_096, 1_024
#: Coordinates whose lists are intersected, and the part of a bucket beyond which that saves nothing.
FOCUS, SELECTIVE = 3, 0.5
_ROUNDING = 1e-6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return out


class Bucket:
    """Vectors of similar length, with the order of their directions in every coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest, self.shortest = vectors, lengths.max(), lengths.min()
        unit = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.order = np.argsort(unit.T, axis=1)
        self.values = np.take_along_axis(unit.T, self.order, axis=1)
        self.unit = unit

    def candidates(self, anchor: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more; None for all of them."""
        reach = length * self.longest
        if least > reach * (1 + _ROUNDING):
            return np.empty(0, np.int64)
        cosine = least / reach if least > 0 else -1.0
        if cosine <= 0:  # a shorter vector could have a larger angle: no bound on coordinates
            return None
        cosine = min(cosine, 1.0)
        direction = anchor[focus] / length
        spread = np.sqrt(np.maximum((1 - direction**2) * (1 - cosine**2), 0)) + _ROUNDING
        # The bounds are widest at the least cosine, unless the direction itself is within them.
        low = np.where(-direction >= cosine, -1.0, direction * cosine - spread)
        high = np.where(direction >= cosine, 1.0, direction * cosine + spread)
        ranges = [(np.searchsorted(self.values[f], lo), np.searchsorted(self.values[f], hi, "right")) for f, lo, hi in zip(focus, low, high, strict=True)]
        first = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        start, end = ranges[first]
        if end - start > SELECTIVE * len(self.unit):
            return None
        rows = self.order[focus[first], start:end]
        within = (self.unit[np.ix_(rows, focus)] >= low) & (self.unit[np.ix_(rows, focus)] <= high)
        return rows[within.all(axis=1)]


def _search(same_label: bool, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each wish of an anchor, its ``most`` best vectors with scores from ``low`` to ``high`` hundredths."""
    def run(anchors: pa.Table, dealt: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and dealt.num_rows:
            dealt = dealt.sort_by([("length", "descending"), ("node", "ascending")])
            node, ids, labels, lengths = (dealt[c].to_numpy() for c in ("node", "id", "label", "length"))
            vectors, sought = _matrix(dealt["v"]), _matrix(anchors["v"])
            width = max(vectors.shape[1], sought.shape[1])
            vectors, sought = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, sought))
            buckets = [(i, Bucket(vectors[i:i + BUCKET], lengths[i:i + BUCKET])) for i in range(0, len(node), BUCKET)]
            for anchor, own, label, length, wishes in zip(sought, *(anchors[c].to_pylist() for c in ("node", "label", "length", "wishes")), strict=True):
                focus = np.argsort(-np.abs(anchor))[:FOCUS]
                best = {w["wish"]: [] for w in wishes}
                least = {w["wish"]: w["low"] for w in wishes}  # in hundredths of a score, as ``high``
                for start, bucket in buckets:
                    rows = bucket.candidates(anchor, length, focus, min(least.values()) / 100)
                    scores = (bucket.vectors if rows is None else bucket.vectors[rows]) @ anchor
                    at = start + (np.arange(len(scores)) if rows is None else rows)
                    fits = ((labels[at] == label) == same_label) & (node[at] != own)
                    at, scores = at[fits], scores[fits]
                    for w in wishes:
                        inside = np.flatnonzero((100 * scores >= least[w["wish"]]) & (100 * scores <= w["high"]))
                        if len(inside):
                            top = inside[np.lexsort((node[at[inside]], ids[at[inside]], -scores[inside]))[:most]]
                            merged = best[w["wish"]] + [(-s, i, n) for s, i, n in zip(scores[top].tolist(), ids[at[top]].tolist(), node[at[top]].tolist(), strict=True)]
                            best[w["wish"]] = sorted(merged)[:most]
                            if len(best[w["wish"]]) == most:
                                least[w["wish"]] = -100 * best[w["wish"]][-1][0]
                found += [(own, wish, n, i, -s) for wish, hits in best.items() for s, i, n in hits]
        columns = list(zip(*found, strict=True)) or [()] * 5
        return pa.table({name: pa.array(c, kind) for name, c, kind in zip(("anchor", "wish", "node", "id", "score"), columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)})

    return run


def _best(anchors: DataFrame, dealt: DataFrame, same_label: bool, most: int, work: Workspace) -> DataFrame:
    """``anchor, wish, node, id, score, rank`` of the best vectors for each wish of ``anchors``."""
    groups, parts = math.ceil(anchors.count() / ANCHORS), dealt.agg(F.max("part")).first()[0]
    if not groups:
        return work.spark.createDataFrame([], "anchor long, wish long, node long, id long, score double, rank int")
    # Every group of anchors meets every part of the vectors in a task of its own.
    asked = anchors.withColumn("group", F.pmod(F.xxhash64("node"), F.lit(groups)).cast("int")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts))))
    offered = dealt.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    key = "group", "part"
    found = asked.groupBy(*key).cogroup(offered.groupBy(*key)).applyInArrow(_search(same_label, most), "anchor long, wish long, node long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "id", "node"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(items: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors of ``items``.

    ``items`` has ``id, label, vector`` and whether it is an ``anchor``.  A positive
    without negatives has no row, and neither has one with a negative score.
    """
    work = Workspace(items.sparkSession, "hard_negatives")
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.col("id").isNotNull() & F.col("label").isNotNull()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = items.where(sound).select(F.monotonically_increasing_id().alias("node"), F.col("id").cast("long").alias("id"), "label", F.col("vector").cast("array<double>").alias("v"), length.alias("length"), "anchor")
    rows = work.save(rows, "rows")
    parts = max(1, math.ceil(rows.count() / DEALT))
    dealt = work.save(rows.drop("anchor").repartitionByRange(parts, F.desc("length"), "node").withColumn("part", F.spark_partition_id()), "dealt")

    def wishes(*wish) -> Column:
        return F.struct(*(w.cast(kind).alias(name) for w, (name, kind) in zip(wish, (("wish", "long"), ("low", "double"), ("high", "double")), strict=True)))

    anchors = rows.where("anchor").drop("anchor", "id")
    anything = anchors.withColumn("wishes", F.array(wishes(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))))
    near = work.save(_best(anything, dealt, True, positives, work).select("anchor", "rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    window = wishes(F.col("rank"), least_percent * F.col("positive_score"), most_percent * F.col("positive_score"))
    asked = near.where("positive_score >= 0").groupBy("anchor").agg(F.collect_list(window).alias("wishes"))
    found = _best(anchors.join(asked, F.col("node") == F.col("anchor")).drop("anchor"), dealt, False, negatives, work)
    found = found.select("anchor", "wish", F.col("rank").alias("place"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = near.join(rows.select(F.col("node").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    both = named.join(found.withColumnRenamed("wish", "rank"), ["anchor", "rank"])
    return both.select("anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")
