"""Mixing sources to target weights, with whole documents that add up to each budget.

Sources get shares of a total budget by weight, none more than ``most_epochs``
times its size; what one cannot take goes to the others by weight.  Within a
source every document is taken as often as the budget allows for all, and the
rest of the budget is met by choosing documents whose lengths add up to it:

1. Documents are counted by exact length.
2. An even share of each length is taken, but for a last stretch that is several
   times as long as the longest document.  Bounded-knapsack dynamic programming
   fills it from the documents that are left, as near to the budget as whole
   documents allow.  For a small source that stretch is all of the budget.
3. For each length that many documents are chosen in the order of a seeded hash.

A length is the number of words between white space; null and empty texts have
length 0 and nothing is taken from them.  A null source is a source of its own.
Rows with equal ids and texts are told apart only by their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace, documents, text_key

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MOST_EPOCHS = 2
SEED = 17
#: Documents of one length are ranked in groups of about this many.
_GROUP = 1_000
#: Words of a budget that are left to the dynamic programming at least.
_LEAST_STRETCH = 1 << 16


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array([len((text or b"").split()) for text in batch.column(4).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(4)), sizes], names=["row_id", "doc_id", "text_key", "source", "size"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row a source.

    Sources take the weights in turn, ordered by code point with null last.
    Filled in order of ``most_epochs * size / weight``, a source reaches its
    limit exactly if the rest of the budget would give it more.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    most = F.col("source_size") * most_epochs
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn("most", most)
    every = Window.partitionBy()
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    open_budget = F.sum("source_size").over(every) * budget_share - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    level = weighed.withColumn("level", open_budget / F.sum("weight").over(later))
    # Beyond the first source that stays below its limit, the level no longer rises.
    limited = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(every)
    return level.select("source", "source_size", F.least(F.col("most").cast("double"), F.coalesce(limited * F.col("weight"), F.col("most").cast("double"))).alias("target"))


def subset_counts(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to nearly ``budget``.

    ``lengths`` are distinct and positive.  No choice of documents comes nearer
    from below if the budget is at most a stretch, or if the last stretch can be
    filled exactly.
    """
    total = int((lengths * available).sum())
    if budget >= total:
        return available.copy()
    stretch = min(budget, max(_LEAST_STRETCH, 4 * int(lengths.max())))
    taken = (available * ((budget - stretch) / total)).astype(np.int64)
    rest = budget - int((lengths * taken).sum())
    # What the rounding leaves open is filled with single documents, long ones first.
    for i in np.argsort(-lengths, kind="stable"):
        more = min(int(available[i] - taken[i]), max(0, rest - stretch) // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    return taken + _knapsack(lengths, available - taken, rest)


def _knapsack(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack over reachable sums, held as the bits of one number; stops once the budget is met."""
    chosen = np.zeros(len(lengths), np.int64)
    if budget <= 0:
        return chosen
    fits = (1 << (budget + 1)) - 1
    reach, steps = 1, []
    # Long and short ones mixed: few documents then reach nearly every sum.
    for i in np.random.default_rng(SEED).permutation(np.flatnonzero((available > 0) & (lengths <= budget))):
        left, pack = min(int(available[i]), budget // int(lengths[i])), 1
        while left and not reach >> budget & 1:
            pack = min(pack, left)  # 1, 2, 4, ... documents at once reach every number of them
            steps.append((i, pack, reach))
            reach |= reach << pack * int(lengths[i]) & fits
            left, pack = left - pack, 2 * pack
        if reach >> budget & 1:
            break
    at = reach.bit_length() - 1
    for i, pack, before in reversed(steps):
        if not before >> at & 1:
            chosen[i] += pack
            at -= pack * int(lengths[i])
    return chosen


def _plan(source: pd.DataFrame) -> pd.DataFrame:
    """For one source: full epochs, and documents of each length to take once more."""
    source = source.sort_values("size")
    lengths, available = source["size"].to_numpy(), source["n"].to_numpy()
    size, target = int((lengths * available).sum()), round(source["target"].iloc[0])
    epochs = target // size
    return source[["source", "size", "n"]].assign(epochs=epochs, more=subset_counts(lengths, available, target - epochs * size))


def mix_to_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for each row of ``docs (doc_id, text, source)``.

    ``copies`` is how many times the mix takes the document.
    """
    rows = docs.select(F.lit(None).cast("long").alias("row_id"), "doc_id", "text", "source")
    return _copies(rows, weights, budget_share, most_epochs, seed).drop("row_id")


def taken_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, most_epochs: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with all their columns and ``copies``, how many times it takes them.

    A column ``copies`` that ``docs`` has already is replaced.
    """
    work = Workspace(docs.sparkSession, "taken_documents")
    # Written, so that each row keeps its number.
    numbered = work.save(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered")
    copies = _copies(numbered.select("row_id", "row.doc_id", "row.text", "row.source"), weights, budget_share, most_epochs, seed)
    return numbered.join(copies.where("copies > 0").select("row_id", F.col("copies").alias("_taken")), "row_id").select("row.*", "_taken").withColumn("copies", F.col("_taken")).drop("_taken")


def _copies(rows: DataFrame, weights: tuple[int, ...], budget_share: float, most_epochs: int, seed: int) -> DataFrame:
    """The columns of ``mix_to_weights`` and ``row_id`` for each of ``rows (row_id, doc_id, text, source)``."""
    work = Workspace(rows.sparkSession, "mix_to_weights")
    keyed = rows.select("row_id", F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "source", F.col("text").cast("binary"))
    sized = work.save(keyed.mapInArrow(_sizes, "row_id long, doc_id long, text_key long, source string, size long"), "sizes")
    counts = work.save(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "length_counts")
    per_source = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = work.save(source_targets(per_source, weights, budget_share, most_epochs), "targets")

    def of(table: DataFrame, *keys: str) -> DataFrame:
        """Renames the keys, to join where null equals null."""
        return table.withColumnsRenamed({k: f"_{k}" for k in keys})

    t = of(targets, "source")
    aimed = counts.where("size > 0").join(t, F.col("source").eqNullSafe(F.col("_source"))).select("source", "size", "n", "target")
    # One row for each distinct length: a source of w words has fewer than sqrt(2 w) of them.
    plan = work.save(aimed.groupBy("source").applyInPandas(_plan, "source string, size long, n long, epochs long, more long"), "plan")

    p = of(plan, "source", "size")
    planned = sized.join(p, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")), "left")
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 40))
    # A length that many documents share is ranked in groups, each knowing how many come before it.
    group = F.floor(chance / float(1 << 40) * F.ceil(F.col("n") / _GROUP))
    planned = work.save(planned.select("row_id", "doc_id", "source", "size", "epochs", "more", chance.alias("chance"), F.coalesce(group, F.lit(0)).alias("group")), "planned")
    group_sizes = planned.where("more > 0").groupBy("source", "size", "group").agg(F.count("*").alias("in_group"))
    before = F.sum("in_group").over(Window.partitionBy("source", "size").orderBy("group")) - F.col("in_group")
    g = of(group_sizes.withColumn("before", before).drop("in_group"), "source", "size", "group")
    rank = F.row_number().over(Window.partitionBy("source", "size", "group").orderBy("chance", "doc_id"))
    ranked = (planned.where("more > 0").withColumn("rank", rank)
              .join(g, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("group") == F.col("_group"))))
    chosen = ranked.select("row_id", "doc_id", "source", "size", (F.col("epochs") + (F.col("before") + F.col("rank") <= F.col("more")).cast("long")).alias("copies"))
    others = planned.where("more is null or more = 0").select("row_id", "doc_id", "source", "size", F.coalesce("epochs", F.lit(0)).alias("copies"))
    return (chosen.unionAll(others).join(t, F.col("source").eqNullSafe(F.col("_source")))
            .select("row_id", "doc_id", "source", "size", "source_size", "target", "copies"))


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives its sources their target weights."""
    mixed = mix_to_weights(documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
