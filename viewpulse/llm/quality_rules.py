"""Quality rules whose cutoffs provably reject few good documents.

Base rules reject very short texts and texts that mostly repeat themselves.
Beyond them, each signal (symbols, capitals, repeated words, repeated lines)
rejects documents from a cutoff on.  Cutoffs are chosen for each stratum (the
document's language) from labelled documents:

* A rule has a cutoff for each signal, or none.  It is safe when the exact
  binomial test shows that all its cutoffs together reject less than
  ``most_lost`` of the good documents.  Whatever is more lenient than a safe
  rule is safe too.
* Most of the error chance goes to rules in one fixed order, from the most
  lenient on, each with one cutoff tightened by a step; the first that fails
  ends them, so they need no correction.  The rest is divided evenly among all
  rules there are, so that with more labels each signal finds its own cutoff,
  whatever the others do.  Strata share the error chance evenly.
* Of the safe rules the one that rejects most low-quality documents is used,
  each good one it loses counting against ``LOSS_WEIGHT`` of them; of equals,
  the most lenient.

With four strata, 223 good labelled documents prove a rule of the fixed order
that loses none of them, and 854 any rule that loses none.  A stratum with too
few to prove anything has no cutoffs, and only the base rules apply.  A null
text has no words and fails the base rules; documents without a language are a
stratum of their own.  Labels of unknown documents, and null labels, are ignored.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace, documents
from viewpulse.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: At most this share of a stratum's good documents is lost to the cutoffs, but for this chance of error.
MOST_LOST, ERROR_CHANCE = 0.02, 0.05
#: The part of the error chance for the rules in fixed order.
ORDER_SHARE = 0.9
LOSS_WEIGHT = 10
CUTOFFS = (2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)
_SPACE = " \t\n\u000b\f\r"


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds at least twice."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i + 1)["hash"]) | (w["hash"] == F.get(windows, i - 1)["hash"]))
        return _with(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    at = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(at, lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(_with(F.sort_array(windows), repeated))


def text_measures(text: Column) -> Column:
    """One struct of counts over a whole text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE))
    words = F.when(trimmed == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    long = lambda c: c.cast("long")
    word_counts = _with(words, lambda w: F.struct(long(F.size(w)).alias("n_words"), long(F.char_length(F.array_join(w, ""))).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    line_counts = _with(lines, lambda x: F.struct(long(F.size(x)).alias("n_lines"), long(F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return F.struct(
        word_counts.alias("words"), line_counts.alias("lines"),
        long(F.regexp_count(trimmed, F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        long(F.regexp_count(trimmed, F.lit(r"\p{Lu}"))).alias("n_capitals"))


_MEASURES = ("words.n_words", "words.word_chars", "n_symbols", "lines.n_dup_lines", "words.n_repeat_words", "lines.n_lines", "n_capitals")


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the measures of each text."""
    return docs.select(*keep, text_measures(F.col("text")).alias("_m")).select(*keep, *(f"_m.{m}" for m in _MEASURES))


def signals() -> dict[str, Column]:
    """Each in parts of a text, so that cutoffs mean the same for short and long ones."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def log_tails(n: int, most: int, rate: float) -> np.ndarray:
    """For each k up to ``most``, the logarithm of the chance of at most k hits in ``n`` draws at ``rate``."""
    k = np.arange(1, most + 1)
    steps = np.log((n - k + 1) / k) + math.log(rate / (1 - rate))
    return np.logaddexp.accumulate(n * math.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)]))


def best_rule(good: np.ndarray, bad: np.ndarray, most_lost: float, error_chance: float) -> tuple[int, ...] | None:
    """How many of ``CUTOFFS`` each signal uses, the last of them being its cutoff, or None if no safe rule gains anything.

    ``good`` and ``bad`` count documents, with an axis for each signal: the
    number of cutoffs that its value stays below.
    """
    def rejected(counts: np.ndarray) -> np.ndarray:
        kept = counts
        for axis in range(counts.ndim):
            kept = np.flip(np.flip(kept, axis).cumsum(axis), axis)
        return counts.sum() - kept

    lost, n, signals = rejected(good), int(good.sum()), good.ndim
    tails = log_tails(n, math.ceil(n * most_lost), most_lost)

    def most(chance: float) -> int:
        """The most losses that still prove a rule safe; -1 if none do."""
        return int(np.searchsorted(tails, math.log(chance), side="right")) - 1

    safe = lost <= most(error_chance * (1 - ORDER_SHARE) / lost.size)
    in_order = most(error_chance * ORDER_SHARE)
    for step in range(signals * len(CUTOFFS) + 1):
        rule = tuple((step + signals - 1 - i) // signals for i in range(signals))
        if lost[rule] > in_order:
            break
        safe[tuple(slice(used + 1) for used in rule)] = True
    gain = np.where(safe, rejected(bad) - LOSS_WEIGHT * lost, 0)
    if gain.max() <= 0:
        return None
    return min((tuple(map(int, rule)) for rule in np.argwhere(gain == gain.max())), key=lambda rule: (sum(rule), rule))


def safe_cutoffs(labelled: DataFrame, most_lost: float = MOST_LOST, error_chance: float = ERROR_CHANCE) -> DataFrame:
    """``stratum`` and a map ``cutoffs`` from signal to cutoff, for strata that have any.

    ``labelled`` has the measures, ``stratum`` and ``good``.
    """
    names, levels = list(signals()), F.array(*map(F.lit, CUTOFFS))

    def level(value: Column) -> Column:
        """How many cutoffs the value stays below: it is rejected by those from there on."""
        return F.size(F.filter(levels, lambda cutoff: value < cutoff))

    counted = (labelled.select("stratum", "good", *(level(value).alias(name) for name, value in signals().items()))
               .groupBy("stratum", *names).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    # Strata that could prove nothing even alone take no part of the error chance.
    fewest = math.log(error_chance * ORDER_SHARE) / math.log1p(-most_lost)
    provable = counted.withColumn("n", F.sum("good").over(Window.partitionBy("stratum"))).where(F.col("n") >= fewest)
    shape = (len(CUTOFFS) + 1,) * len(names)
    tables = defaultdict(lambda: (np.zeros(shape, np.int64), np.zeros(shape, np.int64)))
    # One row for each combination of levels that occurs in a language, however many documents have it.
    for r in provable.collect():
        at = tuple(r[name] for name in names)
        for table, n in zip(tables[r["stratum"]], (r["good"], r["bad"]), strict=True):
            table[at] = n
    rules = {stratum: best_rule(good, bad, most_lost, error_chance / len(tables)) for stratum, (good, bad) in tables.items()}
    rows = [(stratum, {name: CUTOFFS[used - 1] for name, used in zip(names, rule, strict=True) if used}) for stratum, rule in rules.items() if rule]
    return labelled.sparkSession.createDataFrame(rows, "stratum string, cutoffs map<string, double>")


def _stratum() -> Column:
    return F.coalesce("lang", F.lit(""))


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measures with a ``lang`` column.

    Only strata with hundreds of labelled documents each have cutoffs, so the
    table of cutoffs is a small part of the labels and is broadcast.
    """
    small = F.broadcast(cutoffs.withColumnRenamed("stratum", "_stratum"))
    within = F.lit(True)
    for name, value in signals().items():
        within = within & F.coalesce(value < F.col("cutoffs")[name], F.lit(True))
    return (measures.join(small, _stratum() == F.col("_stratum"), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & within).drop("_stratum", "cutoffs"))


def learned_cutoffs(measures: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """Safe cutoffs from ``labels (doc_id, quality)`` for ``measures`` with ``doc_id`` and ``lang``."""
    labels = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    labelled = measures.where(~base_failed()).join(labels, "doc_id").withColumn("stratum", _stratum())
    return work.save(safe_cutoffs(labelled), "cutoffs")


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules learned from ``labels``, with their own columns only."""
    work = Workspace(docs.sparkSession, "quality_rules")
    # Written with the rows, so that no text is measured twice.
    measures = work.save(measured(docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang"), "row", "doc_id", "lang"), "measures")
    return judged(measures, learned_cutoffs(measures, labels, work)).where("kept").select("row.*")


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it passes the quality rules."""
    work = Workspace(spark, "corpus_quality")
    measures = work.save(measured(documents(spark, tables_dir), "doc_id", "lang"), "measures")
    cutoffs = learned_cutoffs(measures, read_table(spark, tables_dir, "labels"), work)
    return judged(measures, cutoffs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
