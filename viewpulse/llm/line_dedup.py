"""Removing repeated lines by overlapping windows of three lines.

A window is three consecutive lines that are not blank, compared without the
white space around them.  Of equal windows anywhere in the corpus the first, by
document id and then position, stays; later ones are removed.  Overlapping
windows merge, so a repeated passage goes as a whole, blank lines within it
included.  Where a later window overlaps the first one of its own document,
only the lines beyond the first are removed.

Documents of fewer than three such lines, and null texts, stay as they are.
Rows that repeat both id and text count as one document.  Windows are compared
by 96 bits of hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace, documents, text_key

WINDOW_LINES = 3


def _windows(text: Column) -> Column:
    """``first`` and ``last`` line number and hashes of each window of a text."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(" \t\u000b\f\r")).alias("line")))

    def cut(lines: Column) -> Column:
        def window(i: Column) -> Column:
            parts = [F.get(lines, i + k) for k in range(WINDOW_LINES)]
            of = [p["line"] for p in parts]
            return F.struct(parts[0]["at"].alias("first"), parts[-1]["at"].alias("last"), F.xxhash64(*of).alias("hash"), F.hash(*of).alias("check"))

        return F.when(F.size(lines) >= WINDOW_LINES, F.transform(F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES), window))

    return F.transform(F.array(F.filter(lines, lambda x: x["line"] != "")), cut)[0]


def _without(lines: Column, cuts: Column) -> Column:
    """The lines between the sorted, disjoint ``cuts``, joined again."""
    def between(i: Column) -> Column:
        start = F.coalesce(F.get(cuts, i - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get(cuts, i)["first"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts)), between)), "\n")


def repeated_line_cuts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, cuts``: the line ranges to remove, for documents that have any."""
    work = Workspace(docs.sparkSession, "repeated_lines")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), F.explode(_windows(F.col("text"))).alias("w"))
    windows = work.save(found.select("doc_id", "text_key", "w.*"), "windows")
    place = F.struct("doc_id", "text_key", "first", "last")
    repeated = windows.groupBy("hash", "check").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = work.save(repeated, "repeated")
    same = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    later = (windows.join(repeated, ["hash", "check"]).where(~(same & (F.col("first") == F.col("kept.first"))))
             .select("doc_id", "text_key", F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"), "last")
             .where("first <= last"))
    in_text = Window.partitionBy("doc_id", "text_key").orderBy("first", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    starts = later.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    merged = starts.withColumn("cut", F.sum("new").over(in_text)).groupBy("doc_id", "text_key", "cut").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("cuts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the columns ``n_lines`` and ``n_removed``."""
    cuts = repeated_line_cuts(docs).withColumnsRenamed({"doc_id": "_cut_id", "text_key": "_cut_key", "cuts": "_cuts"})
    joined = docs.join(cuts, F.col("doc_id").eqNullSafe(F.col("_cut_id")) & (text_key() == F.col("_cut_key")), "left")
    removed = F.aggregate("_cuts", F.lit(0), lambda n, cut: n + cut["last"] - cut["first"] + 1)
    rest = F.transform(F.array(F.split("text", "\n")), lambda lines: _without(lines, F.col("_cuts")))[0]
    kept = {c: F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_removed")}
    return joined.select(
        *(value.alias(c) for c, value in kept.items()),
        F.when(F.col("_cuts").isNotNull(), rest).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"))


def with_unrepeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines and ``n_chars`` counted anew; documents of which nothing is left go."""
    cut = remove_repeated_lines(docs)
    left = cut.where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(" \t\n\u000b\f\r")) != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def corpus_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage, and how many those were."""
    return remove_repeated_lines(documents(spark, tables_dir)).select("doc_id", "n_lines", "n_removed", "text")
