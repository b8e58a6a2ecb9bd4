"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Rows are the leaves of a tree for each source, in the order of their ids; the roots
of the sources are the leaves of one more tree.  On every level the first node of
each run of ``FAN`` names the places of its siblings, an equi-join fetches their
digests, and their digest together is the parent.

A node's siblings in its run, then those of its parent and so on up to the root,
prove that its row belongs to the dataset: whoever has the root and these digests
can check the row without the others.

Digests are SHA-256 in lower-case hex; a parent's is that of its children's texts in
a row.  A field counts with its length in bytes, so that fields cannot run into each
other, and null differs from an empty text.  A null source is a source of its own,
the first one.  Rows with equal ids are ordered by their digest.  An empty table
has no rows and no root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """The digest of values, each a number, a text or null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def siblings_digest(path: Column) -> Column:
    """The digest of all digests in a proof, from the leaf's siblings to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives together with its proof."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def _numbered(rows: DataFrame, tree: str, order: list[str], work: Workspace, name: str) -> DataFrame:
    """``rows`` with ``place``, their number in their tree, and ``n``, the number of nodes there.

    Rows are sorted by ranges, so a tree with a third of them is spread over tasks;
    only the rows of each tree in each task are counted to join the parts.
    """
    row = F.monotonically_increasing_id()
    laid = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order).select("*", F.shiftright(row, 33).alias("task"), row.alias("row"))
    laid = work.save(laid, f"{name}-sorted")
    parts = laid.groupBy(tree, "task").agg(F.count("*").alias("in_task"), F.min("row").alias("first"))
    before = Window.partitionBy(tree).orderBy("task")
    parts = parts.select(tree, "task", (F.sum("in_task").over(before) - F.col("in_task") - F.col("first")).alias("shift"), F.sum("in_task").over(Window.partitionBy(tree)).alias("n"))
    return work.save(laid.join(parts, [tree, "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("task", "row", "shift"), f"{name}-numbered")


def _with_paths(leaves: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``tree, place, nodes, alone, root, path`` for each run of ``leaves (tree, place, n, node)``.

    ``nodes`` are the digests of the run, and ``path`` leads from its parent to the
    root of its tree.  ``alone`` marks the only node of a tree, which is its root.
    """
    levels, nodes = [], leaves.select("tree", "place", "n", "node")
    most = leaves.agg(F.max("n")).first()[0] or 0
    while True:
        # The node at slot zero asks for the nodes at the places of its run.
        slots = F.sequence(F.lit(0), F.least(F.lit(FAN), F.col("n") - F.col("place")).cast("int") - 1)
        asked = nodes.where(F.col("place") % FAN == 0).select("tree", "n", F.col("place").alias("first"), F.posexplode(slots).alias("slot", "_"))
        asked = asked.select("tree", "n", "first", "slot", (F.col("first") + F.col("slot")).alias("place"))
        runs = asked.join(nodes.select("tree", "place", "node"), ["tree", "place"]).groupBy("tree", "n", "first").agg(F.array_sort(F.collect_list(F.struct("slot", "node"))).alias("run"))
        runs = runs.select("tree", (F.col("first") / FAN).cast("long").alias("place"), F.ceil(F.col("n") / FAN).alias("n"), F.col("run.node").alias("nodes"))
        # A tree with a single node is complete: that node is its root, not a run of its own.
        runs = runs.withColumn("alone", (F.size("nodes") == 1) & (F.col("n") == 1))
        parent = F.when(F.col("alone"), F.col("nodes")[0]).otherwise(F.sha2(F.array_join("nodes", ""), 256))
        levels.append(work.save(runs.withColumn("node", parent), f"{name}-level-{len(levels)}"))
        nodes, most = levels[-1], math.ceil(most / FAN)
        if most <= 1:
            break
    above = levels[-1].select("tree", "place", "nodes", "alone", F.col("node").alias("root"), F.array().cast(_PATH).alias("path"))
    for level, runs in reversed(list(enumerate(levels[:-1]))):
        above = work.save(_below(runs.select("tree", "place", "nodes", "alone"), above, "nodes", "alone"), f"{name}-paths-{level}")
    return above


def _below(rows: DataFrame, runs: DataFrame, *keep: str) -> DataFrame:
    """``tree, place, root, path`` and the columns ``keep`` of ``rows (tree, place)``, from the runs that they are in."""
    up = runs.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("nodes").alias("_nodes"), F.col("alone").alias("_alone"), "root", F.col("path").alias("_path"))
    slot = (F.col("place") % FAN).cast("int")
    beside = F.struct(F.array_join(F.slice("_nodes", F.lit(1), slot), "").alias("left"), F.array_join(F.slice("_nodes", slot + 2, F.lit(FAN)), "").alias("right"))
    path = F.when(F.col("_alone"), F.col("_path")).otherwise(F.concat(F.array(beside), "_path"))
    both = rows.join(up, (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / FAN) == F.col("_place")))
    return both.select("tree", "place", *keep, "root", path.alias("path"))


def merkle_manifest(docs: DataFrame, found: str = "text") -> DataFrame:
    """``doc_id, source, leaf, found_leaf, subroot, root, path`` for each row of ``docs``.

    ``docs`` has the columns in ``FIELDS``.  The column ``found`` holds the texts as
    they were read back later; ``found_leaf`` is the leaf that they give, and
    ``folded(found_leaf, path)`` equals the root if nothing has changed.
    """
    work = Workspace(docs.sparkSession, "merkle_manifest")
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0")).alias("tree")  # in the order of sources, null first
    leaves = docs.select("doc_id", "source", tree, digest(*map(F.col, FIELDS)).alias("node"), digest(*map(F.col, FIELDS[:-1]), F.col(found)).alias("found_leaf"))
    leaves = _numbered(leaves, "tree", ["doc_id", "node"], work, "leaves")
    runs = _with_paths(leaves, work, "documents")
    sources = runs.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), F.col("root").alias("node")).distinct()
    sources = _numbered(sources, "tree", ["source_tree"], work, "sources")
    top = _below(sources, _with_paths(sources, work, "sources"), "source_tree")
    top = work.save(top.select("source_tree", F.col("root").alias("whole_root"), F.col("path").alias("top_path")), "source_paths")
    # Joined to the runs, which are a sixteenth of the rows.
    runs = work.save(runs.join(top, F.col("tree") == F.col("source_tree")).select(
        "tree", "place", "nodes", "alone", F.struct(F.col("root").alias("subroot"), F.col("whole_root").alias("root")).alias("root"), F.concat("path", "top_path").alias("path")), "proofs")
    return _below(leaves, runs, "doc_id", "source", "node", "found_leaf").select("doc_id", "source", F.col("node").alias("leaf"), "found_leaf", "root.subroot", "root.root", "path")
