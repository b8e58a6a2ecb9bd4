"""Groups of near-duplicate embeddings, found by NN-descent over a neighbour graph.

Two vectors are linked when their cosine is at least ``similarity``; a group is a
connected component of the links.  The steps:

1. Vectors within half the angle of a link around one of them are a class: any two
   of them are linked, whatever their number.  Only the centres of classes go on,
   each with the angle to its furthest member.
2. A first graph joins centres that fall on the same side of random planes.  Then
   the neighbours of every centre are compared with each other, and each keeps the
   nearest it has met.  This repeats as long as it finds links.
3. A list that is full of near centres may have missed some: it gets twice the room.
4. An audit compares a sample of centres with all others.  If the graph lacks too
   many of their links, more planes and another descent follow.
5. Near centres link their classes as a whole where the angles leave no doubt.
   Otherwise the members are compared, in blocks.

So large groups cost little more than small ones, and no list of all their links is
ever made.

Vectors that are null, zero or hold null or non-finite numbers are linked with
nothing.  A vector shorter than another counts as if it ended in zeros.  Rows with
equal ids are vectors of their own; a null id names no group that has another one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import Workspace
from viewpulse.llm.components import connected_components
from viewpulse.sources.tables import read_table

SIMILARITY = 0.9
#: Vectors compared at once, and the usual number on one side of all planes.
BLOCK, CELL = 512, 128
ROUNDS, TABLES, NEIGHBOURS = 3, 4, 8
#: The audit compares this many centres with all others and asks for this share of their links.
AUDIT_SAMPLE, LEAST_RECALL = 1_000, 0.99
_SLACK = 1e-9


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of unit length, one a row; shorter ones end in zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    out /= np.maximum(np.abs(out).max(axis=1, keepdims=True, initial=0), np.finfo(float).tiny)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return np.clip(a[:, :width] @ b[:, :width].T, -1, 1)


def _codes(unit: np.ndarray) -> list[bytes]:
    """Vectors with a byte a number, to search with; links are decided by the vectors themselves."""
    return [row.tobytes() for row in np.rint(unit * (127 / np.abs(unit).max(axis=1, keepdims=True))).astype(np.int8)]


def _decoded(column: pa.Array) -> np.ndarray:
    codes = column.to_pylist()
    width = max(map(len, codes), default=0)
    out = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in codes), np.int8).reshape(len(codes), width).astype(np.float32)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _with_cells(bits: int, tables: range):
    """Adds the side of random planes on which a vector lies, once for each table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = matrix(batch.column("v"))
            for table in tables:
                planes = np.random.default_rng([table, unit.shape[1]]).standard_normal((unit.shape[1], bits))
                sides = (unit @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(len(unit), np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.int64()), pa.array([table] * len(unit), pa.int32())], names=[*batch.schema.names, "cell", "t"])

    return run


def _in_blocks(rows: DataFrame, count: int, tables: range) -> DataFrame:
    """``rows`` with ``t, cell, part``, which at most about ``BLOCK`` of them share."""
    bits = min(60, max(0, round(math.log2(max(count, 1) / CELL))))
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    placed = rows.mapInArrow(_with_cells(bits, tables), f"{schema}, cell long, t int")
    full = placed.groupBy("t", "cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    part = F.pmod(F.xxhash64("node", "t"), F.ceil(F.coalesce("n", F.lit(1)) / BLOCK))
    return placed.join(full, ["t", "cell"], "left").withColumn("part", part).drop("n")


def _lead(half: float):
    """Within a block, centres take others whose members all stay within ``half`` an angle of a link."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("radius", "descending"), ("node", "ascending")])
        nodes, radius = block["node"].to_numpy(), block["radius"].to_numpy().copy()
        angles = np.arccos(_dots(unit := matrix(block["v"]), unit))
        leader = np.full(len(nodes), -1)
        for i in range(len(nodes)):
            if leader[i] < 0:
                taken = (leader < 0) & (angles[i] + radius <= half)
                taken[:i + 1] = False
                leader[taken], leader[i] = i, i
                radius[i] = max(radius[i], (angles[i] + radius)[taken].max(initial=0))
        return pa.table({"node": nodes, "leader": nodes[leader], "reach": radius[leader]})

    return run


def _classes(vectors: DataFrame, similarity: float, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``centres (node, v, radius)`` and ``members (node, centre)`` of all ``vectors (node, v)``."""
    half = math.acos(similarity) / 2 - _SLACK
    centres, members = vectors.withColumn("radius", F.lit(0.0)), vectors.select("node", F.col("node").alias("centre"))
    for number in range(ROUNDS):
        # Planes of their own in each round; those from TABLES on are for the graph.
        blocks = _in_blocks(centres, centres.count(), range(-number - 1 + 1_000_000, -number + 1_000_000))
        led = work.save(blocks.groupBy("t", "cell", "part").applyInArrow(_lead(half), "node long, leader long, reach double"), f"leaders-{number}")
        moved = led.where("node <> leader").select(F.col("node").alias("centre"), "leader")
        members = work.save(members.join(moved, "centre", "left").select("node", F.coalesce("leader", "centre").alias("centre")), f"members-{number}")
        kept = led.where("node = leader").select("node", "reach")
        centres = work.save(centres.drop("radius").join(kept, "node").withColumnRenamed("reach", "radius"), f"centres-{number}")
    return centres, members


def _first_neighbours(most: int):
    """The nearest ``most`` of its block for each vector."""
    def run(block: pa.Table) -> pa.Table:
        near = _dots(unit := matrix(block["v"]), unit)
        np.fill_diagonal(near, -2)
        k = min(most, len(near) - 1)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((len(near), 0), int)
        nodes = block["node"].to_numpy()
        return pa.table({"a": np.repeat(nodes, k), "b": nodes[best].ravel(), "near": np.take_along_axis(near, best, 1).ravel()})

    return run


def _neighbours_meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares neighbours of a common centre that are close in the order of rows; keeps what improves a list."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        hub, node, least = (table[c].to_numpy() for c in ("hub", "node", "least"))
        unit = _decoded(table["code"].combine_chunks())
        a, b, near = [], [], []
        for step in range(1, min(2 * NEIGHBOURS, len(hub))):
            same = np.flatnonzero(hub[step:] == hub[:-step])
            dots = np.einsum("ij,ij->i", unit[same], unit[same + step])
            for x, y in ((same, same + step), (same + step, same)):
                better = dots > least[x]
                a.append(node[x[better]])
                b.append(node[y[better]])
                near.append(dots[better])
        last = table.slice(max(0, len(hub) - 2 * NEIGHBOURS)).to_batches()[0]
        if a:
            yield pa.RecordBatch.from_arrays([np.concatenate(a), np.concatenate(b), np.concatenate(near).astype(float)], names=["a", "b", "near"])


class NeighbourGraph:
    """The nearest centres that each centre has met so far."""

    def __init__(self, centres: DataFrame, similarity: float, work: Workspace):
        self.work, self.count, self.step = work, centres.count(), 0
        self.centres, self.similarity = centres, similarity
        coded = centres.mapInArrow(self._code, "node long, radius double, code binary")
        self.codes = work.save(coded.withColumn("room", F.lit(NEIGHBOURS)), "codes")
        self.lists = work.save(self.codes.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0.0).alias("near")).limit(0), "no_lists")
        self.tables = 0

    @staticmethod
    def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("radius"), pa.array(_codes(matrix(batch.column("v"))), pa.binary())], names=["node", "radius", "code"])

    def _keep_nearest(self, found: DataFrame) -> None:
        """Each centre keeps as many of the lists' and the found neighbours as it has room for."""
        self.step += 1
        met = self.lists.unionAll(found).groupBy("a", "b").agg(F.max("near").alias("near"))
        rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
        room = self.codes.select(F.col("node").alias("a"), "room")
        self.lists = self.work.save(met.withColumn("rank", rank).where(F.col("rank") <= self.most_room()).join(room, "a").where("rank <= room").select("a", "b", "near"), f"lists-{self.step}")

    def most_room(self) -> int:
        return self.codes.agg(F.max("room")).first()[0] or NEIGHBOURS

    def near_pairs(self) -> DataFrame:
        """Pairs of centres near enough for members of theirs to be linked, as far as bytes can tell."""
        a, b = (self.codes.select(F.col("node").alias(c), F.col("radius").alias(f"{c}_radius")) for c in "ab")
        return self.lists.where(F.col("near") >= math.cos(2 * math.acos(self.similarity)) - 0.02).join(a, "a").join(b, "b").where(self._may_link("near"))

    def _may_link(self, near: str) -> Column:
        reach = F.least(F.lit(math.acos(self.similarity)) + F.col("a_radius") + F.col("b_radius"), F.lit(math.pi))
        return F.col(near) >= F.cos(reach) - 0.02

    def add_planes(self) -> None:
        tables = range(self.tables, self.tables + TABLES)
        self.tables += TABLES
        blocks = _in_blocks(self.centres.select("node", "v"), self.count, tables)
        self._keep_nearest(blocks.groupBy("t", "cell", "part").applyInArrow(_first_neighbours(NEIGHBOURS), "a long, b long, near double"))

    def descend(self) -> None:
        """Let the neighbours of every centre meet until no more near pairs come up."""
        pairs = self.near_pairs().count()
        while True:
            least = self.lists.groupBy("a").agg(F.count("*").alias("n"), F.min("near").alias("least"))
            known = self.codes.join(least, F.col("node") == F.col("a"), "left")
            known = known.select("node", "code", F.when(F.col("n") >= F.col("room"), F.col("least")).otherwise(-2.0).cast("float").alias("least"))
            both = self.lists.select(F.col("a").alias("hub"), F.col("b").alias("node")).unionAll(self.lists.select("b", "a")).distinct()
            # By ranges, so that a centre with very many neighbours is spread over tasks.
            met = both.join(known, "node").withColumn("order", F.xxhash64("node", F.lit(self.step))).repartitionByRange("hub", "order").sortWithinPartitions("hub", "order")
            self._keep_nearest(met.select("hub", "node", "least", "code").mapInArrow(_neighbours_meet, "a long, b long, near double"))
            before, pairs = pairs, self.near_pairs().count()
            if not self._make_room() and pairs <= before:
                return

    def _make_room(self) -> bool:
        """Twice the room for centres whose whole list is near; false if there are none."""
        full = self.near_pairs().groupBy("a").agg(F.count("*").alias("n"))
        codes = self.codes.join(full, F.col("node") == F.col("a"), "left").withColumn("full", F.coalesce(F.col("n") >= F.col("room"), F.lit(False)))
        if codes.where("full").isEmpty():
            return False
        self.codes = self.work.save(codes.select("node", "radius", "code", F.when(F.col("full"), F.col("room") * 2).otherwise(F.col("room")).alias("room")), f"codes-{self.step}")
        return True

    def recall(self) -> float:
        """The share of near pairs of a sample of centres that the graph has."""
        share = AUDIT_SAMPLE / max(self.count, 1)
        chance = F.pmod(F.xxhash64("node", F.lit(self.step)), F.lit(1 << 30)) / float(1 << 30)
        sample = self.codes.where(chance < share).select("node", "radius", "code").limit(2 * AUDIT_SAMPLE).toArrow()
        if not sample.num_rows:
            return 1.0
        shared = self.codes.sparkSession.sparkContext.broadcast((sample["node"].to_numpy(), _decoded(sample["code"].combine_chunks()), sample["radius"].to_numpy()))
        angle = math.acos(self.similarity)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nodes, units, radii = shared.value
            for batch in batches:
                dots = _dots(_decoded(batch.column("code")), units)
                reach = np.minimum(angle + batch.column("radius").to_numpy()[:, None] + radii, math.pi)
                i, j = np.nonzero(dots >= np.cos(reach))
                yield pa.RecordBatch.from_arrays([nodes[j], batch.column("node").to_numpy()[i]], names=["a", "b"])

        true = self.work.save(self.codes.select("node", "radius", "code").mapInArrow(compare, "a long, b long").where("a <> b"), f"audit-{self.step}")
        missed = true.join(self.lists, ["a", "b"], "left_anti").join(self.lists.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
        total = true.count()
        return 1 - missed.count() / total if total else 1.0


def _compared(similarity: float):
    """How many vectors of the other side each vector of a block is linked with."""
    def run(block: pa.Table) -> pa.Table:
        first = block["side"].to_numpy(zero_copy_only=False) == 0
        nodes, unit = block["node"].to_numpy(), matrix(block["v"])
        linked = unit[first] @ unit[~first].T >= similarity
        n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        return pa.table({"a": block["a"].take(np.zeros(len(n), int)), "b": block["b"].take(np.zeros(len(n), int)), "node": np.concatenate([nodes[first], nodes[~first]]), "n": n.astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id`` for each row of ``vectors (vec_id, embedding)``.

    ``component_id`` is the smallest ``vec_id`` that can be reached over links, the
    vector itself included.
    """
    work = Workspace(vectors.sparkSession, "near_duplicate_vectors")
    rows = work.save(vectors.select(F.monotonically_increasing_id().alias("node"), "vec_id", F.col("embedding").alias("v")), "rows")
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    centres, members = _classes(rows.where(sound).select("node", "v"), similarity, work)
    graph = NeighbourGraph(centres, similarity, work)
    graph.add_planes()
    graph.descend()
    while graph.recall() < LEAST_RECALL and graph.tables < 16 * TABLES:
        graph.add_planes()
        graph.descend()

    sizes = work.save(members.groupBy("centre").agg(F.count("*").alias("size")), "sizes")
    pairs = _decided(graph.near_pairs(), centres, sizes, similarity, work)
    whole = pairs.where("linked")
    partial = work.save(_member_links(pairs.where("not linked"), members, rows, similarity), "partial_links")
    links = whole.select("a", "b").unionAll(partial.where("n > 0").select("a", "b"))
    groups = connected_components(links, work, "vector_groups")

    both = whole.select(F.col("a").alias("centre"), F.col("b_size").alias("n")).unionAll(whole.select("b", "a_size"))
    whole = both.groupBy("centre").agg(F.sum("n").alias("others"))
    classes = sizes.join(whole, "centre", "left").join(groups.withColumnRenamed("node", "centre"), "centre", "left")
    classes = classes.select("centre", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "centre").alias("component"))
    single = partial.groupBy("node").agg(F.sum("n").alias("some"))
    placed = rows.select("node", "vec_id").join(members, "node", "left").join(classes, "centre", "left").join(single, "node", "left")
    placed = work.save(placed.select("node", "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("some", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")), "placed")
    names = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(names, "component").select("vec_id", "n_links", "component_id")


def _decided(pairs: DataFrame, centres: DataFrame, sizes: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """Pairs of classes with ``linked``: true if all their members are, false if some may be."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for c in "ab":
        pairs = pairs.join(centres.select(F.col("node").alias(c), F.col("v").alias(f"{c}_v"), F.col("radius").alias(f"{c}_radius")), c)

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = matrix(batch.column("a_v")), matrix(batch.column("b_v"))
            width = min(a.shape[1], b.shape[1])
            near = np.einsum("ij,ij->i", a[:, :width], b[:, :width])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "a_radius", "b_radius")), near], names=["a", "b", "a_radius", "b_radius", "near"])

    exact = pairs.mapInArrow(angles, "a long, b long, a_radius double, b_radius double, near double")
    link, radii = math.acos(similarity), F.col("a_radius") + F.col("b_radius")
    angle = F.acos(F.least(F.greatest("near", F.lit(-1.0)), F.lit(1.0)))
    linked = F.when(radii == 0, F.col("near") >= similarity).otherwise(angle + radii <= link - _SLACK)
    possible = exact.where((radii > 0) & (angle - radii <= link + _SLACK) | (F.col("near") >= similarity)).withColumn("linked", linked)
    for c in "ab":
        possible = possible.join(sizes.select(F.col("centre").alias(c), F.col("size").alias(f"{c}_size")), c)
    return work.save(possible.select("a", "b", "a_size", "b_size", "linked"), "class_pairs")


def _member_links(pairs: DataFrame, members: DataFrame, rows: DataFrame, similarity: float) -> DataFrame:
    """``a, b, node, n``: with how many members of the other class each member is linked."""
    def parts(size: str) -> Column:
        return F.sequence(F.lit(0), F.ceil(F.col(size) / BLOCK).cast("int") - 1)

    blocks = pairs.withColumn("a_part", F.explode(parts("a_size"))).withColumn("b_part", F.explode(parts("b_size")))
    classes = pairs.select(F.col("a").alias("centre"), F.col("a_size").alias("size")).union(pairs.select("b", "b_size")).distinct()
    involved = members.join(classes, "centre")
    involved = involved.withColumn("part", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)).cast("int")).join(rows.select("node", "v"), "node").drop("size")
    key = "a", "b", "a_part", "b_part"
    sides = blocks.select(*key, F.lit(0).alias("side"), F.col("a").alias("centre"), F.col("a_part").alias("part")).union(blocks.select(*key, F.lit(1), "b", "b_part"))
    return (sides.join(involved, ["centre", "part"]).select(*key, "side", "node", "v")
            .groupBy(*key).applyInArrow(_compared(similarity), "a long, b long, node long, n long"))


def corpus_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every embedding; the one with the smallest id is kept."""
    groups = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
