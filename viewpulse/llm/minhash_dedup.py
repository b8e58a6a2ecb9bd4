"""Groups of near-duplicate documents: banded MinHash candidates, odd sketches, exact confirmation.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``; a group is a connected component of the
links.  The steps:

1. Each document gets a hash of its whole shingle set, a MinHash signature cut
   into bands, and an odd sketch: every MinHash sample flips one bit of a small
   bitmap, so the number of bits in which two bitmaps differ tells how many
   samples differ, which is most precise for high similarities.
2. Documents with equal sets are one class and go on as one document.
3. Classes that share a band are candidates.  Each is first compared with the
   smallest of its band (a star, never all pairs).  Bands that then still hold
   several components get the missing comparisons: each class outside the
   band's largest component with each class of another component.
4. Candidates whose odd sketches are far from the required similarity are
   dropped.  A second bitmap holds the parity of the whole shingle set; two of
   them never differ in more bits than the sets in shingles, so it rules out
   pairs without any error, most sharply for short texts.  What is left is
   compared by the full sets.

With 24 bands of 4 samples a pair at a similarity of 0.8 shares no band with a
chance of 3 in a million, and more similar pairs less often still.

Null and empty texts have an empty set and are linked with nothing.  Rows that
repeat an id count as one document if their texts are equal; with different
texts each gets its own row and they share a group.  A null id forms its own
group, named null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import SequenceHash, WordHashes, Workspace, documents, mixed
from viewpulse.llm.components import connected_components

BANDS, ROWS = 24, 4
SKETCH_LONGS, PARITY_LONGS = 8, 16
BAND_PART = 1_000
CORPUS_SHINGLE_WORDS, PIPELINE_SHINGLE_WORDS = 4, 5


class Shingles:
    """The set of hashed word shingles of a text; A-Z count as a-z."""

    def __init__(self, length: int):
        self.words = WordHashes()
        self.length = length
        self.hash = SequenceHash(length)

    def of(self, text: bytes | None) -> np.ndarray:
        words = self.words.of((text or b"").lower().split())
        if 0 < len(words) < self.length:
            return SequenceHash(len(words)).of(words)
        return np.unique(self.hash.of(words))


_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>, parity array<long>"


def _signatures(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = BANDS * ROWS
        factors = (mixed(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1))[:, None]
        band_salt = mixed(np.arange(1000, 1000 + BANDS, dtype=np.uint64))
        sample_salt = mixed(np.arange(2000, 2000 + samples, dtype=np.uint64))
        shingles = Shingles(length)

        def parity(values: np.ndarray, longs: int) -> np.ndarray:
            flips = np.bincount((values % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
            return np.packbits(flips.astype(np.uint8)).view(np.int64)

        for batch in batches:
            n, sets, bands, sketches, parities = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles.of(text)
                n.append(len(found))
                if not len(found):
                    sets.append((0, 0))
                    bands.append(None)
                    sketches.append(None)
                    parities.append(None)
                    continue
                least = np.full(samples, np.iinfo(np.uint64).max, np.uint64)
                for i in range(0, len(found), 512):  # a block fits the processor's cache
                    np.minimum(least, (factors * found[None, i:i + 512]).min(axis=1), out=least)
                digest = xxhash.xxh3_128_intdigest(found.tobytes())
                sets.append(((digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63)))
                keys = band_salt.copy()
                for column in least.reshape(BANDS, ROWS).T:
                    keys = mixed(keys ^ column)
                bands.append(keys.view(np.int64))
                sketches.append(parity(mixed(least ^ sample_salt), SKETCH_LONGS))
                parities.append(parity(found, PARITY_LONGS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), *(pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)), *(pa.array(x, pa.list_(pa.int64())) for x in (bands, sketches, parities))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch", "parity"])

    return run


def furthest_sketch_distance(similarity: float) -> int:
    """Differing bits beyond which a pair is safely less similar: six standard deviations from the mean."""
    samples, bits = BANDS * ROWS, 64 * SKETCH_LONGS
    differing = samples * (1 - similarity) + 6 * math.sqrt(samples * similarity * (1 - similarity))
    flips = 2 * min(differing, samples)
    mean = bits / 2 * (1 - math.exp(-2 * flips / bits))
    return math.ceil(mean + 3 * math.sqrt(mean))


def _may_be_linked(similarity: float) -> Column:
    """Whether the bitmaps in the structs ``a_marks`` and ``b_marks`` allow the similarity."""
    def differing(bitmap: str, longs: int) -> Column:
        return F.expr(" + ".join(f"bit_count(a_marks.{bitmap}[{i}] ^ b_marks.{bitmap}[{i}])" for i in range(longs)))

    hundredths = round(100 * similarity)
    both = F.col("a_marks.n_shingles") + F.col("b_marks.n_shingles")
    return (differing("parity", PARITY_LONGS) * (100 + hundredths) <= both * (100 - hundredths)) & (differing("sketch", SKETCH_LONGS) <= furthest_sketch_distance(similarity))


def _confirm(length: int, similarity: float):
    """Keeps the pairs whose full shingle sets are similar enough."""
    hundredths = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, last, b_set = Shingles(length), None, None
        for batch in batches:
            keep = []
            for a_text, b_id, b_text in zip(*(batch.column(i).to_pylist() for i in (2, 1, 3)), strict=True):
                if b_id != last:
                    last, b_set = b_id, shingles.of(b_text)
                a_set = shingles.of(a_text)
                both = len(np.intersect1d(a_set, b_set, assume_unique=True))
                keep.append(100 * both >= hundredths * (len(a_set) + len(b_set) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = PIPELINE_SHINGLE_WORDS, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the document itself included.
    """
    work = Workspace(docs.sparkSession, "near_duplicate_groups")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = work.save(texts.mapInArrow(_signatures(shingle_words), _SIGNATURE), "signatures")
    full = signed.where("doc_id is not null and n_shingles > 0")
    classes = work.save(full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id")), "classes")
    heads = full.join(classes, (full.doc_id == classes.class_id) & (full.set_a == classes.set_a) & (full.set_b == classes.set_b), "left_semi").dropDuplicates(["doc_id"])

    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("doc_id").alias("pivot")).where("n > 1")
    shared = work.save(banded.join(shared.select("band", "pivot"), "band"), "shared_bands")
    sketches = work.save(heads.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.struct("n_shingles", "sketch", "parity").alias("marks")), "sketches")
    # Texts move once; both rounds of comparisons read this part of them.
    involved = work.save(texts.join(sketches.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    possible = _may_be_linked(similarity)

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        a = involved.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text"))
        b = involved.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text"))
        both = pairs.join(a, "a").join(b, "b").select("a", "b", "a_text", "b_text")
        return work.save(both.mapInArrow(_confirm(shingle_words, similarity), "a long, b long"), name)

    def near(pairs: DataFrame) -> DataFrame:
        a = sketches.select(F.col("doc_id").alias("a"), F.col("marks").alias("a_marks"))
        b = sketches.select(F.col("doc_id").alias("b"), F.col("marks").alias("b_marks"))
        return pairs.join(a, "a").join(b, "b").where(possible).select("a", "b")

    stars = shared.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    stars = linked(near(stars), "star_links")
    joined = work.save(connected_components(stars, work, "stars"), "star_components")
    crossing = work.save(_crossing_pairs(shared, joined, sketches, possible, work), "crossing_pairs")
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(linked(crossing, "crossing_links"))

    same_id = full.join(classes, ["set_a", "set_b"]).where("doc_id <> class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    groups = connected_components(links, work, "groups").withColumnsRenamed({"node": "class_id"})
    members = _members(full, classes, groups, same_id, work)
    return (signed.join(members, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _members(full: DataFrame, classes: DataFrame, groups: DataFrame, same_id: DataFrame, work: Workspace) -> DataFrame:
    """``doc_id, component_id`` of the documents that are in a group with another."""
    of_class = same_id.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id")).join(groups, "class_id", "left")
    copies = of_class.select("doc_id", F.coalesce("component", "class_id").alias("component_id"))
    heads = groups.select(F.col("class_id").alias("doc_id"), F.col("component").alias("component_id"))
    return copies.unionAll(heads).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))


def _crossing_pairs(shared: DataFrame, joined: DataFrame, sketches: DataFrame, possible: Column, work: Workspace) -> DataFrame:
    """The pairs that share a band but no component yet and have near sketches."""
    placed = shared.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("band").agg(F.count("*").alias("components"), F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("in_band")).where("components > 1")
    rest = placed.join(split.select("band", "largest", F.ceil(F.col("in_band") / BAND_PART).alias("parts")), "band").join(sketches, "doc_id")
    rest = work.save(rest.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts"))), "split_bands")
    # A band that many documents share is compared part by part: no task holds all of it.
    a = rest.where("component <> largest").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select("band", "part", F.col("doc_id").alias("a"), F.col("component").alias("a_component"), F.col("marks").alias("a_marks"))
    b = rest.select("band", "part", F.col("doc_id").alias("b"), F.col("component").alias("b_component"), F.col("marks").alias("b_marks"))
    pairs = a.join(b, ["band", "part"]).where(F.col("a_component") != F.col("b_component")).where(possible)
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without all near duplicates but the first row of each group, whatever their ids."""
    work = Workspace(docs.sparkSession, "one_of_each_group")
    # Written, so that each row keeps its number.
    rows = work.save(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(others, "row_id", "left_anti").select("row.*")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id is kept."""
    groups = near_duplicate_groups(documents(spark, tables_dir), CORPUS_SHINGLE_WORDS)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
