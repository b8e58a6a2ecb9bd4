"""Removing passages that occur more than once in a corpus, with a count-min sketch as prefilter.

A window is a run of ``window`` consecutive words of one document.  Every word
covered by a window whose word sequence also starts anywhere else, in the same
document or another, is removed; windows are judged on the input texts.

Three passes over the documents:

1. Each window is represented by its anchor, the shorter word run within it
   that hashes lowest; equal windows have equal anchors, and neighbouring
   windows mostly share one, so about a tenth of the positions are anchors.
   Each partition counts its anchors in a count-min sketch.  The partition
   sketches are merged in two steps, so that no task reads those of all
   partitions.  The sketch never counts too low, so a window whose anchor it
   has seen once is certainly unique.
2. Windows under anchors estimated as repeated are grouped exactly by their
   hashes.  Copies within one batch of rows are settled on the spot, so a
   passage shared by a third of all documents sends one row a batch.
3. The covered words are cut from the texts.

The sketch has a fixed size (``width`` counters in each of two rows, a bit each
when broadcast).  With more anchors than counters more windows reach the exact
grouping; the result stays the same.  Windows are compared by 96 bits of hash.

Null and empty texts have no words; a text shorter than a window keeps all of
its words.  Repeated rows are occurrences of their own, so each loses the text
that they share.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import SequenceHash, WordHashes, documents, mixed, text_key

WINDOW_WORDS = 35
#: Counters in each row of the sketch: 16 MB when broadcast.
SKETCH_WIDTH = 1 << 26
_SEGMENT = 1 << 20
_SALT = np.uint64(0xD6E8FEB86659FD93)


class Windows:
    """Hashes of the windows of a text, and the position of each window's anchor."""

    def __init__(self, window: int):
        self.window = window
        self.span = window - window // 2
        self.words = WordHashes()
        self.anchor_hash = SequenceHash(window // 2 + 1)
        self.window_hash = SequenceHash(window)

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the position of its anchor; the hash of the anchor at each position."""
        runs = self.anchor_hash.of(hashes)
        if len(hashes) < self.window:
            return np.empty(0, np.int64), runs
        views = np.lib.stride_tricks.sliding_window_view(runs, self.span)
        return views.argmin(axis=1) + np.arange(len(views)), runs

    def hashes(self, text: bytes | None) -> np.ndarray:
        return self.words.of((text or b"").split())


def _slots(anchors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each anchor in the two rows of the sketch."""
    mask = np.uint64(width - 1)
    return (anchors & mask).astype(np.int64), (mixed(anchors ^ _SALT) & mask).astype(np.int64)


def _count_anchors(window: int, width: int):
    """Sketches one partition: for each row and segment two bitmaps, of counters above 0 and above 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(window)
        once, twice = np.zeros((2, width), bool), np.zeros((2, width), bool)

        def add(anchors: np.ndarray) -> None:
            for row, slots in enumerate(_slots(anchors, width)):
                slots = np.sort(slots)
                again = slots[1:][slots[1:] == slots[:-1]]
                twice[row, slots[once[row, slots]]] = True
                twice[row, again] = True
                once[row, slots] = True

        for batch in batches:
            found: list[np.ndarray] = []
            for text in batch.column(0).to_pylist():
                at, runs = windows.anchors(windows.hashes(text))
                if len(at):
                    found.append(runs[at[np.flatnonzero(np.diff(at, prepend=-1))]])
            if found:
                add(np.concatenate(found))
        for row in range(2):
            for start in range(0, width, _SEGMENT):
                part = once[row, start:start + _SEGMENT]
                if part.any():
                    bits = np.packbits(part).tobytes() + np.packbits(twice[row, start:start + _SEGMENT]).tobytes()
                    yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "start": pa.array([start], pa.int64()), "bits": [zlib.compress(bits, 1)]})

    return run


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up sketches segment by segment; the result has their form, so it can be merged again."""
    merged: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for r in batch.to_pylist():
            once, twice = np.frombuffer(zlib.decompress(r["bits"]), np.uint8).reshape(2, -1)
            have = merged.get(key := (r["row"], r["start"]))
            merged[key] = (once, twice) if have is None else (have[0] | once, have[1] | twice | (have[0] & once))
    for (row, start), (once, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"row": pa.array([row], pa.int32()), "start": pa.array([start], pa.int64()), "bits": [zlib.compress(once.tobytes() + twice.tobytes(), 1)]})


def repeated_anchor_sketch(docs: DataFrame, window: int, width: int) -> np.ndarray:
    """The merged sketch: for both rows, a bit for each counter that reached two."""
    schema = "row int, start long, bits binary"
    parts = docs.select(F.col("text").cast("binary")).mapInArrow(_count_anchors(window, width), schema)
    # Of n partitions, about the square root of n groups with at most twice as many members each.
    group = F.floor(F.sqrt(F.spark_partition_id()))
    grouped = parts.withColumn("group", group).repartition("row", "start", "group").mapInArrow(_merge_sketches, schema)
    merged = grouped.repartition("row", "start").mapInArrow(_merge_sketches, schema)
    bits = np.zeros((2, width // 8), np.uint8)
    for r in merged.collect():  # at most width / 2 bytes, whatever the input
        part = np.frombuffer(zlib.decompress(r["bits"]), np.uint8).reshape(2, -1)[1]
        bits[r["row"], r["start"] // 8:r["start"] // 8 + len(part)] = part
    return bits


def _runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers in sorted ``positions``."""
    cut = np.flatnonzero(np.diff(positions) != 1)
    return positions[np.r_[0, cut + 1]], positions[np.r_[cut, len(positions) - 1]]


_CANDIDATES = "doc_id long, text_key long, first int, last int, hash long, check int, n int"


def _candidate_windows(window: int, width: int, sketch):
    """Windows that may be repeated: one row for each sequence and batch, and runs of those settled here."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, bits = Windows(window), sketch.value
        schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("hash", pa.int64()), ("check", pa.int32()), ("n", pa.int32())])

        def seen(anchors: np.ndarray) -> np.ndarray:
            out = np.ones(len(anchors), bool)
            for row, slots in enumerate(_slots(anchors, width)):
                out &= (bits[row, slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
            return out

        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            docs: list[np.ndarray] = []
            starts: list[np.ndarray] = []
            hashes: list[np.ndarray] = []
            checks: list[np.ndarray] = []
            for i, text in enumerate(batch.column(2).to_pylist()):
                words = windows.hashes(text)
                at, runs = windows.anchors(words)
                if len(at) and len(start := np.flatnonzero(seen(runs[at]))):
                    docs.append(np.full(len(start), i))
                    starts.append(start)
                    hashes.append(windows.window_hash.of(words)[start])
                    checks.append((runs[start] ^ runs[start + window - windows.anchor_hash.length]).astype(np.uint32))
            if not docs:
                continue
            doc, start, hashed, check = map(np.concatenate, (docs, starts, hashes, checks))
            order = np.argsort(hashed, kind="stable")
            same = (hashed[order[1:]] == hashed[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
            first = np.r_[True, ~same]
            several = np.r_[same, False]
            ask = order[first]
            settled = np.sort(order[~first | several])
            n = np.where(several[first], 2, 1)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc[ask])), keys.take(pa.array(doc[ask])), *(pa.array(x) for x in (start[ask].astype(np.int32), start[ask].astype(np.int32), hashed[ask].view(np.int64), check[ask].view(np.int32), n.astype(np.int32)))], schema=schema)
            if len(settled):
                lines = doc[settled] * (1 << 40) + start[settled]
                a, b = _runs(lines)
                owner = pa.array(a >> 40)
                a, b = a & ((1 << 40) - 1), b & ((1 << 40) - 1)
                own = mixed(a.astype(np.uint64) + mixed(np.asarray(keys.take(owner)).view(np.uint64)))  # spreads them; they need no partner
                yield pa.RecordBatch.from_arrays([ids.take(owner), keys.take(owner), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), pa.array(own.view(np.int64)), pa.array(np.zeros(len(a), np.int32)), pa.array(np.full(len(a), 2, np.int32))], schema=schema)

    return run


_RESULT = "doc_id long, text string, n_words long, n_removed long, kept_sha256 string"


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"text": [], "n_words": [], "n_removed": [], "kept_sha256": []}
            for text, firsts, lasts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                words = (text or b"").split()
                kept, removed = words, 0
                if firsts:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, firsts, 1)
                    np.add.at(edges, np.asarray(lasts) + window, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    kept = [words[i] for i in np.flatnonzero(keep)]
                    removed = len(words) - len(kept)
                joined = b" ".join(kept)
                out["text"].append(joined.decode("utf-8", "replace") if removed else None)
                out["n_words"].append(len(words))
                out["n_removed"].append(removed)
                out["kept_sha256"].append(hashlib.sha256(joined).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out["text"], pa.string()), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_sha256"], pa.string())], names=["doc_id", "text", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, width: int = SKETCH_WIDTH) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``).

    ``text`` is what is left, words joined by single spaces, and null where
    nothing was removed (the original stands); ``kept_sha256`` is the digest of
    the kept words joined by spaces in either case.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = spark.sparkContext.broadcast(repeated_anchor_sketch(docs, window, width))
    keyed = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("binary").alias("text"))
    candidates = keyed.mapInArrow(_candidate_windows(window, width, sketch), _CANDIDATES)
    repeated = candidates.withColumn("n", F.sum("n").over(Window.partitionBy("hash", "check"))).where("n > 1")
    covered = repeated.groupBy("doc_id", "text_key").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    covered = covered.withColumnsRenamed({"doc_id": "covered_id", "text_key": "covered_key"})
    marked = keyed.join(covered, F.col("doc_id").eqNullSafe(F.col("covered_id")) & (F.col("text_key") == F.col("covered_key")), "left")
    return marked.select("doc_id", "text", "firsts", "lasts").mapInArrow(_cut(window), _RESULT)


def corpus_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document its words, those removed as repeated passages, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", "kept_sha256")
