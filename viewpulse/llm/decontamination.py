"""Finding benchmark passages in training documents with a suffix automaton of the benchmark items.

The automaton holds every word sequence that occurs in the items.  A document
is read through it once, word by word, and at each word the automaton gives the
longest sequence ending there that some item contains.  Matches of at least
``match_words`` words, and of whole items that are shorter than that, are
spans; a document is contaminated when its spans cover at least ``coverage_percent``
per cent of its words.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as a-z.  Null and empty texts have no words and are never
contaminated; items without words are ignored, and items that repeat an id
count once.

Items are taken in blocks of about ``BLOCK_WORDS`` words with one automaton
each, so memory stays bounded however large the benchmarks are; long items are
cut into pieces that overlap by a window less one word, which loses no match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import Workspace, documents
from viewpulse.sources.tables import read_table

MATCH_WORDS = 13
COVERAGE_PERCENT = 5
BLOCK_WORDS = 100_000
_PIECE_WORDS = 10_000

#: Maps each byte to itself in lower case, or to a space if it ends a word.  Offsets stay the same.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def normalised(text: bytes | None) -> bytes:
    return (text or b"").translate(_WORD_BYTES)


class ItemAutomaton:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], match_words: int):
        self.match_words = match_words
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = [self._add(words) for _, words in items]
        #: Items by the state of a window, and items shorter than a window by their last state.
        self.windows: dict[int, set[str | None]] = {}
        self.whole: dict[int, set[str | None]] = {}
        for (item, words), end in zip(items, ends, strict=True):
            if len(words) < match_words:
                self.whole.setdefault(end, set()).add(item)
                continue
            state = 0
            for i, word in enumerate(words, 1):
                state = self.next[state][word]
                if i >= match_words:
                    self.windows.setdefault(self._window_state(state), set()).add(item)
        #: The shortest match in a state that makes a span.
        self.least = [match_words] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            own = self.length[state] if state in self.whole else match_words
            self.least[state] = min(self.least[self.link[state]], own)

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state of the longest sequence ending in ``state`` followed by ``word``, made if needed."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes]) -> int:
        last = 0
        for word in words:
            if (known := self.next[last].get(word)) is not None:
                last = self._split(last, word, known)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new
        return last

    def _window_state(self, state: int) -> int:
        """The state of the last ``match_words`` words of a longer match."""
        while self.length[self.link[state]] >= self.match_words:
            state = self.link[state]
        return state

    def spans(self, words: list[bytes]) -> tuple[list[list[int]], set[str | None]]:
        """Disjoint spans ``[first word, end]`` that the items cover, and the items found."""
        spans: list[list[int]] = []
        found: set[str | None] = set()
        moves, link, length, least = self.next, self.link, self.length, self.least
        state = matched = 0
        for i, word in enumerate(words, 1):
            to = moves[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched < least[state]:
                continue
            longest = 0
            if matched >= self.match_words:
                longest = matched
                found |= self.windows[self._window_state(state)]
            at, held = state, matched
            while at and least[at] < self.match_words:
                if at in self.whole and held >= length[at]:
                    longest = max(longest, length[at])
                    found |= self.whole[at]
                at = link[at]
                held = length[at]
            if longest:
                start = i - longest
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i])
        return spans, found


def item_blocks(items: DataFrame, match_words: int, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The items ``(item_id, text)`` in blocks of about ``block_words`` words, one block at a time."""
    words = F.filter(F.split(F.lower(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")), " "), lambda w: w != "")
    # Only sizes come from these words: lower() also changes letters beyond ASCII.
    sized = items.select(F.col("item_id").cast("string").alias("item"), "text", F.size(words).alias("n")).where("n > 0")
    total = sized.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // block_words)
    pieces = sized.mapInArrow(_pieces(match_words), "item string, words array<binary>")
    for block in range(blocks):
        chosen = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        yield [(r["item"], [bytes(w) for w in r["words"]]) for r in chosen.collect()]  # about block_words words


def _pieces(match_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = normalised(text.encode()).split()
                parts = [words[i:i + _PIECE_WORDS + match_words - 1] for i in range(0, max(1, len(words) - match_words + 1), _PIECE_WORDS)]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(parts), pa.string()), pa.array(parts, pa.list_(pa.binary()))], names=["item", "words"])

    return run


_FOUND = "text binary, spans array<array<int>>, items array<string>"


def _find(automaton) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the spans and items of one block to those of earlier blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_spans, all_items = [], []
            for text, before, had in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                spans, found = automaton.value.spans(normalised(text).split())
                all_spans.append(merged(before + spans) if before else spans)
                all_items.append(sorted(({*had, *found}) - {None}))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(all_spans, pa.list_(pa.list_(pa.int32()))), pa.array(all_items, pa.list_(pa.string()))], names=["row", "text", "spans", "items"])

    return run


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


_REPORT = "n_words long, n_hit long, items array<string>, spans array<array<int>>, contaminated boolean, cleaned string"


def _report(coverage_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, contaminated, cleaned = [], [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = len(normalised(text).split())
                spans = merged(spans)
                hit = sum(end - start for start, end in spans)
                n_words.append(words)
                n_hit.append(hit)
                contaminated.append(hit > 0 and 100 * hit >= coverage_percent * words)
                cleaned.append(without_words(text, spans) if spans else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), batch.column(3), batch.column(2), pa.array(contaminated, pa.bool_()), pa.array(cleaned, pa.string())], names=["row", "n_words", "n_hit", "items", "spans", "contaminated", "cleaned"])

    return run


def without_words(text: bytes, spans: list[list[int]]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", normalised(text))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, keep: tuple[str, ...] = ("doc_id",), match_words: int = MATCH_WORDS, coverage_percent: int = COVERAGE_PERCENT, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row for each row of ``docs``, judged by its ``text`` against ``items (item_id, text)``.

    The columns ``keep`` of the document are in the struct ``row``.  ``spans``
    are word positions ``[first, end)``; ``cleaned`` is the text
    without them, and null if there are none.
    """
    blocks = item_blocks(items, match_words, block_words)
    first = [block for _, block in zip(range(2), blocks)]
    rows = docs.select(F.struct(*keep).alias("row"), F.col("text").cast("binary").alias("text"))
    if len(first) == 2:
        found = _found_by_block(rows, chain(first, blocks), match_words)
    else:
        found = rows.withColumns(_nothing())
        for block in first:
            found = _with_spans(found, block, match_words)
    return found.mapInArrow(_report(coverage_percent), f"{_row_type(found)}, {_REPORT}")


def _nothing() -> dict[str, Column]:
    return {"spans": F.expr("cast(array() as array<array<int>>)"), "items": F.expr("cast(array() as array<string>)")}


def _row_type(rows: DataFrame) -> str:
    return f"row {rows.schema['row'].dataType.simpleString()}"


def _with_spans(rows: DataFrame, block: list[tuple[str | None, list[bytes]]], match_words: int) -> DataFrame:
    automaton = rows.sparkSession.sparkContext.broadcast(ItemAutomaton(block, match_words))
    return rows.mapInArrow(_find(automaton), f"{_row_type(rows)}, {_FOUND}")


def _found_by_block(rows: DataFrame, blocks: Iterable[list[tuple[str | None, list[bytes]]]], match_words: int) -> DataFrame:
    """Spans of several blocks: each reads the texts and writes only what it finds in them."""
    work = Workspace(rows.sparkSession, "benchmark_passages")
    numbered = work.save(rows.select(F.monotonically_increasing_id().alias("number"), "*"), "numbered")
    texts = numbered.select(F.struct("number").alias("row"), "text").withColumns(_nothing())
    parts = [work.save(_with_spans(texts, block, match_words).where(F.size("spans") > 0).select("row.number", "spans", "items"), f"block-{n}") for n, block in enumerate(blocks)]
    gathered = {c: F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")}
    found = reduce(DataFrame.unionAll, parts).groupBy("number").agg(gathered["spans"], F.array_sort(F.array_distinct(gathered["items"])).alias("items"))
    return numbered.join(found, "number", "left").select("row", "text", *(F.coalesce(c, empty).alias(c) for c, empty in _nothing().items()))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents of which benchmark items cover too much; the others stay as they are."""
    return find_benchmark_passages(docs, items, tuple(docs.columns)).where("not contaminated").select("row.*")


def corpus_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of the items found in it."""
    found = find_benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
