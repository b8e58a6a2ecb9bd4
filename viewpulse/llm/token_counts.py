"""Token counts of the sections of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the whole
text has.  Here each text is encoded once, every token keeps the span of the
text that it stands for, and the spans are joined to those of the sections.  A
token that crosses a boundary is allocated by a rule:

* ``start``: it counts for the section in which it starts.
* ``share``: each section gets the share of the token's bytes that it holds.

Sections may overlap or leave gaps; tokens in no section are counted as
``outside``.  Null and empty texts have no tokens.  Null sections mean none.
Spans beyond the text are cut to it.  Texts may be of any length: very long white
space is encoded apart, into the same tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.common import documents

RULES = ("start", "share")
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts were split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the splitting of texts could not get through at once.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Encoder:
    """Encodes texts of any length; ``sizes`` has the number of bytes of each token."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._split, self._whole = (tiktoken.Encoding("vocabulary", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (pattern, "(?s:.+)"))
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def encode(self, text: str) -> list[int]:
        tokens, at = [], 0
        for space in _LONG_SPACE.finditer(text):
            # The last space before a word goes with the word.
            end = space.end() - (space.end() < len(text))
            tokens += self._split.encode_ordinary(text[at:space.start()]) + self._whole.encode_ordinary(text[space.start():end])
            at = end
        return tokens + self._split.encode_ordinary(text[at:])


@lru_cache(maxsize=2)
def _encoder(ranks_file: bytes, pattern: str) -> Encoder:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return Encoder(ranks, pattern)


def attributed(ends: np.ndarray, spans: np.ndarray, rule: str) -> tuple[np.ndarray, float]:
    """Tokens of each span, and those in no span; tokens are given by where they end.

    All offsets are bytes; ``spans`` has a row ``start, end`` for each section.
    """
    starts = np.concatenate([[0], ends[:-1]])
    if rule == "start":
        first, last = np.searchsorted(starts, spans[:, 0]), np.searchsorted(starts, spans[:, 1])
        edges = np.bincount(first, minlength=len(ends) + 1) - np.bincount(last, minlength=len(ends) + 1)
        return (last - first).astype(float), float((np.cumsum(edges)[:len(ends)] == 0).sum())

    def tokens_before(at: np.ndarray) -> np.ndarray:
        return np.interp(at, np.concatenate([[0], ends]), np.arange(len(ends) + 1))

    covered, reached = 0.0, 0
    for start, end in spans[np.argsort(spans[:, 0], kind="stable")]:
        if end > max(start, reached):
            low, high = tokens_before(np.array([max(start, reached), end]))
            covered, reached = covered + high - low, end
    before = tokens_before(spans)
    return before[:, 1] - before[:, 0], len(ends) - covered


def _count(shared, pattern: str, rule: str):
    counts = pa.list_(pa.struct([("section", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for batch in batches:
            n_tokens, outside, found = [], [], []
            texts = batch.column(1).to_pylist()
            given = batch.column(2).to_pylist() if batch.num_columns > 2 else map(line_sections, texts)
            for text, sections in zip(texts, given, strict=True):
                text, sections = text or "", [s for s in sections or [] if s]
                ends = np.cumsum(encoder.sizes[np.array(encoder.encode(text), np.int64)])
                spans = np.clip(np.array([(s["start"] or 0, s["end"] or 0) for s in sections], np.int64).reshape(-1, 2), 0, len(text))
                spans[:, 1] = np.maximum(spans[:, 0], spans[:, 1])
                if not text.isascii():  # code points to bytes
                    raw = np.frombuffer(text.encode(), np.uint8)
                    spans = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))[spans]
                each, rest = attributed(ends, spans, rule) if len(ends) else (np.zeros(len(spans)), 0.0)
                n_tokens.append(len(ends))
                outside.append(rest)
                found.append([s | {"n_tokens": n} for s, n in zip(sections, each.tolist(), strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_tokens, pa.int64()), pa.array(outside, pa.float64()), pa.array(found, counts)], names=["doc_id", "n_tokens", "outside", "sections"])

    return run


def line_sections(text: str | None) -> list[dict]:
    """The lines of a text, without their line ends, as sections named by their number."""
    sections, start = [], 0
    for number, line in enumerate((text or "").split("\n")):
        sections.append({"section": str(number), "start": start, "end": start + len(line)})
        start += len(line) + 1
    return [] if text is None else sections


def section_token_counts(docs: DataFrame, vocabulary: str, rule: str = "start", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, n_tokens, outside, sections`` for each row of ``docs (doc_id, text, sections)``.

    ``sections`` is an array of ``section, start, end`` in code points, end
    exclusive; without that column, lines are sections.  The result adds
    ``n_tokens`` to each.  ``vocabulary`` is a file
    of byte-pair ranks, read here and sent to the tasks.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}: choose one of {', '.join(RULES)}")
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, n_tokens long, outside double, sections array<struct<section:string,start:bigint,end:bigint,n_tokens:double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(c for c in ("sections",) if c in docs.columns)).mapInArrow(_count(shared, pattern, rule), schema)


def corpus_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The tokens of every document and of each of its lines.

    Without ``vocabulary`` the file is looked for in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return section_token_counts(docs, vocabulary)
