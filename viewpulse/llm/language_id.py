"""Language identification by words first, then by shorter and shorter letter sequences.

The model holds, for each language, the logarithm of how often each of its
frequent words occurs.  A text's score for a language is the sum over its
words.  A word that no language knows is scored by its letter sequences: the
longest length (four down to one) of which at least one sequence is known, with
the mean over the known ones.

Words are runs of letters in lower case.  A text that is null or has no letter
is ``und`` with score 0.  With nothing learned every text is ``und``.  Equal
scores go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewpulse.llm.common import documents

UNKNOWN = "und"
#: Labelled texts to learn from, about so many for each language.  More change little: frequent words settle early.
TRAINING_TEXTS = 5_000
#: Frequent words kept for each language.
VOCABULARY = 20_000
LONGEST_SEQUENCE = 4
_WORD = re.compile(r"[^\W\d_]+")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts[lang].update(_WORD.findall(text.lower()))
        for lang, words in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["lang", "word", "n"])


class LanguageModel:
    """Log frequencies of words and of letter sequences for each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in counts})
        self.words, self.word_scores = self._table(counts, lambda word: [word])
        tables = [self._table(counts, lambda word, size=size: sequences(word, size)) for size in range(1, LONGEST_SEQUENCE + 1)]
        self.sequences: dict[str, int] = {}
        for rows, _ in tables:
            self.sequences.update({part: row + len(self.sequences) for part, row in rows.items()})
        self.sequence_scores = np.concatenate([scores for _, scores in tables])

    def _table(self, counts: list[tuple[str, str, int]], parts) -> tuple[dict[str, int], np.ndarray]:
        place = {lang: i for i, lang in enumerate(self.languages)}
        rows: dict[str, int] = {}
        found = [(rows.setdefault(part, len(rows)), place[lang], n) for lang, word, n in counts for part in parts(word)]
        scores = np.zeros((len(rows), len(place)))
        if found:
            at, lang, n = np.array(found).T
            np.add.at(scores, (at, lang), n)
            scores = np.log((scores + 0.5) / (scores.sum(axis=0) + 0.5 * len(rows)))
        return rows, scores

    def score(self, words: list[str]) -> np.ndarray:
        """The log likelihood of a text in each language."""
        rows = list(map(self.words.get, words))
        known = [row for row in rows if row is not None]
        total = self.word_scores[known].sum(axis=0)
        if len(known) == len(rows):
            return total
        parts: list[int] = []
        shares: list[float] = []
        lookup = self.sequences.get
        for word, row in zip(words, rows, strict=True):
            if row is None:
                for size in range(LONGEST_SEQUENCE, 0, -1):
                    if found := [at for part in sequences(word, size) if (at := lookup(part)) is not None]:
                        parts += found
                        shares += [1 / len(found)] * len(found)
                        break
        return total + np.array(shares) @ self.sequence_scores[parts] if parts else total


def sequences(word: str, size: int) -> list[str]:
    """The letter sequences of a word; those of two and more letters see where it begins and ends."""
    marked = f" {word} " if size > 1 else word
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


def learn_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """A model from ``labelled (text, lang)``, of which it reads about ``texts`` different whole texts a language."""
    labelled = labelled.where("lang is not null and text is not null").select("text", "lang")
    # Copies count as one text, in the share to read as in what is read.
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sample = labelled.where(chance < share[F.col("lang")]).distinct()
    counts = sample.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= vocabulary)
    return LanguageModel([(r["lang"], r["word"], r["n"]) for r in top.orderBy("lang", "rank").collect()])


def _predict(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found, sure = [], []
            for text in batch.column(1).to_pylist():
                words = _WORD.findall((text or "").lower())
                if not model.languages or not any(c.isalpha() for word in words for c in word):
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = model.score(words)
                best = int(total.argmax())
                found.append(model.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(sure, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs (doc_id, text)``; the score is the language's probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most VOCABULARY words and their sequences a language
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(shared), "doc_id long, lang_pred string, score double")


def corpus_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    The remaining quarter, chosen by a checksum of the id, is held out to
    measure accuracy.
    """
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
