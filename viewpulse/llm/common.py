"""What the text operators share: written intermediate tables, document keys and word hashing."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.session import run_folder
from viewpulse.sources.tables import read_table

#: Odd 64-bit multipliers of the sequence hashes, and the inverse of the first modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1


class Workspace:
    """A fresh folder for the intermediate tables of one run, in the session's shared checkpoint folder.

    A written table cuts the lineage and survives lost executors.  The result
    of a job reads these tables, so the folder outlives the call; the folder
    named in ``spark.checkpoint.dir`` is the one to expire.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = run_folder(spark, job)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        # Whole texts pass through here: this takes little more time and much less room than the default.
        df.write.option("compression", "zstd").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_key(text: str = "text") -> Column:
    """With the id, tells rows apart when ids are null or repeated: equal rows share every decision."""
    return F.xxhash64(F.col(text))



class WordHashes(dict):
    """64-bit hashes of words; remembers the first ``limit`` words, which include the frequent ones."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class SequenceHash:
    """Hashes of all runs of ``length`` consecutive words, in time linear in the text."""

    def __init__(self, length: int):
        self.length = length
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            n = max(n, 2 * len(self._powers))
            powers, inverses = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
            powers[0] = inverses[0] = 1
            self._powers, self._inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        n = len(hashes)
        if n < self.length:
            return np.empty(0, np.uint64)
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * self._powers[:n], out=sums[1:])
        return mixed((sums[self.length:] - sums[: n - self.length + 1]) * self._inverses[: n - self.length + 1])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
