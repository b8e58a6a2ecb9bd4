"""Small documents for the tests of the text operators, all made up, odd rows included."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, first string, words string, spans string"
SPACE_WORDS = re.compile("[^\x20\x09-\x0D]+")


def random_texts(seed: int, rows: int, words: str, most: int, separators: str = "   \n") -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice(words.split(",")) + chance.choice(separators) for _ in range(chance.randint(0, most))) for _ in range(rows)]


def documents(spark, texts, first_id: int = 0):
    """A table of ``texts`` with columns whose names the operators use themselves."""
    rows = [(first_id + i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None if t is None else len(t), "x", "x", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "É ß x \U0001F600", "same words here\n" * 3, "word " * 3000]
