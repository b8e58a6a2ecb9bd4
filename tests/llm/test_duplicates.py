"""Substring, line and near-duplicate removal against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import texts as T
from pyspark.sql import functions as F

from viewpulse.llm import line_dedup, minhash_dedup, substring_dedup


def test_repeated_passages_equal_brute_force(spark):
    rows = T.random_texts(1, 60, "a,b,c", 40) + T.ODD
    docs = T.documents(spark, rows).unionAll(T.documents(spark, ["b a c b a c c c a b"], 500)).unionAll(T.documents(spark, ["b a c b a c c c a b"], 500))
    size, windows = 7, Counter()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    for _, text in texts:
        words = T.SPACE_WORDS.findall(text or "")
        windows.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    expected = []
    for doc_id, text in texts:
        words = T.SPACE_WORDS.findall(text or "")
        gone = {j for i in range(len(words) - size + 1) if windows[tuple(words[i:i + size])] > 1 for j in range(i, i + size)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    for width in (1 << 20, 1 << 4):  # a sketch with room, and one that is full
        found = substring_dedup.remove_repeated_passages(docs, size, width)
        assert sorted(tuple(r) for r in found.select("doc_id", "n_words", "n_removed", "kept_sha256").collect()) == sorted(expected)


def test_repeated_lines_equal_brute_force(spark):
    rows = T.random_texts(2, 50, "a,b ,c,,d", 14, "\n") + T.ODD
    docs = T.documents(spark, rows)
    first, cuts = {}, defaultdict(set)
    for doc_id, text in enumerate(rows):
        lines = [(i, line.strip(" \t\x0b\f\r")) for i, line in enumerate((text or "").split("\n"))]
        lines = [x for x in lines if x[1]]
        for a, b, c in zip(lines, lines[1:], lines[2:], strict=False):
            key, start = (a[1], b[1], c[1]), a[0]
            if key not in first:
                first[key] = (doc_id, start, c[0])
                continue
            if first[key][0] == doc_id:
                start = max(start, first[key][2] + 1)
            cuts[doc_id] |= set(range(start, c[0] + 1))
    expected = {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in cuts[i]) for i, t in enumerate(rows)}
    found = line_dedup.remove_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.doc_id: r.n_removed for r in found} == {i: len(cuts[i]) for i in expected}
    kept = line_dedup.with_unrepeated_text(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {0, 1, 2}


def test_near_duplicate_groups_equal_brute_force(spark):
    chance = random.Random(3)
    base = [[f"w{chance.randint(0, 400)}" for _ in range(chance.randint(5, 90))] for _ in range(12)]
    rows = list(T.ODD)
    for _ in range(150):
        words = list(chance.choice(base))
        for _ in range(chance.randint(0, 4)):
            words[chance.randrange(len(words))] = f"v{chance.randint(0, 9)}"
        rows.append(" ".join(words).upper() if chance.random() < 0.2 else " ".join(words))
    sets = []
    for text in rows:
        words = T.SPACE_WORDS.findall((text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = T.documents(spark, rows)
    found = minhash_dedup.near_duplicate_groups(docs, 4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(i, len(sets[i]), g) for i, g in enumerate(group)]


def test_one_of_each_group_stays_and_nulls_survive(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = T.documents(spark, [text, text, None, "", text + " more", "other words than these are here"])
    assert sorted(r.doc_id for r in minhash_dedup.one_of_each_group(docs).collect()) == [0, 2, 3, 5]
    assert minhash_dedup.one_of_each_group(docs.limit(0)).count() == 0
    twice = docs.unionAll(docs).withColumn("doc_id", F.when(F.col("doc_id") < 5, F.col("doc_id")))  # repeated and missing ids
    assert sorted((r.doc_id for r in minhash_dedup.one_of_each_group(twice).collect()), key=str) == [0, 2, 2, 3, 3, None]


def test_a_band_of_unlike_texts_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BANDS", 200)
    monkeypatch.setattr(minhash_dedup, "ROWS", 1)  # nearly every pair shares a band
    monkeypatch.setattr(minhash_dedup, "BAND_PART", 7)
    chance = random.Random(3)
    base = [[f"w{chance.randrange(9)}" for _ in range(60)] for _ in range(40)]
    docs = T.documents(spark, [" ".join(words) for words in base] + [" ".join([*words[:-1], "new"]) for words in base])
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicate_groups(docs, 3).collect()}
    assert found == {i: i % 40 for i in range(80)}


def test_empty_tables(spark):
    empty = T.documents(spark, ["x"]).limit(0)
    assert substring_dedup.remove_repeated_passages(empty, 7, 1 << 10).count() == 0
    assert line_dedup.remove_repeated_lines(empty).count() == 0
