"""Mixing, web archives, token counts and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import texts as T
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from viewpulse.llm import mixing, token_counts, web_archive
from viewpulse.llm.common import Workspace


def _filled(sizes: list[int], weights: list[int], budget: float, epochs: int) -> list[float]:
    """Shares by weight; what is above a limit goes to the others until none is."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        level = budget / sum(weights[i] for i in free)
        over = {i for i in free if level * weights[i] > epochs * sizes[i]}
        for i in over or free:
            targets[i] = epochs * sizes[i] if over else level * weights[i]
        budget -= sum(targets[i] for i in over)
        free -= over or free
    return targets


def test_targets_fill_up_by_weight(spark):
    chance = np.random.default_rng(1)
    for _ in range(6):
        sizes = [int(x) for x in chance.integers(0, 1000, 9)]
        table = spark.createDataFrame([(None if i == 8 else f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        expected = _filled(sizes, [(5, 2, 1)[i % 3] for i in range(9)], 1.5 * sum(sizes), 2)
        assert [found[None if i == 8 else f"s{i}"] for i in range(9)] == pytest.approx(expected)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 8), min_size=1, max_size=12), st.floats(0, 1))
def test_chosen_lengths_come_near_the_budget(lengths, share):
    sizes, available = np.array(sorted(lengths)), np.array([lengths[k] for k in sorted(lengths)])
    budget = int(share * (sizes * available).sum())
    taken = mixing.subset_counts(sizes, available, budget)
    assert (taken >= 0).all() and (taken <= available).all()
    assert budget - sizes.max() < (sizes * taken).sum() <= budget


def test_small_budgets_are_met_as_nearly_as_possible():
    chance = np.random.default_rng(3)
    for _ in range(30):
        sizes = np.unique(chance.integers(1, 3000, 8))
        available = chance.integers(1, 3, len(sizes))
        budget = int(chance.uniform(0.1, 0.9) * (sizes * available).sum())
        sums = {0}
        for size, n in zip(sizes.tolist(), available.tolist(), strict=True):
            sums |= {s + k * size for s in sums for k in range(n + 1)}
        assert (sizes * mixing.subset_counts(sizes, available, budget)).sum() == max(s for s in sums if s <= budget)


def test_large_budgets_are_met_exactly():
    sizes = np.array([1, 7, 30, 200, 5_000, 20_000])
    available = np.array([50, 4_000, 9_000, 20_000, 300, 5])
    for budget in (100_000, 1_234_567, 5_000_001):
        assert (sizes * mixing.subset_counts(sizes, available, budget)).sum() == budget


def test_mix_meets_targets_and_repeats(spark):
    docs = T.documents(spark, T.random_texts(11, 3000, "a,b", 9) + ["same length here"] * 3000 + T.ODD)
    first = sorted(tuple(r) for r in mixing.mix_to_weights(docs).select("doc_id", "size", "copies", "target", "source_size").collect())
    assert first == sorted(tuple(r) for r in mixing.mix_to_weights(docs.repartition(5)).select("doc_id", "size", "copies", "target", "source_size").collect())
    assert len(first) == docs.count() and all(0 <= copies <= 2 for _, _, copies, _, _ in first)
    taken = {}
    for _, size, copies, target, _ in first:
        taken[target] = taken.get(target, 0) + size * copies
    assert all(abs(words - target) <= 3 for target, words in taken.items() if target)
    assert mixing.mix_to_weights(docs.limit(0)).count() == 0


def test_taken_documents_keep_their_columns(spark):
    docs = T.documents(spark, T.random_texts(12, 300, "a,b", 9) + T.ODD)
    docs = docs.unionAll(docs.limit(50)).unionAll(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = mixing.taken_documents(docs)
    assert found.columns == [*docs.columns, "copies"]
    copies = [(r.doc_id, r.source, r.copies) for r in mixing.mix_to_weights(docs).where("copies > 0").collect()]
    assert Counter((r.doc_id, r.source, r.copies) for r in found.collect()) == Counter(copies) and len(copies) < docs.count()
    assert found.drop("copies").exceptAll(docs).count() == 0
    again = mixing.taken_documents(docs.withColumn("copies", F.lit("x")))
    assert again.columns == found.columns and again.exceptAll(found).count() == 0


def test_archived_pages_come_back(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://www.Example.com:80/a?b#c", big), (2, "https://example.com/a", big), (3, None, big), (4, "not a url", None), (5, "http://a.b/", "x"), (6, "http://a.b/", "x"), (6, "http://a.b/", "x"), (7, "http://a.b/ü r", "\0\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archive = web_archive.write_archive(table, Workspace(spark, "test_archive"), block_lines=2)
    found = archive.look_up(table.select(web_archive.capture_key().alias("key"), "page_id")).orderBy("page_id").collect()
    for r, (page, _, html) in zip(found, pages, strict=True):
        payload = (html or "").encode()
        assert (r.page_id, r.found, r.payload_bytes, r.payload_digest) == (page, True, len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if page < 3 else ("response", None))
        assert r.payload is None if page < 3 else bytes(r.payload) == payload
    missing = archive.look_up(spark.createDataFrame([("zz", 1), ("", 2)], "key string, page_id long")).collect()
    assert not any(r.found for r in missing)
    keys = [r[0] for r in table.select(web_archive.url_key(table.url)).collect()]
    assert keys[:4] == ["com,example,www)/a?b", "com,example)/a", "-", "not%20a%20url"]


def test_revisits_name_the_capture_they_refer_to():
    page = {"page_id": 1, "url": "http://a.b/x", "payload": b"same", "digest": hashlib.sha1(b"same").hexdigest(), "refers_to": 2, "refers_to_url": "http://a.b/y z"}
    head = web_archive._record(page, "2026-03-01T00:00:00Z").partition(b"\r\n\r\n")[0].decode().split("\r\n")
    assert {"WARC-Type: revisit", "WARC-Refers-To-Target-URI: http://a.b/y%20z", "WARC-Refers-To-Date: 2026-03-01T00:00:00Z"} <= set(head)


def test_tokens_are_attributed_to_sections(spark):
    text = "Ünder the treehouse\nsecond line"
    rows = [(1, text, [("a", 0, 12), ("b", 12, 19), ("c", 20, 99), ("all", 0, 31)]), (2, None, [("a", 0, 5)]), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections array<struct<section:string,start:bigint,end:bigint>>")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    for rule in token_counts.RULES:
        one, two, three = token_counts.section_token_counts(docs, vocabulary, rule).orderBy("doc_id").collect()
        counts = {s.section: s.n_tokens for s in one.sections}
        assert counts["all"] == pytest.approx(one.n_tokens) and one.outside == pytest.approx(0)
        assert sum(counts[k] for k in "abc") == pytest.approx(one.n_tokens - 1)  # the line end is in none of them
        assert (two.n_tokens, two.sections[0].n_tokens, three.n_tokens, three.sections) == (0, 0, 0, [])


def test_very_long_texts_have_the_tokens_of_short_ones(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    texts = ["a" + " " * 2_000_000 + "b", "one two\n" * 200_000, "x" + " \n" * 7_000 + " y", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spaces, lines, mixed, empty, null = token_counts.section_token_counts(docs, vocabulary).orderBy("doc_id").collect()
    assert spaces.n_tokens > 100_000 and spaces.outside == 0 and len(spaces.sections) == 1
    assert len(lines.sections) == 200_001 and {s.n_tokens for s in lines.sections[:-1]} == {2.0} and lines.sections[-1].start == 8 * 200_000
    assert len(mixed.sections) == 7_001 and empty.sections[0].n_tokens == 0 and null.sections == []
    with open(vocabulary, "rb") as file:
        encoder = token_counts._encoder(file.read(), token_counts.SPLIT_PATTERN)
    for space in (" ", " \n", "\t", "\u3000 "):
        for text in (f"a{space * 12_000}b", f"a{space * 12_000}", f"{space * 12_000}, b{space * 11_000}7"):
            assert encoder.encode(text) == encoder._split.encode_ordinary(text)


def test_attribution_equals_counting_each_token():
    chance = np.random.default_rng(2)
    for _ in range(50):
        ends = np.cumsum(chance.integers(1, 5, 20))
        spans = np.sort(chance.integers(0, ends[-1] + 1, (4, 2)), axis=1)
        starts = np.concatenate([[0], ends[:-1]])
        inside = [[a <= s < b for s in starts] for a, b in spans]
        found, outside = token_counts.attributed(ends, spans, "start")
        assert found.tolist() == [sum(x) for x in inside] and outside == sum(not any(x) for x in zip(*inside, strict=True))
        shares = [[max(0, min(b, e) - max(a, s)) / (e - s) for s, e in zip(starts, ends, strict=True)] for a, b in spans]
        found, outside = token_counts.attributed(ends, spans, "share")
        assert found == pytest.approx([sum(x) for x in shares])
        covered = {at for a, b in spans for at in range(a, b)}
        assert outside == pytest.approx(sum(sum(at not in covered for at in range(s, e)) / (e - s) for s, e in zip(starts, ends, strict=True)))


def test_pipeline_keeps_columns_and_mixes(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns and 0.5 * rows < docs.count() <= rows
    mix = corpus_pipeline.run(spark, sf0001)
    assert mix.columns == [*columns, "copies"]
    copies = {r.doc_id: r.copies for r in mixing.mix_to_weights(docs).collect()}
    expected = sorted((r.doc_id, r.text, copies[r.doc_id]) for r in docs.collect() if copies[r.doc_id])
    assert sorted((r.doc_id, r.text, r.copies) for r in mix.collect()) == expected
