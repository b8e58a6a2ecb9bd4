"""Near-duplicate vectors and hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from viewpulse.llm import embedding_dedup as D
from viewpulse.llm import hard_negatives as N

SCHEMA = "vec_id long, embedding array<double>, label int, node long, centre long"


def _groups(vectors, similarity):
    """``vec_id: (n_links, component_id)`` by comparing all pairs."""
    sound = {i: np.resize(v + [0.0] * 8, 8) / np.abs(v).max() for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and np.any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in sound.items()}
    links = {i: [j for j in unit if i in unit and j != i and unit[i] @ unit[j] >= similarity] for i in vectors}
    names = {i: i for i in vectors}
    while (new := {i: min([names[i], *(names[j] for j in links[i])]) for i in vectors}) != names:
        names = new
    return {i: (len(links[i]), names[i]) for i in vectors}


def test_vector_groups_equal_brute_force(spark):
    chance = np.random.default_rng(5)
    # Clouds from tight to as wide as a link, so that classes are linked whole, in part and not at all.
    rows = [(centre + width * chance.standard_normal(8)).tolist() for width in (0.01, 0.08, 0.15, 0.25) for centre in chance.standard_normal((4, 8)) for _ in range(60)]
    rows += [rows[0]] * 700 + chance.standard_normal((300, 8)).tolist()
    rows += [None, [], [0.0] * 8, [None] * 8, [math.nan] * 8, [1.0, math.inf], [1e300] * 8, [1e-300] * 8]
    vectors = dict(enumerate(rows))
    table = spark.createDataFrame([(i, v, None, 7, 7) for i, v in vectors.items()], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in D.near_duplicate_vectors(table).collect()}
    expected = _groups(vectors, D.SIMILARITY)
    assert found.keys() == expected.keys()
    missed = sum(n for n, _ in expected.values()) - sum(n for n, _ in found.values())
    assert 0 <= missed <= 0.01 * sum(n for n, _ in expected.values())
    assert all(found[i][0] <= n for i, (n, _) in expected.items())
    assert np.mean([found[i] == expected[i] for i in vectors]) > 0.98


def test_repeated_and_missing_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.1]), (None, [0.0, 1.0]), (0, [0.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, D.near_duplicate_vectors(table).collect()), key=repr)
    assert found == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (None, 0, None), (None, 2, 1)]
    assert D.near_duplicate_vectors(table.limit(0)).count() == 0
    items = table.selectExpr("vec_id as id", "1 as label", "embedding as vector", "true as anchor")
    assert N.hard_negatives(items.limit(0)).count() == 0 and N.hard_negatives(items).count() == 0


def _expected_negatives(rows, positives, negatives):
    rows = [r for r in rows if None not in r[:3] and None not in r[2] and np.isfinite(r[2]).all()]
    width = max(len(v) for _, _, v, _ in rows)
    vectors = np.array([v + [0.0] * (width - len(v)) for _, _, v, _ in rows])
    out = []
    for (anchor, label, _, is_anchor), vector in zip(rows, vectors, strict=True):
        scores = vectors @ vector
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0]))
        for p in [i for i in order if rows[i][1] == label and rows[i][0] != anchor][:positives] if is_anchor else ():
            fits = [i for i in order if rows[i][1] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            out += [(anchor, rows[p][0], rank, rows[n][0], scores[p], scores[n]) for rank, n in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 20])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread):
    for name, size in (("ANCHORS", 7), ("DEALT", 60), ("BUCKET", 16)):
        monkeypatch.setattr(N, name, size)
    chance = np.random.default_rng(spread)
    # Few values give ties; lengths that differ much let whole buckets be left out.
    rows = [(i, int(chance.integers(3)), np.rint(chance.standard_normal(4) * chance.choice([1, 2, spread])).tolist(), i % 4 == 0) for i in range(300)]
    rows += [(900, None, [1.0] * 4, True), (901, 1, None, True), (902, 1, [math.nan] * 4, True), (903, 1, [None] * 4, True), (904, 9, [0.0] * 4, True), (905, 1, [5.0], True)]
    found = N.hard_negatives(spark.createDataFrame(rows, "id long, label int, vector array<double>, anchor boolean"), 4, 2)
    assert sorted(map(tuple, found.collect())) == _expected_negatives(rows, 4, 2)


def test_lists_leave_out_only_vectors_that_score_less():
    chance = np.random.default_rng(1)
    vectors = chance.standard_normal((500, 6)) * chance.uniform(0.5, 2, (500, 1))
    vectors[:200] = vectors[0] + 0.1 * chance.standard_normal((200, 6))
    lengths, fewer = np.linalg.norm(vectors, axis=1), 0
    bucket = N.Bucket(vectors, lengths)
    for anchor in vectors[::10]:
        scores, focus = vectors @ anchor, np.argsort(-np.abs(anchor))[:3]
        for least in np.quantile(scores, [0.5, 0.9, 0.99, 1]):
            rows = bucket.candidates(anchor, np.linalg.norm(anchor), focus, least)
            if rows is not None:
                assert set(np.flatnonzero(scores >= least + 1e-9)) <= set(rows)
                fewer += 1
    assert fewer > 20
