"""Merkle manifests against trees built by hand."""

from __future__ import annotations

import hashlib

import pytest
import texts as T
from pyspark.sql import functions as F

from viewpulse.llm.manifest import FAN, folded, merkle_manifest, siblings_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)))


def _tree(nodes):
    """The root, and for each leaf the digests beside its way there."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place - place % FAN
            beside[leaf] += [n for i, n in enumerate(nodes[start:start + FAN], start) if i != place]
            at[leaf] = place // FAN
        nodes = [_hash(*nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]
    return nodes[0], beside


@pytest.mark.parametrize("rows", [1, 2, 48, 49, 800])
def test_every_proof_equals_the_tree_built_by_hand(spark, rows):
    # Three sources, the null one among them; equal rows and ids, and odd texts.
    docs = T.documents(spark, (T.ODD * rows)[:rows]).unionAll(T.documents(spark, T.ODD[:rows]))
    by_source = {}
    for row in docs.collect():
        by_source.setdefault(row.source, []).append((row.doc_id, _leaf(row)))
    trees = {source: _tree([leaf for _, leaf in sorted(by_source[source])]) for source in sorted(by_source, key=lambda s: s or "")}
    root, tops = _tree([subroot for subroot, _ in trees.values()])
    expected = [(doc_id, leaf, subroot, root, _hash(*beside, *top)) for (source, (subroot, paths)), top in zip(trees.items(), tops, strict=True)
                for (doc_id, leaf), beside in zip(sorted(by_source[source]), paths, strict=True)]
    found = merkle_manifest(docs).withColumn("folded", folded(F.col("found_leaf"), F.col("path")))
    assert found.where("folded <> root").count() == 0
    assert sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path"))).collect())) == sorted(expected)


def test_a_changed_text_no_longer_leads_to_the_root(spark):
    docs = T.documents(spark, ["a", "", None, "b"] * 20).withColumn("found", F.when(F.col("doc_id") == 3, "B").when(F.col("doc_id") == 2, "").otherwise(F.col("text")))
    found = merkle_manifest(docs, "found").where(folded(F.col("found_leaf"), F.col("path")) != F.col("root"))
    assert sorted(r.doc_id for r in found.collect()) == [2, 3]
    assert merkle_manifest(docs.limit(0)).count() == 0
