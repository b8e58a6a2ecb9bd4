"""Error bounds of the distinct-clip sketches and the heavy-hitter summaries."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from viewpulse.operators import sketches as SK
from viewpulse.operators import statistics as S
from viewpulse.sources import tables as TB


def _within_bounds(approx: dict, exact: dict) -> None:
    assert set(approx) == set(exact)
    close = 0
    for key, e in exact.items():
        a = approx[key]
        if e == 0:
            assert a == 0
        assert abs(a - e) <= max(2, 0.25 * e), (key, a, e)
        close += abs(a - e) <= max(2, 0.10 * e)
    assert close >= 0.95 * len(exact)


def test_clip_estimates_are_within_bounds(spark, odd_dir):
    events = TB.view_events(spark, odd_dir)
    approx = {r[0]: r[1] for r in SK.approx_clip_count_per_publisher(events).collect()}
    exact = {r[0]: r[1] for r in S.clip_count_per_publisher(events).collect()}
    _within_bounds(approx, exact)


def test_clip_estimates_at_high_cardinality_and_repeats(spark):
    df = spark.range(200_000).selectExpr(
        "cast(id % 5 as string) as publisher_id", "cast(id % 40000 as string) as clip"
    )
    doubled = df.unionByName(df)
    approx = {r[0]: r[1] for r in SK.approx_clip_count_per_publisher(doubled).collect()}
    _within_bounds(approx, {str(p): 8000 for p in range(5)})
    again = {r[0]: r[1] for r in SK.approx_clip_count_per_publisher(df.repartition(9)).collect()}
    assert again == approx


def test_merged_sketches_equal_one_sketch(spark, odd_dir):
    events = TB.view_events(spark, odd_dir)
    parts = [SK.clip_sketches(events.where(F.col("batch_id") % 3 == i)) for i in range(3)]
    merged = {r[0]: r[1] for r in SK.sketch_estimates(SK.merge_clip_sketches(*parts)).collect()}
    exact = {r[0]: r[1] for r in S.clip_count_per_publisher(events).collect()}
    _within_bounds(merged, exact)


def test_misra_gries_fold_bounds():
    fold = SK._misra_gries(capacity=50)
    keys = [f"k{i % 400}" for i in range(20_000)] + ["hot"] * 7000
    batches = [pd.DataFrame({"key": keys[i : i + 997]}) for i in range(0, len(keys), 997)]
    out = next(fold(iter(batches)))
    subtracted = int(out[out["key"].isna()]["counter"].iloc[0])
    counters = dict(zip(out.dropna()["key"], out.dropna()["counter"]))
    assert len(counters) == 50
    assert subtracted <= len(keys) / 51
    true = pd.Series(keys).value_counts()
    for key, c in true.items():
        est = counters.get(key, 0) + subtracted
        assert c <= est <= c + subtracted


def test_heavy_hitters_are_within_bounds(spark, odd_dir):
    events = TB.view_events(spark, odd_dir).repartition(6)
    counts = {r[0]: r[1] for r in S.event_count_per_publisher(events).collect()}
    counts = {k: v for k, v in counts.items() if v > 0}
    n_total = sum(counts.values())
    for eps in (0.001, 0.02):
        got = SK.approx_top_publishers(events, 10, eps).collect()
        assert [r["rank"] for r in got] == list(range(1, min(10, len(counts)) + 1))
        for r in got:
            c = counts[r["publisher_id"]]
            assert c <= r["est_count"] <= c + eps * n_total
        c10 = sorted(counts.values(), reverse=True)[9]
        must = {p for p, c in counts.items() if c > c10 + 2 * eps * n_total}
        assert must <= {r["publisher_id"] for r in got}


def test_heavy_hitters_with_many_small_keys(spark):
    df = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' ELSE format_string('p%05d', id % 20000) END AS publisher_id",
        "cast(id as string) as event_id",
    ).repartition(4)
    got = SK.approx_top_publishers(df, 10, 0.001).collect()
    assert len(got) == 10 and got[0]["publisher_id"] == "hot"
    assert 20_000 <= got[0]["est_count"] <= 20_000 + 60
