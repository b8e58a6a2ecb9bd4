"""The per-publisher and per-country statistics on hand-computed events and edge cases."""

from __future__ import annotations

from decimal import Decimal

from events import make_events

from viewpulse.operators import history as H
from viewpulse.operators import ranking as R
from viewpulse.operators import reports as RP
from viewpulse.operators import statistics as S


def _as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_golden_publisher_statistics(golden):
    vt = _as_dict(S.viewable_time_per_publisher(golden), "publisher_id", "viewable_time")
    assert vt == {"00": (7.0,), "01": (30.0,), "02": (15.5,), "03": (11.0,)}
    counts = _as_dict(S.event_count_per_publisher(golden), "publisher_id", "count")
    assert counts == {"00": (1,), "01": (2,), "02": (3,), "03": (4,)}
    sets = _as_dict(S.clip_set_per_publisher(golden), "publisher_id", "unique_clips")
    assert sets == {"00": (["0002"],), "01": (["0001", "0003"],), "02": (["0001", "0002"],),
                    "03": (["0001", "0004", "0005"],)}
    n = _as_dict(S.clip_count_per_publisher(golden), "publisher_id", "unique_clips_count")
    assert n == {"00": (1,), "01": (2,), "02": (2,), "03": (3,)}


def test_golden_country_statistics(golden):
    counts = S.country_daynight_counts(golden)
    assert sorted(tuple(r) for r in counts.collect()) == [
        ("FR", "day", 3), ("IT", "day", 2), ("IT", "night", 2), ("JP", "night", 1), ("US", "night", 2)
    ]
    pivot = sorted(tuple(r) for r in S.country_daynight_pivot(counts).collect())
    assert pivot == [("FR", 3, 0), ("IT", 2, 2), ("JP", 0, 1), ("US", 0, 2)]


def test_golden_top_n_and_leaderboards(golden):
    counts = S.event_count_per_publisher(golden)
    top = [tuple(r) for r in R.top_n(counts, 2).collect()]
    assert top == [(1, "03", 4), (2, "02", 3)]
    assert RP.leaderboard(R.top_n(counts, 2)).collect()[0][0] == "03,02"
    assert R.top_n(counts, 0).count() == 0
    per_batch = [tuple(r) for r in H.top_publishers_per_batch(golden, 2).orderBy("batch_id", "rank").collect()]
    assert per_batch == [(0, 1, "02", 3), (0, 2, "01", 2), (1, 1, "03", 3), (1, 2, "00", 1)]
    history = {r[0]: r[1] for r in H.leaderboard_history(golden, 2).collect()}
    assert history == {0: "02,01", 1: "03,02"}


def test_negative_n_is_an_error(golden):
    import pytest

    with pytest.raises(ValueError):
        R.top_n(S.event_count_per_publisher(golden), -1)


def test_edge_cases(spark):
    rows = [
        (0, "a", None, "0001", "IT", 1.0, 1704110400.0),       # null publisher: out of A1-A4, in A5
        (0, "b", "p1", "0001", None, 2.0, 1704110400.0),       # null country: out of A5 only
        (0, "c", "p1", "0002", "IT", float("nan"), None),       # NaN time and value
        (0, None, "p1", None, "IT", None, float("nan")),        # null event id and clip
        (0, "d", "p2", None, "FR", None, 1704110400.0),         # publisher with no clip and no value
        (0, "d", "p2", None, "FR", None, 1704110400.0),         # the same event again
        (1, "e", "P1", "0001", "it", -3.5, 1704110400.0),       # case makes a different key
        (1, "f", " p1", "01", " IT", 90000.0, 1704110400.0),    # padding too
    ]
    ev = make_events(spark, rows)
    vt = _as_dict(S.viewable_time_per_publisher(ev), "publisher_id", "viewable_time")
    assert vt == {"p1": (2.0,), "p2": (0.0,), "P1": (-3.5,), " p1": (90000.0,)}
    counts = _as_dict(S.event_count_per_publisher(ev), "publisher_id", "count")
    assert counts == {"p1": (2,), "p2": (2,), "P1": (1,), " p1": (1,)}
    sets = _as_dict(S.clip_set_per_publisher(ev), "publisher_id", "unique_clips")
    assert sets["p2"] == ([],) and sets["p1"] == (["0001", "0002"],)
    pairs = sorted((r[0], r[1]) for r in S.publisher_clip_pairs(ev).collect())
    assert ("p2", None) in pairs and ("p1", None) not in pairs
    country = sorted(tuple(r) for r in S.country_daynight_counts(ev).collect())
    assert country == [(" IT", "day", 1), ("FR", "day", 2), ("IT", "day", 1), ("it", "day", 1)]


def test_ties_break_on_the_lower_publisher_id(spark):
    rows = [(0, f"e{i}", pub, "0001", "IT", 1.0, 1704110400.0) for i, pub in enumerate(["b", "a", "c", "a", "b"])]
    top = [tuple(r) for r in R.top_n(S.event_count_per_publisher(make_events(spark, rows)), 3).collect()]
    assert top == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_exact_sums_do_not_depend_on_the_split(spark):
    values = [0.1, 0.2, 0.3, 1e-6, 29.9, 12345.678901] * 50
    rows = [(i % 7, f"e{i}", "p", "0001", "IT", v, 1704110400.0) for i, v in enumerate(values)]
    ev = make_events(spark, rows)
    whole = S.viewable_time_per_publisher(ev).collect()[0][1]
    exact = sum(Decimal(repr(v)).quantize(Decimal("0.000001")) for v in values)
    assert whole == float(exact) == 618808.9451
    for parts in (1, 3, 13):
        again = S.viewable_time_per_publisher(ev.repartition(parts)).collect()[0][1]
        assert again == whole


def test_very_large_viewable_times_count_as_they_are(spark):
    values = [1e12, 5e15, 0.5, float("inf"), float("-inf"), float("nan"), None]
    events = make_events(spark, [(0, f"e{i}", "p", "c", "IT", v, 0.0) for i, v in enumerate(values)])
    assert [r["viewable_time"] for r in S.viewable_time_per_publisher(events).collect()] == [5e15 + 1e12 + 0.5]


def test_global_rank_is_a_dense_order(spark):
    df = spark.range(5000).selectExpr("cast(id % 97 as bigint) as count", "format_string('p%05d', id) as publisher_id")
    ranked = R.global_rank(df.repartition(7), R.ranking_order()).toPandas()
    expected = ranked.sort_values(["count", "publisher_id"], ascending=[False, True]).reset_index(drop=True)
    assert list(expected["rank"]) == list(range(1, 5001))


def test_row_wise_set_merge_equals_pair_merge(spark, odd_dir):
    from viewpulse.operators import merge as M
    from viewpulse.plans import incremental as I
    from viewpulse.sources import tables as TB

    stored = TB.prior_publisher_clips(spark, odd_dir)
    new = S.clip_set_per_publisher(TB.view_events(spark, odd_dir))
    got = M.merge_clip_set_tables(stored, new)
    want = I.merge_clip_sets(spark, odd_dir)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sorted_set_union_treats_null_as_empty(spark):
    from viewpulse.functions.sets import sorted_set_union

    df = spark.createDataFrame([(["b", None, "a"], None, ["c", "a"])], "x array<string>, y array<string>, z array<string>")
    assert df.select(sorted_set_union("x", "y", "z")).collect()[0][0] == ["a", "b", "c"]
    assert df.select(sorted_set_union("y")).collect()[0][0] == []


def test_label_daynight_adds_the_label(golden):
    labelled = S.label_daynight(golden).orderBy("event_id").select("event_id", "daynight").collect()
    assert [r["daynight"] for r in labelled] == [
        "night", "day", "day", "day", "night", "night", "day", "night", "night", "day"
    ]
