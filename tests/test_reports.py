"""Records round trip and the two layouts of the statistics document on hand-computed events."""

from __future__ import annotations

from viewpulse.operators import ranking as R
from viewpulse.operators import reports as RP
from viewpulse.operators import statistics as S


def _doc_inputs(golden):
    return (
        S.viewable_time_per_publisher(golden),
        S.event_count_per_publisher(golden),
        S.clip_set_per_publisher(golden),
    )


def test_records_round_trip(golden):
    counts = S.country_daynight_counts(golden)
    records = RP.to_records(counts)
    assert records.count() == 1
    back = RP.from_records(records)
    assert back.columns == counts.columns
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in counts.collect())


def test_records_document(golden):
    vt, counts, sets = _doc_inputs(golden)
    doc = RP.statistics_records(vt, counts, sets, S.country_daynight_counts(golden), 2, 1704200000.0)
    rows = doc.collect()
    assert {r["last_update_timestamp"] for r in rows} == {1704200000.0}
    by = {}
    for r in rows:
        by.setdefault(r["section"], []).append(r)
    assert sorted((r["publisher_id"], r["viewable_time"]) for r in by["viewable_time_sum_per_publisher"]) == [
        ("00", 7.0), ("01", 30.0), ("02", 15.5), ("03", 11.0)
    ]
    top = sorted(by["top_n_publisher_by_count"], key=lambda r: r["rank"])
    assert [(r["rank"], r["publisher_id"], r["count"]) for r in top] == [(1, "03", 4), (2, "02", 3)]
    assert {r["publishers"] for r in top} == {"03,02"}
    clips = {r["publisher_id"]: (r["unique_clips"], r["unique_clips_count"]) for r in by["unique_clips_count_per_publisher"]}
    assert clips["03"] == (["0001", "0004", "0005"], 3)
    assert sorted((r["country"], r["daynight"], r["count"]) for r in by["clips_count_per_country_day_night"]) == [
        ("FR", "day", 3), ("IT", "day", 2), ("IT", "night", 2), ("JP", "night", 1), ("US", "night", 2)
    ]


def test_map_document(golden):
    vt, counts, sets = _doc_inputs(golden)
    pivot = S.country_daynight_pivot(S.country_daynight_counts(golden))
    rows = RP.statistics_map_records(vt, counts, sets, pivot, 10, 0.0).collect()
    by = {}
    for r in rows:
        by.setdefault(r["section"], {})[r["key"]] = r
    assert {k: r["viewable_time"] for k, r in by["viewable_time_sum_per_publisher"].items()} == {
        "00": 7.0, "01": 30.0, "02": 15.5, "03": 11.0
    }
    assert by["unique_clips_count_per_publisher"]["01"]["clips"] == "0001,0003"
    assert by["unique_clips_count_per_publisher"]["03"]["unique_clips_count"] == 3
    it = by["clips_count_per_country_day_night"]["IT"]
    assert (it["day"], it["night"]) == (2, 2)
    assert {r["publishers"] for r in by["top_n_publisher_by_count"].values()} == {"03,02,01,00"}


def test_empty_statistics_give_an_empty_leaderboard(spark, golden):
    empty = golden.limit(0)
    rows = RP.statistics_records(
        S.viewable_time_per_publisher(empty), S.event_count_per_publisher(empty),
        S.clip_set_per_publisher(empty), S.country_daynight_counts(empty), 10, 0.0,
    ).collect()
    assert rows == []
    assert RP.leaderboard(R.top_n(S.event_count_per_publisher(empty), 10)).collect()[0][0] == ""
