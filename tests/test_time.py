"""Wall-clock time and the day/night label."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewpulse.functions.time import daynight, epoch_micros, wall_time


def _labels(spark, values, tz="UTC"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, ts double")
    rows = df.select("i", wall_time("ts", tz).alias("w"), daynight("ts", tz).alias("d")).orderBy("i").collect()
    return [(r["w"], r["d"]) for r in rows]


def test_golden_labels_in_utc(spark):
    values = [1704092399, 1704092400, 1704110400, 1704135599, 1704135600, 1704067200, 1704153599]
    got = _labels(spark, [float(v) for v in values])
    assert [d for _, d in got] == ["night", "day", "day", "day", "night", "night", "night"]
    assert got[0][0] == dt.datetime(2024, 1, 1, 6, 59, 59)
    assert got[4][0] == dt.datetime(2024, 1, 1, 19, 0, 0)


def test_rounding_to_the_microsecond_is_half_even_and_exact(spark):
    got = _labels(spark, [1704092399.9999998, 1704135599.999999, 1704135599.9999996, 1704092399.0000004])
    assert got[0] == (dt.datetime(2024, 1, 1, 7, 0, 0), "day")
    assert got[1] == (dt.datetime(2024, 1, 1, 18, 59, 59, 999999), "day")
    assert got[2] == (dt.datetime(2024, 1, 1, 19, 0, 0), "night")
    assert got[3] == (dt.datetime(2024, 1, 1, 6, 59, 59), "night")


def test_exact_ties_round_to_even(spark):
    # 2**-7 s is exactly 7812.5 microseconds: a true tie.
    base = 1704092400.0
    df = spark.createDataFrame([(base + 2**-7,), (base + 3 * 2**-7,)], "ts double")
    got = [r[0] for r in df.select(epoch_micros("ts")).collect()]
    assert got == [1704092400_007812, 1704092400_023438]


def test_missing_times_have_no_label(spark):
    got = _labels(spark, [None, float("nan"), float("inf"), 1e300])
    assert all(w is None and d is None for w, d in got)


def test_times_far_ahead_are_labelled(spark):
    # Seconds beyond year 9999, and a time in milliseconds; Python has no such dates.
    df = spark.createDataFrame([(2.6e11,), (1772323200000.0,), (-2.6e11,)], "ts double")
    for tz in ("UTC", "Europe/Rome"):
        labels = [r[0] for r in df.select(daynight("ts", tz)).collect()]
        assert None not in labels
        if tz == "UTC":
            assert labels == ["day" if 7 <= int(s) % 86400 // 3600 < 19 else "night" for s in (2.6e11, 1772323200000, -2.6e11)]


def test_time_zone_and_daylight_saving(spark):
    # e01 in Rome is 07:59:59, day.
    assert _labels(spark, [1704092399.0], "Europe/Rome")[0] == (dt.datetime(2024, 1, 1, 7, 59, 59), "day")
    # 2026-03-29 switch to summer time at 01:00 UTC: 05:30 UTC is 07:30 local.
    before, after = _labels(spark, [1774762200.0 - 86400, 1774762200.0], "Europe/Rome")
    assert before[1] == "night" and after[1] == "day"


def test_old_events_are_labelled(spark):
    assert _labels(spark, [946713600.0])[0] == (dt.datetime(2000, 1, 1, 8, 0), "day")


def test_session_time_zone_plays_no_part(spark):
    df = spark.createDataFrame([(1704092400.0,)], "ts double")
    results = []
    for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(df.select(F.hour(wall_time("ts")).alias("h"), daynight("ts")).collect()[0])
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert len(set(results)) == 1 and results[0][0] == 7
