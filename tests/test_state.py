"""Versioned running totals: incremental folds, replays, resets and crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import statistics as S
from viewpulse.sources import tables as TB
from viewpulse.sources.segments import ChangedMeanwhile
from viewpulse.sources.state import RunningTotalsStore


def _report(state):
    return sorted(tuple(r) for r in state.publisher_report().collect())


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _applied(store):
    return sorted(r["batch_id"] for r in store.read().applied_batches.collect())


def _one_shot(events):
    totals = S.publisher_totals(events).select(
        "publisher_id", F.col("viewable_time").cast("double").alias("viewable_time"), "count"
    )
    clips = S.clip_count_per_publisher(events)
    return sorted(tuple(r) for r in totals.join(clips, "publisher_id").collect())


def test_batches_one_at_a_time_equal_one_shot(spark, sf001, scratch):
    events = TB.view_events(spark, sf001).where("batch_id < 6")
    store = RunningTotalsStore(spark, f"{scratch}/state")
    for b in (3, 0, 5, 1, 4, 2):
        assert store.apply_batches(events.where(F.col("batch_id") == b)) is not None
    assert _report(store.read()) == _one_shot(events)
    assert _applied(store) == [0, 1, 2, 3, 4, 5] and store.read().commit.last_batch_id == 5
    country = sorted(tuple(r) for r in store.read().country_daynight.collect())
    assert country == sorted(tuple(r) for r in S.country_daynight_counts(events).collect())


def test_replayed_batches_change_nothing(spark, sf001, scratch):
    events = TB.view_events(spark, sf001).where("batch_id < 4")
    store = RunningTotalsStore(spark, f"{scratch}/state")
    store.apply_batches(events)
    first = store.read()
    version = first.commit.version
    assert store.apply_batches(events) is None
    assert store.apply_batches(events.where("batch_id = 2")) is None
    assert store.read().commit.version == version
    assert _report(store.read()) == _report(first) == _one_shot(events)


def test_seeded_store_skips_logged_batches(spark, sf001, scratch):
    from viewpulse.plans.incremental import seeded_store

    store = seeded_store(spark, sf001, f"{scratch}/state")
    logged = {r[0] for r in TB.applied_batches(spark, sf001).collect()}
    pending = store.pending(TB.view_events(spark, sf001))
    assert {r[0] for r in pending.select("batch_id").distinct().collect()}.isdisjoint(logged)


def test_reset_then_later_batches_start_from_zero(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store = RunningTotalsStore(spark, f"{scratch}/state")
    store.apply_batches(events.where("batch_id <= 10"))
    store.reset()
    after = store.read()
    assert after.publisher_totals.count() == 0 and after.publisher_clips.count() == 0
    assert after.country_daynight.count() == 0 and after.commit.skip_through == 10
    assert store.apply_batches(events.where("batch_id <= 10")) is None
    assert store.apply_batches(events.where("batch_id = 3")) is None
    store.apply_batches(events)
    assert _report(store.read()) == _one_shot(events.where("batch_id > 10"))


def test_crash_before_the_marker_is_invisible(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store = RunningTotalsStore(spark, f"{scratch}/state")
    store.apply_batches(events.where("batch_id = 0"))
    before = _report(store.read())
    # A writer that dies after writing its tables but before its marker.
    store.tables.write({"activity": store.read().activity})
    assert _report(store.read()) == before
    store.apply_batches(events.where("batch_id = 1"))
    assert _report(store.read()) == _one_shot(events.where("batch_id <= 1"))


def test_epoch_replays_change_nothing(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store = RunningTotalsStore(spark, f"{scratch}/state")
    store.apply_epoch(events.where("batch_id < 15"), 0)
    store.apply_epoch(events.where("batch_id >= 15"), 1)
    assert store.apply_epoch(events.where("batch_id >= 15"), 1) is None
    assert _report(store.read()) == _one_shot(events)


def test_segments_append_and_merge(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store = RunningTotalsStore(spark, f"{scratch}/state", most_segments=2)
    levels = []
    for b in range(7):
        store.apply_batches(events.where(F.col("batch_id") == b))
        levels.append(sorted((level for _, level in store.read().at.segments["activity"]), reverse=True))
        pairs = store.read().publisher_clips
        assert pairs.count() == pairs.distinct().count()
    assert levels == [[0], [1], [1, 0], [2], [2, 0], [2, 1], [2, 1, 0]]
    assert _report(store.read()) == _one_shot(events.where("batch_id < 7"))
    store.tables.compact()
    assert all(len(segments) == 1 for segments in store.read().at.segments.values())
    assert _report(store.read()) == _one_shot(events.where("batch_id < 7")) and _applied(store) == list(range(7))


def test_a_withdrawn_batch_leaves_nothing_and_can_come_again(spark, odd_dir, scratch):
    events = TB.view_events(spark, odd_dir).where("batch_id < 5")
    store = RunningTotalsStore(spark, f"{scratch}/state", most_segments=2)
    store.apply_batches(events, one_commit_per_batch=True)
    everything, countries = _report(store.read()), _rows(store.read().country_daynight)
    store.withdraw(2)
    rest = events.where("batch_id <> 2")
    assert _report(store.read()) == _one_shot(rest) and _applied(store) == [0, 1, 3, 4]
    assert _rows(store.read().country_daynight) == _rows(S.country_daynight_counts(rest))
    assert store.withdraw(2) is None and store.withdraw(77) is None
    store.apply_batches(events)
    assert _report(store.read()) == everything and _rows(store.read().country_daynight) == countries
    store.withdraw(4)
    assert store.read().commit.last_batch_id == 3
    store.reset()
    assert store.withdraw(3) is None and store.read().publisher_totals.count() == 0
    store.apply_batches(events)
    assert _applied(store) == [0, 1, 2, 3, 4] and _report(store.read()) == _one_shot(events.where("batch_id = 4"))


def test_a_writer_that_was_overtaken_changes_nothing(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store, other = (RunningTotalsStore(spark, f"{scratch}/state") for _ in range(2))
    write = store.tables.write

    def overtaken(*args):
        store.tables.write = write
        other.apply_batches(events.where("batch_id = 1"))
        return write(*args)

    store.tables.write = overtaken
    with pytest.raises(ChangedMeanwhile):
        store.apply_batches(events.where("batch_id = 0"))
    assert _applied(store) == [1] and _report(store.read()) == _one_shot(events.where("batch_id = 1"))


def test_one_commit_per_batch_equals_one_commit(spark, sf001, scratch):
    events = TB.view_events(spark, sf001).where("batch_id < 5")
    per_batch = RunningTotalsStore(spark, f"{scratch}/a")
    last = per_batch.apply_batches(events, one_commit_per_batch=True)
    assert last.version == 4 and last.last_batch_id == 4
    together = RunningTotalsStore(spark, f"{scratch}/b")
    assert together.apply_batches(events).version == 0
    assert _applied(per_batch) == _applied(together) == [0, 1, 2, 3, 4]
    assert _report(per_batch.read()) == _report(together.read()) == _one_shot(events)


def test_empty_epochs_commit_nothing(spark, sf001, scratch):
    events = TB.view_events(spark, sf001)
    store = RunningTotalsStore(spark, f"{scratch}/state")
    store.apply_epoch(events.where("batch_id = 0"), 0)
    version = store.read().commit.version
    assert store.apply_epoch(events.limit(0), 1) is None
    assert store.read().commit.version == version
    store.apply_epoch(events.where("batch_id = 1"), 2)
    assert _report(store.read()) == _one_shot(events.where("batch_id <= 1"))
