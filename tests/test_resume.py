"""Streaming jobs continue in their folder, refuse foreign state and leave no stale document."""

from __future__ import annotations

import inspect

import pytest
from events import make_events

from viewpulse.plans import incremental, streams
from viewpulse.schema import MESSAGE_SCHEMA
from viewpulse.sources import tables as TB
from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.versioned import VersionedTable
from viewpulse.streaming import jobs as J
from viewpulse.streaming.sources import message_stream

STREAMS = [name for name, f in vars(streams).items() if inspect.isfunction(f) and "trigger" in inspect.signature(f).parameters and name[0] != "_"]


def _rows(df):
    return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", STREAMS)
def test_second_call_on_one_folder_reads_what_is_new(spark, odd_dir, scratch, name):
    tables = f"{scratch}/tables"
    for table in ("prior_publisher_totals", "prior_publisher_clips", "prior_country_daynight", "applied_batches"):
        TB.read_table(spark, odd_dir, table).write.parquet(TB.table_path(tables, table))
    job, sources = getattr(streams, name), {"view_messages": "offset % 2", "view_events": "batch_id % 2"}
    for half in (0, 1):
        for table, part in sources.items():
            TB.read_table(spark, odd_dir, table).where(f"{part} = {half}").coalesce(1).write.mode("append").parquet(TB.table_path(tables, table))
        got = job(spark, tables, root=f"{scratch}/job")
    if "approx" in name:  # an estimate may depend a little on the order of events
        whole = dict(_rows(job(spark, odd_dir)))
        assert all(abs(n - whole.pop(publisher)) <= 1 + 0.05 * n for publisher, n in _rows(got)) and not whole
    else:
        assert _rows(got) == _rows(job(spark, odd_dir))


def _land(spark, folder, offset, data):
    spark.createDataFrame([(offset, "message", "events", data, None)], MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def _run(spark, scratch, checkpoint, document=None, takeover=False, folder="messages"):
    store = RunningTotalsStore(spark, f"{scratch}/state")
    quarantine = EpochLog(spark, f"{scratch}/quarantine", J.REJECTS_SCHEMA)
    messages = message_stream(spark, f"{scratch}/{folder}")
    J.run_to_end(J.running_statistics(messages, store, f"{scratch}/{checkpoint}", quarantine, document, takeover=takeover))
    return store


def test_state_of_another_checkpoint_is_refused_or_taken_over(spark, scratch):
    # Payloads made up for the test; one of each pair is a reject.
    for folder, publisher in (("first", "a"), ("second", "b")):
        _land(spark, f"{scratch}/{folder}", 1, f'[{{"publisher_id": "{publisher}", "event_id": "1"}}]')
        _land(spark, f"{scratch}/{folder}", 2, f"junk {publisher}")
    _run(spark, scratch, "checkpoint-1", folder="first")
    with pytest.raises(Exception, match="another checkpoint"):
        _run(spark, scratch, "checkpoint-2", folder="second")
    store = _run(spark, scratch, "checkpoint-2", folder="second", takeover=True)
    assert {r["publisher_id"]: r["count"] for r in store.read().publisher_totals.collect()} == {"a": 1, "b": 1}
    landed = EpochLog(spark, f"{scratch}/quarantine", J.REJECTS_SCHEMA).read()
    assert sorted(r["data"] for r in landed.collect()) == ["junk a", "junk b"]


def test_document_follows_a_crash_after_the_commit(spark, scratch):
    _land(spark, f"{scratch}/messages", 1, '[{"publisher_id": "no clips", "event_id": "1"}]')
    document = VersionedTable(spark, f"{scratch}/document", fmt="json")
    write = document.write

    def crash(*_):
        raise RuntimeError("simulated crash before the document")

    document.write = crash
    with pytest.raises(Exception, match="simulated crash"):
        _run(spark, scratch, "checkpoint", document)
    document.write = write
    _run(spark, scratch, "checkpoint", document)
    rows = document.read().collect()
    sets = [r for r in rows if r["publisher_id"] == "no clips" and "clip" in r["section"]]
    assert sets and all(r["unique_clips"] == [] for r in sets)


def test_refold_after_reset_equals_later_batches_alone(spark, odd_dir):
    last = max(r[0] for r in TB.applied_batches(spark, odd_dir).select("batch_id").collect())
    store = RunningTotalsStore(spark, streams.run_folder(spark, "test_refold"))
    store.apply_batches(TB.view_events(spark, odd_dir).where(f"batch_id > {last}"))
    assert _rows(incremental.running_totals_after_reset_and_refold(spark, odd_dir)) == _rows(store.read().publisher_report())


def test_corrections_and_audit_on_made_up_events(spark, scratch):
    events = make_events(spark, [(0, "e1", "p", "c1", "IT", 1.0, 5.0), (1, "e1", "q", "c2", "IT", 2.0, 1.0), (1, "e1", "q", "c2", "IT", 2.0, 1.0), (0, None, "p", "c3", "IT", 4.0, 1.0), (2, "e2", "p", None, "IT", None, 1.0)])
    events.write.parquet(f"{scratch}/view_events.parquet")
    assert _rows(incremental.publisher_statistics_with_corrections(spark, scratch)) == [("p", 4.0, 1, 1), ("q", 2.0, 1, 1)]
    spark.createDataFrame([("p", 9.0, 1), ("old", None, None)], "publisher_id string, viewable_time double, count long").write.parquet(f"{scratch}/prior_publisher_totals.parquet")
    spark.createDataFrame([("p", ["c1"], 7), ("q", None, None)], "publisher_id string, unique_clips array<string>, unique_clips_count long").write.parquet(f"{scratch}/prior_publisher_clips.parquet")
    spark.createDataFrame([(0, None, "UTC"), (0, None, "UTC")], "batch_id long, committed_at timestamp, tz string").write.parquet(f"{scratch}/applied_batches.parquet")
    assert _rows(incremental.audit_stored_totals(spark, scratch)) == [("old", 0, 0, 0, False), ("p", 1, 1, 1, True), ("q", 0, 0, 0, False)]
