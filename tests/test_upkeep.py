"""Keeping the totals and the landed events over years: exports of changes, takeover, compaction."""

from __future__ import annotations

import pytest
from events import make_events
from pyspark.sql import functions as F

from viewpulse.plans.incremental import take_over_statistics
from viewpulse.schema import MESSAGE_SCHEMA
from viewpulse.sources.changes import ChangedStatistics
from viewpulse.sources.corrections import CorrectedTotalsStore
from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.storage import CommitLog, Folder
from viewpulse.sources.tables import view_events
from viewpulse.sources.takeover import document_records


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_exports_of_changes_add_up_to_the_totals(spark, scratch):
    store = RunningTotalsStore(spark, f"{scratch}/state", most_segments=3)
    export = ChangedStatistics(store, f"{scratch}/export")
    day = 43200.0
    batches = [
        [("a", "p", "c1", "IT", 1.0, day), ("b", "q", "c1", "FR", 2.0, 0.0)],
        [("c", "p", "c1", "IT", None, None)],
        [("d", "r", None, "US", 3.0, day), (None, "q", "c1", "IT", 0.0, None)],
    ]
    changed = [["p", "q"], ["p"], ["r"]]  # the last event of "q" alters none of its values
    for number, (rows, publishers) in enumerate(zip(batches, changed, strict=True)):
        store.apply_batches(make_events(spark, [(number, *r) for r in rows]))
        if number == 1:  # an export that dies before its commit is made again
            commit, export.tables.commit = export.tables.commit, lambda *_, **__: 1 / 0
            with pytest.raises(ZeroDivisionError):
                export.send()
            export.tables.commit = commit
        export.send()
        assert [r[0] for r in _rows(export.last("publishers"))] == publishers
        assert _rows(export.read("publishers")) == _rows(store.read().publisher_report())
    assert _rows(export.read("countries")) == [("FR", 0, 1), ("IT", 1, 0), ("US", 1, 0)]
    assert _rows(export.read("leaderboard")) == [("top publishers", "p,q,r")]
    version = export.tables.snapshot().version
    export.send()
    assert export.tables.snapshot().version == version
    store.withdraw(2)
    export.send()
    assert _rows(export.last("publishers")) == [("r", None, None, None)]
    assert _rows(export.read("publishers")) == _rows(store.read().publisher_report())


def test_corrections_by_batch_equal_the_last_deliveries(spark, odd_dir, scratch):
    events = view_events(spark, odd_dir).where("batch_id < 6")
    # A later batch delivers events again, some of them with another publisher or clip.
    again = events.where("batch_id < 3").withColumns({"batch_id": F.col("batch_id") + 3, "publisher_id": F.when(F.crc32("event_id") % 3 == 0, F.col("publisher_id")).otherwise("moved")})
    events = events.unionByName(again).persist()
    whole, store = (CorrectedTotalsStore(spark, f"{scratch}/{name}") for name in ("whole", "by_batch"))
    whole.apply_batches(events)
    for batch in (4, 0, 3, 5, 1, 2):
        store.apply_batches(events.where(F.col("batch_id") == batch))
    assert _rows(store.read().publisher_report()) == _rows(whole.read().publisher_report())
    assert _rows(store.read().country_daynight) == _rows(whole.read().country_daynight)
    before = _rows(store.read().publisher_report())
    assert store.apply_batches(events) is None
    store.apply_batches(events.where("batch_id = 5 and event_id is not null").withColumn("batch_id", F.lit(9).cast("long")))
    assert _rows(store.read().publisher_report()) == before


# A statistics document made up for the test.
DOCUMENT = """{'statistics': {
 'viewable_time_sum_per_publisher': [{'publisher_id': 'p', 'viewable_time': 1.5}, {'publisher_id': 'q', 'viewable_time': nan}],
 'top_n_publisher_by_count': {'data': [{'publisher_id': 'p', 'count': 9}], 'publishers': 'p'},
 'unique_clips_count_per_publisher': [{'publisher_id': 'p', 'unique_clips': {'c1', 'c2'}, 'unique_clips_count': 7}, {'publisher_id': 'é', 'unique_clips': set()}],
 'clips_count_per_country_day_night': [{'country': 'IT', 'daynight': 'day', 'count': 3.0}]}, 'last_update_timestamp': 1.0}"""


def test_totals_start_from_a_document_in_python_notation(spark, scratch):
    make_events(spark, [(0, "a", "p", "c2", "IT", 1.0, 43200.0), (0, "b", "p", "c3", "IT", 1.0, 43200.0)]).write.parquet(f"{scratch}/view_events.parquet")
    for name, text in (("good", DOCUMENT), ("damaged", DOCUMENT[:-40]), ("odd", "{'statistics': {'viewable_time_sum_per_publisher': [{'publisher_id': 5, 'viewable_time': 1}]}}")):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
    got = take_over_statistics(spark, scratch, f"{scratch}/good", f"{scratch}/state")
    assert _rows(got) == [("p", 3.5, 2, 3), ("q", 0.0, 0, 0), ("é", 0.0, 0, 0)]
    assert _rows(RunningTotalsStore(spark, f"{scratch}/state").read().country_daynight) == [("IT", "day", 5)]
    for name in ("damaged", "odd"):
        with pytest.raises(Exception, match="document is damaged"):
            take_over_statistics(spark, scratch, f"{scratch}/{name}", f"{scratch}/state-{name}")
        assert RunningTotalsStore(spark, f"{scratch}/state-{name}").last_commit() is None
    assert _rows(take_over_statistics(spark, scratch, f"{scratch}/none", f"{scratch}/fresh")) == [("p", 2.0, 2, 2)]


@pytest.mark.parametrize("text", ["[]", "open('x')", "{'statistics': [1]}", "{'statistics': {'unique_clips_count_per_publisher': [{'publisher_id': 'p', 'unique_clips': 'c1'}]}}"])
def test_other_documents_are_refused(text):
    with pytest.raises((ValueError, TypeError, AttributeError)):
        list(document_records(text))


def test_the_newest_commit_is_found_among_many_with_few_names(spark, scratch, monkeypatch):
    log = CommitLog(spark, f"{scratch}/commits")
    assert log.newest() == -1
    for number in (0, 1, 99, 100, 9_999, 10_000, 3_153_600):
        assert log.add(number, {"n": number}) and not log.add(number, {})
    Folder(spark, f"{scratch}/commits")._fs.mkdirs(log._folder._p("00/03/15/37"))  # left by a writer that died
    listed, names = [], Folder.names
    monkeypatch.setattr(Folder, "names", lambda *a: listed.append(found := names(*a)) or found)
    found = CommitLog(spark, f"{scratch}/commits")
    assert found.read(found.newest()) == {"n": 3_153_600}
    assert sum(map(len, listed)) < 20
    assert found.add(3_153_601, {}) and found.newest() == log.newest() == 3_153_601


def test_landed_epochs_stay_few_segments_and_compaction_changes_no_row(spark, scratch):
    log = EpochLog(spark, scratch, MESSAGE_SCHEMA, most_segments=3)

    def landed(n):
        return spark.createDataFrame([(n, "message", "events", "same", None)], MESSAGE_SCHEMA).coalesce(1)

    for epoch in range(10):
        log.write(landed(epoch // 2), epoch, "stream")
        log.write(landed(77), epoch, "stream")  # a replay
    log.append(landed(5), "recovery")
    rows = [0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5]
    assert len(log.tables.snapshot().segments["rows"]) == 2  # 9 epochs in one, and the last
    assert [r[0] for r in _rows(log.read())] == rows
    before = log.tables.snapshot()
    log.compact()
    assert [r[0] for r in _rows(log.read())] == [r[0] for r in _rows(log.tables.read("rows", "from-recovery", at=before))] == rows
    version = log.tables.snapshot().version
    log.compact()
    assert log.tables.snapshot().version == version
    log.write(landed(6), 10, "stream")
    assert [r[0] for r in _rows(log.read())] == [*rows, 6] and [r[0] for r in _rows(log.read("recovery"))] == [5]
