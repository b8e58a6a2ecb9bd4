"""Streaming jobs equal their batch results for any micro-batch split, also across restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from viewpulse.operators import ranking as R
from viewpulse.operators import statistics as S
from viewpulse.plans.incremental import seeded_store
from viewpulse.schema import EVENT_FIELDS, PUBLISHER_ID
from viewpulse.sources import tables as TB
from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.messages import decode_messages
from viewpulse.sources.state import RunningTotalsStore
from viewpulse.sources.versioned import VersionedTable
from viewpulse.streaming import jobs as J
from viewpulse.streaming.sources import event_file_stream, message_stream
from viewpulse.plans.streams import LANDED_SCHEMA


def _land(df, folder, parts, key):
    """Write ``df`` as ``parts`` files split by ``key`` ranges (one file per micro-batch)."""
    df.repartitionByRange(parts, key).write.parquet(folder)
    return folder


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


def _sorted(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landed_messages(spark, odd_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="viewpulse-landing-") + "/messages"
    return _land(TB.view_messages(spark, odd_dir), folder, 7, "offset")


def _events_batch(spark, odd_dir):
    return decode_messages(TB.view_messages(spark, odd_dir)).events


def test_running_statistics_equal_batch_and_survive_restart(spark, odd_dir, landed_messages, scratch):
    store = seeded_store(spark, odd_dir, f"{scratch}/state")
    quarantine = EpochLog(spark, f"{scratch}/quarantine", J.REJECTS_SCHEMA)
    document = VersionedTable(spark, f"{scratch}/document", fmt="json")
    ckpt = f"{scratch}/checkpoint"
    # First run sees only some files; the restart from the same checkpoint sees the rest.
    partial = message_stream(spark, landed_messages, max_files_per_trigger=2, glob="part-0000[0-3]*")
    J.run_to_end(J.running_statistics(partial, store, ckpt, quarantine, document))
    first_epoch = store.read().commit.epoch
    full = message_stream(spark, landed_messages, max_files_per_trigger=3)
    J.run_to_end(J.running_statistics(full, store, ckpt, quarantine, document))
    assert store.read().commit.epoch > first_epoch

    batch = RunningTotalsStore(spark, f"{scratch}/batch")
    seeded = seeded_store(spark, odd_dir, f"{scratch}/batch")
    assert seeded.root == batch.root
    seeded.apply_epoch(_events_batch(spark, odd_dir), 0)
    assert _sorted(store.read().publisher_report()) == _sorted(seeded.read().publisher_report())
    assert _sorted(store.read().country_daynight) == _sorted(seeded.read().country_daynight)
    rejects = decode_messages(TB.view_messages(spark, odd_dir)).rejects
    assert _sorted(quarantine.read()) == _sorted(rejects)
    _check_with_sql(spark, odd_dir, store.read().publisher_report(), scratch)
    doc = document.read()
    top = doc.where("section = 'top_n_publisher_by_count'").orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert doc.where("section = 'viewable_time_sum_per_publisher'").count() == store.read().publisher_totals.count()


def _check_with_sql(spark, odd_dir, report, scratch):
    """Stored totals plus the decoded events, computed by DuckDB from the merge statements."""
    import duckdb

    from viewpulse.plans import declarative_sql as Q

    events_path = f"{scratch}/decoded_events"
    _events_batch(spark, odd_dir).withColumn("batch_id", F.lit(0).cast("bigint")).write.parquet(events_path)
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW view_events AS SELECT * FROM read_parquet('{events_path}/*.parquet')")
    for t in ("prior_publisher_totals", "prior_publisher_clips"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    vt = dict(con.sql(Q.MERGE_VIEWABLE_TIME_SQL).fetchall())
    n = dict(con.sql(Q.MERGE_PUBLISHER_COUNTS_SQL).fetchall())
    clips = {r[0]: r[2] for r in con.sql(Q.MERGE_CLIP_SETS_SQL).fetchall()}
    got = {r[0]: (r[1], r[2], r[3]) for r in report.collect()}
    keys = set(vt) | set(clips)
    assert set(got) == keys
    for k in keys:
        assert got[k] == (vt.get(k, 0.0), n.get(k, 0), clips.get(k, 0)), k


def test_ingest_lands_every_event_once(spark, odd_dir, landed_messages, scratch):
    landed = EpochLog(spark, f"{scratch}/events", LANDED_SCHEMA)
    quarantine = EpochLog(spark, f"{scratch}/quarantine", J.REJECTS_SCHEMA)
    stream = message_stream(spark, landed_messages, max_files_per_trigger=3)
    J.run_to_end(J.ingest_messages(stream, landed, quarantine, f"{scratch}/ckpt"))
    # Re-running from the checkpoint finds nothing new and lands nothing twice.
    J.run_to_end(J.ingest_messages(message_stream(spark, landed_messages), landed, quarantine, f"{scratch}/ckpt"))
    want = decode_messages(TB.view_messages(spark, odd_dir), keep=("offset", "received_at")).events
    got = landed.read()
    assert got.count() == want.count()
    assert got.select("offset", "position").distinct().count() == got.count()
    cols = ["offset", "position", *EVENT_FIELDS]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_event_files_fold_equals_batch(spark, odd_dir, scratch):
    events = TB.view_events(spark, odd_dir)
    folder = _land(events, f"{scratch}/landing", 5, "batch_id")
    store = RunningTotalsStore(spark, f"{scratch}/state")
    J.run_to_end(J.fold_event_files(event_file_stream(spark, folder, 2), store, f"{scratch}/ckpt"))
    got = _sorted(store.read().publisher_report())
    totals = S.publisher_totals(events).select(PUBLISHER_ID, F.col("viewable_time").cast("double"), "count")
    want = _sorted(totals.join(S.clip_count_per_publisher(events), PUBLISHER_ID))
    assert got == want


@pytest.mark.parametrize("files_per_trigger", [2, 4])
def test_native_aggregates_equal_batch(spark, odd_dir, landed_messages, scratch, files_per_trigger):
    events = _events_batch(spark, odd_dir)
    stream_events = decode_messages(message_stream(spark, landed_messages, files_per_trigger)).events
    agg = stream_events.where(F.col(PUBLISHER_ID).isNotNull()).select(PUBLISHER_ID, "clip").dropDuplicates(
        [PUBLISHER_ID, "clip"]
    ).groupBy(PUBLISHER_ID).agg(F.count("clip").alias("unique_clips_count"))
    log = EpochLog(spark, f"{scratch}/updates", J.update_log_schema(agg))
    J.run_to_end(J.aggregate_updates(agg, log, f"{scratch}/ckpt"))
    if files_per_trigger == 2:
        # Update mode: later epochs rewrite only the publishers they touched.
        per_epoch = log.read().groupBy("epoch").count().collect()
        assert len(per_epoch) > 1
    assert _sorted(J.latest_values(log.read(), [PUBLISHER_ID])) == _sorted(S.clip_count_per_publisher(events))

    counts = stream_events.where(F.col(PUBLISHER_ID).isNotNull()).groupBy(PUBLISHER_ID).agg(
        F.count("event_id").alias("count")
    )
    top = VersionedTable(spark, f"{scratch}/top")
    J.run_to_end(J.top_n_updates(counts, top, f"{scratch}/ckpt2", 10))
    assert _sorted(top.read()) == _sorted(R.top_n(S.event_count_per_publisher(events), 10))


def test_latest_message_top_does_not_depend_on_the_split(spark, odd_dir, landed_messages, scratch):
    events = _events_batch(spark, odd_dir).where(F.col(PUBLISHER_ID).isNotNull())
    newest = events.agg(F.max("offset")).collect()[0][0]
    want = _sorted(R.top_n(S.event_count_per_publisher(events.where(F.col("offset") == newest)), 10))
    for n in (2, 4):
        out = VersionedTable(spark, f"{scratch}/out{n}")
        J.run_to_end(J.latest_message_top(message_stream(spark, landed_messages, n), out, f"{scratch}/ckpt{n}"))
        assert _sorted(out.read().select("rank", PUBLISHER_ID, "count")) == want


def test_registered_stream_jobs_equal_batch(spark, odd_dir):
    from viewpulse.operators import sketches as SK
    from viewpulse.plans import streams as ST

    events = _events_batch(spark, odd_dir)
    assert _sorted(ST.streaming_viewable_time(spark, odd_dir)) == _sorted(S.viewable_time_per_publisher(events))
    assert _sorted(ST.streaming_top_publishers(spark, odd_dir)) == _sorted(R.top_n(S.event_count_per_publisher(events), 10))
    assert _sorted(ST.streaming_clip_count(spark, odd_dir)) == _sorted(S.clip_count_per_publisher(events))
    assert _sorted(ST.streaming_clip_sets(spark, odd_dir)) == _sorted(S.clip_set_per_publisher(events))
    assert _sorted(ST.streaming_country_daynight(spark, odd_dir)) == _sorted(S.country_daynight_counts(events))
    approx = {r[0]: r[1] for r in ST.streaming_approx_clip_count(spark, odd_dir).collect()}
    exact = {r[0]: r[1] for r in S.clip_count_per_publisher(events).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - e) <= max(2, 0.25 * e) for k, e in exact.items())
    assert approx == {r[0]: r[1] for r in SK.approx_clip_count_per_publisher(events).collect()}
    landed = ST.message_ingest_stream(spark, odd_dir)
    assert landed.columns == ["offset", "position", "received_at", *EVENT_FIELDS]
    assert _sorted(landed.select("offset", "position", *EVENT_FIELDS)) == _sorted(events)


def test_crash_between_tables_and_marker_then_restart(spark, odd_dir, landed_messages, scratch):
    store = seeded_store(spark, odd_dir, f"{scratch}/state")
    quarantine = EpochLog(spark, f"{scratch}/quarantine", J.REJECTS_SCHEMA)
    ckpt = f"{scratch}/checkpoint"
    real_write = store.tables._log.add
    calls = {"n": 0}

    def crash_on_third_marker(number, record):
        # Simulated failure: the process dies after writing the tables of the
        # third commit but before its marker.
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("simulated crash before the commit marker")
        return real_write(number, record)

    store.tables._log.add = crash_on_third_marker
    with pytest.raises(Exception):
        J.run_to_end(J.running_statistics(message_stream(spark, landed_messages, 3), store, ckpt, quarantine))
    store.tables._log.add = real_write
    J.run_to_end(J.running_statistics(message_stream(spark, landed_messages, 3), store, ckpt, quarantine))
    _check_with_sql(spark, odd_dir, store.read().publisher_report(), scratch)
    rejects = decode_messages(TB.view_messages(spark, odd_dir)).rejects
    assert _sorted(quarantine.read()) == _sorted(rejects)
