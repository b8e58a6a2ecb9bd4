"""Recovering payloads in Python notation, and compaction of update logs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from viewpulse.plans import streams
from viewpulse.schema import MESSAGE_SCHEMA
from viewpulse.sources import tables as TB
from viewpulse.sources.recovery import parse_python_events
from viewpulse.streaming.update_log import UpdateLog

# Payloads made up for the test.
PAYLOADS = {
    1: "[{'publisher_id': 'None', 'clip': None, 'viewable_time': nan, 'timestamp': 7}, {'event_id': 'e2', 'viewable_time': -inf, 'country': 5, 'other': [1]}]",
    2: '[{"publisher_id": "json", "event_id": "e3"}]',
    3: "junk",
    4: "[{'publisher_id': None}",
    5: "[None]",
    6: "[{'publisher_id': __import__('os').getcwd()}]",
    7: "42",
    8: f"[{{'clip': None, 'timestamp': {10**400}}}]",
}


def _land(spark, tables, payloads):
    rows = [(offset, "message", "events", data, None) for offset, data in payloads.items()]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(TB.table_path(tables, "view_messages"))


def _plain(df):
    return sorted(tuple("NaN" if v != v else v for v in r) for r in df.select("offset", "position", "publisher_id", "event_id", "viewable_time", "timestamp").collect())


def test_python_payloads_are_recovered_once(spark, scratch):
    tables, root = f"{scratch}/tables", f"{scratch}/job"
    _land(spark, tables, PAYLOADS)
    expected = [(1, 0, "None", None, "NaN", 7.0), (1, 1, None, "e2", -math.inf, None), (8, 0, None, None, None, math.inf)]
    assert _plain(streams.recover_rejected_messages(spark, tables, root)) == expected
    _land(spark, tables, {9: "[{'event_id': None}]", 10: "[{'event_id': None, 'clip': 'é'}, {}]"})
    later = [(9, 0, None, None, None, None), (10, 0, None, None, None, None), (10, 1, None, None, None, None)]
    assert _plain(streams.recover_rejected_messages(spark, tables, root)) == expected + later
    landed = streams.message_ingest_stream(spark, tables, root)
    assert sorted(r["offset"] for r in landed.collect()) == [1, 1, 2, 8, 9, 10, 10]


@pytest.mark.parametrize("data", ["", "[", "{}", "[1]", "[{}] [{}]", "({},)", "[{'a': b}]", "[{[]: 1}]", "(" * 5000, "\0", "-nan"])
def test_other_texts_hold_no_events(data):
    assert parse_python_events(data) == []


def test_update_log_reads_the_same_before_and_after_compaction(spark, scratch):
    def changed(rows):
        return spark.createDataFrame(rows, "key string, n long")

    log = UpdateLog(spark, scratch, changed([]), ["key"], most_segments=3)
    now = {}
    for epoch in range(8):
        rows = {"all": epoch, f"key {epoch % 5}": epoch, None: -epoch}
        now |= rows
        log.write(changed(list(rows.items())).withColumn("epoch", F.lit(epoch).cast("long")), epoch, "stream")
        assert {r["key"]: r["n"] for r in log.read().collect()} == now
        levels = [level for _, level in log.log.tables.snapshot().segments["rows"]]
        assert all(levels.count(level) < 3 for level in levels)
