"""Decoding channel payloads, rejects, packing events into payloads, and the keyed export."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from payloads import event_rows, same

from viewpulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from viewpulse.sources import tables as TB
from viewpulse.sources.export import keyed_events
from viewpulse.sources.messages import decode_messages, encode_events
from viewpulse.sources.synthetic import synthetic_events


def _brute_force(messages: pd.DataFrame):
    events, rejects = [], []
    for m in messages.itertuples(index=False):
        if m.type != "message":
            continue
        rows = event_rows(int(m.offset), m.data)
        if rows is None:
            rejects.append(int(m.offset))
        else:
            events.extend(rows)
    return events, rejects


def _key(row):
    return (row[0], row[1])


def _check_against_brute_force(spark, messages_df):
    decoded = decode_messages(messages_df)
    got = sorted((tuple(r) for r in decoded.events.select("offset", "position", *EVENT_FIELDS).collect()), key=_key)
    want_events, want_rejects = _brute_force(messages_df.toPandas())
    want = sorted(want_events, key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(a, b) for a, b in zip(g, w)), (g, w)
    assert sorted(r[0] for r in decoded.rejects.collect()) == sorted(want_rejects)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_decoding_matches_a_brute_force_decoder(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    _check_against_brute_force(spark, TB.view_messages(spark, tables_dir))


def test_payload_shapes(spark):
    # Payloads made up for the test, one per shape.
    payloads = [
        "[]",
        "1",
        "null",
        "junk",
        '{"clip": "1"}',
        "[1, 2]",
        "[null]",
        '[{"clip": "1"}, null]',
        '[{"clip": "1"',
        '[{"clip": None}]',
        '[{"clip": "1", "viewable_time": nan}]',
        "[{'clip': '0042', 'country': ' us', 'viewable_time': NaN}]",
        '[{"clip": "it\'s", "timestamp": 1704092400, "extra": [1, {"a": 2}]}]',
        '[{}]',
        ' [{"clip": "x"}] ',
        '[{"clip": "x"}] trailing',
        '[{"clip": "a"}]]',
        '[{"clip": "a"}] [{"clip": "b"}]',
        '[{"clip": "a"}],[{"clip": "b"}]',
        '[{"clip": "a"}]]} [1]',
        '[{"clip": "a"}]],"x":[[]',
        '[{"clip": "a"}]],"payload":[[]',
        '[{"clip": "a"}]],"x":[]} []',
    ]
    rows = [(i, "message", "events", p, None) for i, p in enumerate(payloads)]
    rows.append((99, "subscribe", "events", "1", None))
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    _check_against_brute_force(spark, df)
    decoded = decode_messages(df)
    rejects = {r[0] for r in decoded.rejects.collect()}
    assert rejects == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 15, 16, 17, 18, 19, 20, 21, 22}
    ev = {(r["offset"], r["position"]): r for r in decoded.events.collect()}
    assert ev[(11, 0)]["country"] == " us" and math.isnan(ev[(11, 0)]["viewable_time"])
    assert ev[(12, 0)]["timestamp"] == 1704092400.0 and ev[(12, 0)]["clip"] == "it's"
    assert ev[(13, 0)]["clip"] is None


def test_payloads_are_parsed_once(spark, odd_dir):
    decoded = decode_messages(TB.view_messages(spark, odd_dir))
    for df in decoded:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("from_json") + plan.lower().count("jsontostructs") == 1


def test_packing_round_trips_every_row(spark, odd_dir):
    events = TB.view_events(spark, odd_dir).select(*EVENT_FIELDS)
    packed = encode_events(events.repartition(5), max_events=1000)
    sizes = packed.selectExpr("size(from_json(data, 'array<string>')) AS n").collect()
    assert all(1 <= r[0] <= 1000 for r in sizes)
    assert packed.select("message_id").distinct().count() == packed.count()
    messages = packed.selectExpr("message_id AS offset", "'message' AS type", "'events' AS channel", "data",
                                 "CAST(NULL AS TIMESTAMP) AS received_at")
    decoded = decode_messages(messages)
    assert decoded.rejects.count() == 0
    back = decoded.events.select(*EVENT_FIELDS)
    key = [f"coalesce(cast({c} as string), '<null>') as {c}" for c in EVENT_FIELDS]
    a = back.selectExpr(*key).groupBy(*EVENT_FIELDS).count()
    b = events.selectExpr(*key).groupBy(*EVENT_FIELDS).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert encode_events(events.limit(0)).count() == 0


def test_packed_json_keeps_nulls_and_nan(spark):
    df = spark.createDataFrame([("1", None, "e", "p", float("nan"), None)], "clip string, country string, "
                               "event_id string, publisher_id string, viewable_time double, timestamp double")
    data = encode_events(df).collect()[0]["data"]
    assert '"country":null' in data and "NaN" in data and '"timestamp":null' in data


def test_keyed_export_matches_brute_force(spark, odd_dir):
    events = TB.view_events(spark, odd_dir)
    got = {r["key"]: r["value"] for r in keyed_events(events).collect()}

    def is_nan(v):
        return isinstance(v, float) and math.isnan(v)

    def rank(row):
        ts = row["timestamp"]
        ts_key = (0, 0.0) if ts is None or is_nan(ts) else (1, ts)
        vt = row["viewable_time"]
        vt_key = (0, 0.0) if vt is None else (2, 0.0) if is_nan(vt) else (1, vt)
        text = tuple((0, b"") if row[c] is None else (1, row[c].encode()) for c in ("clip", "country", "publisher_id"))
        return (ts_key, vt_key, text)

    want = {}
    for row in events.collect():
        if row["event_id"] is None:
            continue
        cur = want.get(row["event_id"])
        if cur is None or rank(row) > rank(cur):
            want[row["event_id"]] = row
    assert set(got) == set(want)
    for key, row in want.items():
        value = json.loads(got[key])
        assert list(value) == list(EVENT_FIELDS)
        for f in EVENT_FIELDS:
            assert same(value[f], row[f]), (key, f, value[f], row[f])


def test_synthetic_events_do_not_depend_on_partitioning(spark):
    a = synthetic_events(spark, 2000, seed=7)
    b = synthetic_events(spark, 2000, seed=7).repartition(13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pdf = a.toPandas()
    assert pdf["clip"].str.fullmatch(r"\d{4}").all() and pdf["publisher_id"].str.fullmatch(r"\d{2}").all()
    assert set(pdf["country"]) <= {"IT", "FR", "EN", "US", "CH", "RU", "DE", "NE", "JP"}
    assert pdf["viewable_time"].between(0, 29.9).all() and pdf["event_id"].is_unique
    assert pdf["publisher_id"].nunique() == 100


def test_published_messages_stream_back_into_the_same_events(spark, odd_dir, scratch):
    from viewpulse.sources.messages import publish_messages
    from viewpulse.streaming.jobs import ingest_messages, run_to_end
    from viewpulse.streaming.sources import message_stream
    from viewpulse.sources.epoch_log import EpochLog
    from viewpulse.plans.streams import LANDED_SCHEMA
    from viewpulse.streaming.jobs import REJECTS_SCHEMA

    events = TB.view_events(spark, odd_dir).select(*EVENT_FIELDS)
    landing = f"{scratch}/channel"
    publish_messages(events.where("batch_id < 15"), landing, max_events=500)
    publish_messages(events.where("batch_id >= 15"), landing, max_events=500, offset_base=1 << 62)
    landed = EpochLog(spark, f"{scratch}/events", LANDED_SCHEMA)
    rejects = EpochLog(spark, f"{scratch}/rejects", REJECTS_SCHEMA)
    run_to_end(ingest_messages(message_stream(spark, landing, max_files_per_trigger=2), landed, rejects,
                               f"{scratch}/ckpt"))
    assert rejects.read().count() == 0
    got = landed.read()
    assert got.select("offset", "position").distinct().count() == got.count()
    key = [f"coalesce(cast({c} as string), '<null>') as {c}" for c in EVENT_FIELDS]
    back = landed.read().selectExpr(*key)
    want = events.selectExpr(*key)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_json_events_read_with_the_declared_schema(spark, scratch):
    path = f"{scratch}/events.json"
    with open(path, "w") as f:
        # Event lines made up for the test, in the three shapes a producer may write.
        f.write('{"clip": "0001", "country": "IT", "event_id": "e1", "publisher_id": "07", '
                '"viewable_time": 1.5, "timestamp": 1704092400.5, "extra": 1}\n')
        f.write("{'clip': '0002', 'publisher_id': '07', 'viewable_time': NaN}\n")
        f.write('{"clip": "0003", "publisher_id": "08", "batch_id": 4}\n')
    rows = TB.read_events(spark, path, "json").orderBy("clip").collect()
    assert [r["clip"] for r in rows] == ["0001", "0002", "0003"]
    assert math.isnan(rows[1]["viewable_time"]) and rows[2]["batch_id"] == 4 and rows[0]["batch_id"] is None
