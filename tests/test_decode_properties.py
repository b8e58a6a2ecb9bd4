"""Property test: payloads written as JSON or single-quoted text decode back to their events."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from viewpulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from viewpulse.sources.messages import decode_messages

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8))
NUMBER = st.one_of(st.none(), st.floats(allow_infinity=False, width=64), st.integers(-10**6, 10**6))
EVENT = st.fixed_dictionaries(
    {},
    optional={
        "clip": TEXT, "country": TEXT, "event_id": TEXT, "publisher_id": TEXT,
        "viewable_time": NUMBER, "timestamp": NUMBER, "extra": st.integers(),
    },
)


def _single_quoted(value) -> str:
    """Python-literal style: single-quoted strings, NaN for not-a-number (no None allowed)."""
    if isinstance(value, list):
        return "[" + ", ".join(_single_quoted(v) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{_single_quoted(k)}: {_single_quoted(v)}" for k, v in value.items()) + "}"
    if isinstance(value, str):
        return "'" + json.dumps(value)[1:-1].replace("'", "\\'").replace('\\"', '"') + "'"
    if value is None:
        return "null"
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return json.dumps(value)


def _expected(event: dict) -> tuple:
    out = []
    for f in EVENT_FIELDS:
        v = event.get(f)
        if f in ("viewable_time", "timestamp") and v is not None:
            v = float(v)
        out.append("NaN" if isinstance(v, float) and math.isnan(v) else v)
    return tuple(out)


def _norm(row) -> tuple:
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(st.lists(EVENT, max_size=5), min_size=1, max_size=6))
def test_payloads_decode_to_their_events(spark, payloads):
    rows = []
    for i, events in enumerate(payloads):
        rows.append((2 * i, "message", "events", json.dumps(events), None))
        rows.append((2 * i + 1, "message", "events", _single_quoted(events), None))
    decoded = decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert decoded.rejects.count() == 0
    got = {}
    for r in decoded.events.collect():
        got.setdefault(r["offset"], []).append((r["position"], _norm(tuple(r[f] for f in EVENT_FIELDS))))
    for i, events in enumerate(payloads):
        want = [_expected(e) for e in events]
        for offset in (2 * i, 2 * i + 1):
            assert [v for _, v in sorted(got.get(offset, []))] == want
