"""An independent, slow decoder of channel payloads used as a brute-force check.

It accepts JSON arrays of objects where strings may also be single-quoted and
numbers may be ``NaN``/``Infinity``; anything else is a reject.
"""

from __future__ import annotations

import json
import math

FIELDS = ("clip", "country", "event_id", "publisher_id", "viewable_time", "timestamp")
TEXT_FIELDS = FIELDS[:4]


def _single_to_double_quotes(text: str) -> str:
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            out.append(text[i : j + 1])
            i = j + 1
        elif ch == "'":
            j, buf = i + 1, []
            while j < n and text[j] != "'":
                if text[j] == "\\" and j + 1 < n:
                    nxt = text[j + 1]
                    buf.append("'" if nxt == "'" else "\\" + nxt)
                    j += 2
                else:
                    buf.append('\\"' if text[j] == '"' else text[j])
                    j += 1
            if j >= n:
                raise ValueError("unterminated string")
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def decode(data: str):
    """The list of event dicts of a payload, or None for a reject."""
    try:
        value = json.loads(_single_to_double_quotes(data))
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None
    return value


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity", "+Infinity"):
        return float(v.replace("+", ""))
    return None


def event_rows(offset: int, data: str):
    """``(offset, position, clip, country, event_id, publisher_id, viewable_time, timestamp)`` tuples."""
    events = decode(data)
    if events is None:
        return None
    rows = []
    for pos, e in enumerate(events):
        rows.append(
            (offset, pos, *[_text(e.get(f)) for f in TEXT_FIELDS], _number(e.get("viewable_time")), _number(e.get("timestamp")))
        )
    return rows


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
