"""Events of rejected payloads that are written in Python notation instead of JSON.

Some publishers send the text of a Python list, with ``None`` and ``nan``.  Such
a payload is read as a literal; it is never executed.  It counts if the whole
text is a list of dicts.  Missing keys and ``None`` are null, integers become
doubles, and a value of any other type than its field's is null.  Characters
that UTF-8 cannot hold become question marks.
"""

from __future__ import annotations

import ast
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from viewpulse.schema import EVENT_FIELDS, TIMESTAMP, VIEWABLE_TIME

_NUMBERS = (VIEWABLE_TIME, TIMESTAMP)


class _NumberNames(ast.NodeTransformer):
    """Reads the names ``nan`` and ``inf`` as numbers; any other name makes the text no literal."""

    def visit_Name(self, node: ast.Name) -> ast.AST:
        return ast.Constant(float(node.id)) if node.id in ("nan", "inf") else node


def python_literal(text: str) -> object:
    """The value of a text in Python notation, which is never executed."""
    return ast.literal_eval(_NumberNames().visit(ast.parse(text.strip(), mode="eval")))


def parse_python_events(data: str) -> list[dict]:
    """The dicts of a payload, or none if it is not a list of dicts in Python notation."""
    try:
        value = python_literal(data)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return []
    return value if isinstance(value, list) and all(isinstance(v, dict) for v in value) else []


def _field(event: dict, name: str) -> float | str | None:
    value = event.get(name)
    if name not in _NUMBERS:
        return value.encode("utf-8", "replace").decode() if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def recovered_events(rejects: DataFrame) -> DataFrame:
    """``offset, position, received_at`` and the event fields, a row for each dict of the payloads of ``rejects``."""
    rejects = rejects.select("offset", "received_at", "data")
    types = {f: "double" if f in _NUMBERS else "string" for f in EVENT_FIELDS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(batch.column(2).to_pylist()):
                if events := parse_python_events(data or ""):
                    fields = {f: pa.array([_field(e, f) for e in events], pa.float64() if f in _NUMBERS else pa.string()) for f in EVENT_FIELDS}
                    message = pa.array([i] * len(events), pa.int64())
                    yield pa.RecordBatch.from_pydict({
                        "offset": batch.column(0).take(message), "position": pa.array(range(len(events)), pa.int32()),
                        "received_at": batch.column(1).take(message), **fields})

    return rejects.mapInArrow(run, "offset long, position int, received_at timestamp, " + ", ".join(f"{f} {t}" for f, t in types.items()))
