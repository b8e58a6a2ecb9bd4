"""Reading the statistics document of a subscriber that stores it in Python notation.

The document is one text, a dict of four lists of records.  It is read as a
literal, never executed, by one task, since it is a single value.  A text that is
no such dict, or a record with fields of other types, is an error: half a document
would give wrong totals.  Missing sections are empty.

The event counts of its top publishers cover only the last message it has seen, so
they are not taken over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.schema import COUNTRY, COUNTRY_DAYNIGHT_SCHEMA, DAYNIGHT, PRIOR_PUBLISHER_CLIPS_SCHEMA, PRIOR_PUBLISHER_TOTALS_SCHEMA, PUBLISHER_ID, VIEWABLE_TIME
from viewpulse.sources.recovery import python_literal
from viewpulse.sources.storage import Folder

_TIME, _CLIPS, _COUNTRIES = "viewable_time_sum_per_publisher", "unique_clips_count_per_publisher", "clips_count_per_country_day_night"
_RECORD = pa.schema([("section", pa.string()), ("key", pa.string()), ("label", pa.string()), ("value", pa.float64()), ("clips", pa.list_(pa.string()))])


class StoredStatistics(NamedTuple):
    """Totals, clip sets and country counts as earlier runs store them."""

    totals: DataFrame
    clips: DataFrame
    countries: DataFrame


def _number(value: object) -> float | None:
    if isinstance(value, bool) or not isinstance(value, (int, float, type(None))):
        raise TypeError(f"not a number: {value!r:.50}")
    return None if value is None or math.isnan(value) else float(value)


def _text(value: object) -> str:
    if not isinstance(value, str):
        raise TypeError(f"not a text: {value!r:.50}")
    return value


def document_records(text: str) -> Iterator[dict]:
    """The records of the document, each with its section."""
    statistics = python_literal(text).get("statistics", {})
    for r in statistics.get(_TIME, []):
        yield {"section": _TIME, "key": _text(r[PUBLISHER_ID]), "value": _number(r[VIEWABLE_TIME])}
    for r in statistics.get(_CLIPS, []):
        clips = r["unique_clips"]
        # A publisher without a set has a missing value there.
        yield {"section": _CLIPS, "key": _text(r[PUBLISHER_ID]), "clips": sorted(map(_text, clips)) if isinstance(clips, (set, list, tuple)) else [_text(c) for c in [_number(clips)] if c]}
    for r in statistics.get(_COUNTRIES, []):
        yield {"section": _COUNTRIES, "key": _text(r[COUNTRY]), "label": _text(r[DAYNIGHT]), "value": _number(r["count"])}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0).to_pylist():
            try:
                records = list(document_records(text))
            except (ValueError, SyntaxError, TypeError, AttributeError, KeyError, MemoryError, RecursionError) as e:
                raise ValueError(f"the statistics document is damaged: {type(e).__name__} {e}") from None
            yield pa.RecordBatch.from_pylist(records, _RECORD)


def read_statistics_document(spark: SparkSession, path: str) -> StoredStatistics:
    """The statistics of the document at ``path``; empty ones if there is none."""
    if Folder(spark, path).exists():
        rows = spark.read.text(path, wholetext=True).mapInArrow(_records, "section string, key string, label string, value double, clips array<string>")
    else:
        rows = spark.createDataFrame([], "section string, key string, label string, value double, clips array<string>")

    def section(name: str, schema, *columns) -> DataFrame:
        found = rows.where(F.col("section") == name).select(*columns)
        return found.select(*(F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(found.columns, schema, strict=True)))

    none = F.lit(None)
    return StoredStatistics(
        section(_TIME, PRIOR_PUBLISHER_TOTALS_SCHEMA, "key", "value", none.alias("n")),
        section(_CLIPS, PRIOR_PUBLISHER_CLIPS_SCHEMA, "key", "clips", none.alias("n")),
        section(_COUNTRIES, COUNTRY_DAYNIGHT_SCHEMA, "key", "label", "value"))
