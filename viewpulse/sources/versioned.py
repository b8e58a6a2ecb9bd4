"""A table replaced as a whole: readers see one complete version, also while the next is written."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewpulse.sources.segments import SegmentedTables

_TABLE = "rows"


class VersionedTable:
    """A table at ``root`` (Parquet, or JSON lines for documents) whose readers see one whole version."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "json"):
            raise ValueError(f"unsupported format {fmt!r}")
        self._schemas: dict[str, T.StructType] = {}
        self._tables = SegmentedTables(spark, root, self._schemas, fmt=fmt)

    def version(self) -> int | None:
        """The number that the current version was written with."""
        return self._tables.snapshot().facts.get("version")

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the current version, by default with the next number."""
        self._schemas[_TABLE] = df.schema
        if version is None:
            version = (-1 if (last := self.version()) is None else last) + 1
        self._tables.commit(self._tables.write({_TABLE: df}), {"version": version, "schema": df.schema.json()}, replaced=(_TABLE,))

    def read(self) -> DataFrame | None:
        """The current version, or ``None`` before the first write."""
        now = self._tables.snapshot()
        if now.version < 0:
            return None
        self._schemas[_TABLE] = T.StructType.fromJson(json.loads(now.facts["schema"]))
        return self._tables.read(_TABLE, at=now)
