"""Tables kept as segments and changed together by numbered commits.

A commit writes what is new as one segment of each table, then a small record
that lists the live segments of all tables and the facts that the writer keeps
with them.  Readers take the newest record, so they see all tables as one commit
left them.  A writer that dies before its record changes nothing.

Eight segments of one level are merged into one of the next, within the commit
that makes them eight.  So a table of many small commits is read from few
segments, and each row is rewritten only once a level.  ``compact`` merges the
segments that are left into one.

Nothing is deleted: segments and records that the newest record does not need
can expire by the storage's own rules once no reader is as old.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.sources.storage import CommitLog, Folder

#: Segments of a level before they are merged, and the size of the files that merging writes.
MOST_SEGMENTS = 8
FILE_BYTES = 256 << 20


class ChangedMeanwhile(RuntimeError):
    """Another writer committed between reading the tables and changing them."""


@dataclass(frozen=True)
class Snapshot:
    """The live segments of each table, as ``[folder, level]``, and the facts kept with them."""

    version: int = -1
    segments: dict[str, list[list]] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)


class SegmentedTables:
    """``schemas`` has the schema of each table; ``merged(table, rows)`` sums up rows when segments are merged."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, T.StructType],
        merged: Callable[[str, DataFrame], DataFrame] = lambda table, rows: rows,
        fmt: str = "parquet",
        most_segments: int = MOST_SEGMENTS,
    ):
        self.spark, self.root, self.schemas, self.fmt = spark, root.rstrip("/"), schemas, fmt
        self._merged, self._most = merged, most_segments
        self._log = CommitLog(spark, f"{self.root}/commits")
        self._folder = Folder(spark, f"{self.root}/segments")

    # -- reading ---------------------------------------------------------------
    def snapshot(self, version: int | None = None) -> Snapshot:
        """The state after the newest commit, or after commit ``version``."""
        version = self._log.newest() if version is None else version
        return Snapshot(**self._log.read(version)) if version >= 0 else Snapshot()

    def read(self, *tables: str, at: Snapshot | None = None) -> DataFrame:
        """The rows of all live segments of ``tables``, which share a schema."""
        at = at or self.snapshot()
        return self.segment_rows(tables[0], [f"{name}/{t}" for t in tables for name, _ in at.segments.get(t, [])])

    def segment_rows(self, table: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).format(self.fmt).load([f"{self.root}/segments/{f}" for f in folders])

    # -- writing ---------------------------------------------------------------
    def write(self, added: Mapping[str, DataFrame], segment: str | None = None) -> dict[str, str]:
        """Write a segment of each table side by side; it counts once ``commit`` names it."""
        segment = segment or uuid.uuid4().hex

        def write(table: str) -> None:
            columns = [F.col(f.name).cast(f.dataType) for f in self.schemas[table].fields]
            added[table].select(*columns).write.format(self.fmt).save(f"{self.root}/segments/{segment}/{table}")

        with ThreadPoolExecutor(max_workers=max(1, len(added))) as pool:
            list(pool.map(write, added))
        return dict.fromkeys(added, segment)

    def commit(self, written: Mapping[str, str], facts: dict | None = None, replaced: tuple[str, ...] = (), after: Snapshot | None = None) -> Snapshot:
        """Add written segments to the tables; those in ``replaced`` lose their earlier ones.

        With ``after``, what was written depends on that snapshot, and a commit
        of another writer since then is an error.
        """
        def change(now: Snapshot) -> dict[str, list[list]]:
            if after is not None and now.version != after.version:
                raise ChangedMeanwhile(self.root)
            segments = {t: [] if t in replaced else list(s) for t, s in now.segments.items()}
            added = {t: [*segments.get(t, []), [name, 0]] for t, name in written.items()}
            with ThreadPoolExecutor(max_workers=max(1, len(added))) as pool:
                return segments | dict(zip(added, pool.map(self._tidy, added, added.values()), strict=True))

        return self._change(change, facts or {})

    def compact(self) -> Snapshot:
        """Merge the segments of each table into one; readers and writers can go on meanwhile."""
        now = self.snapshot()
        for table, parts in now.segments.items():
            if len(parts) > 1:
                one = self._merge(table, parts)

                def swap(now: Snapshot, table=table, parts=parts, one=one) -> dict[str, list[list]]:
                    if any(part not in now.segments[table] for part in parts):
                        return now.segments  # a writer has merged them already
                    return now.segments | {table: [one, *(s for s in now.segments[table] if s not in parts)]}

                now = self._change(swap, {})
        return now

    def _change(self, change: Callable[[Snapshot], dict[str, list[list]]], facts: dict) -> Snapshot:
        while True:
            now = self.snapshot()
            new = Snapshot(now.version + 1, change(now), now.facts | facts)
            if self._log.add(new.version, vars(new)):
                return new

    def _tidy(self, table: str, segments: list[list]) -> list[list]:
        level = 0
        while any(at >= level for _, at in segments):
            full = [s for s in segments if s[1] == level]
            if len(full) >= self._most:
                segments = [self._merge(table, full), *(s for s in segments if s not in full)]
            level += 1
        return segments

    def _merge(self, table: str, parts: list[list]) -> list:
        folders = [f"{name}/{table}" for name, _ in parts]
        files = math.ceil(sum(map(self._folder.size, folders)) / FILE_BYTES)
        rows = self._merged(table, self.segment_rows(table, folders))
        return [self.write({table: rows.coalesce(max(1, files))})[table], 1 + max(level for _, level in parts)]
