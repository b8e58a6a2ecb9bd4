"""An append-only table written once per streaming epoch, exactly once on read.

An epoch at or below the last one of its stream is a replay and adds nothing.
Small epochs are merged as they gather (see ``segments``), so neither writing nor
reading gets slower with the age of the stream.

Epochs are numbered by the stream's checkpoint.  A stream with another checkpoint
is refused unless it takes over; the rows of both then stay.  Rows that come from
no stream, such as recovered ones, are appended under the name of their source.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewpulse.sources.segments import MOST_SEGMENTS, SegmentedTables
from viewpulse.sources.storage import OwnedByAnotherQuery

_STREAM = "rows"


class EpochLog:
    """``merged`` sums up the rows of several epochs, for tables where later rows replace earlier ones."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merged: Callable[[DataFrame], DataFrame] = lambda rows: rows, most_segments: int = MOST_SEGMENTS):
        self.root = root.rstrip("/")
        self.tables = SegmentedTables(spark, root, defaultdict(lambda: schema), lambda _, rows: merged(rows), most_segments=most_segments)

    def expects(self, epoch: int, owner: str = "", takeover: bool = False) -> bool:
        """Whether the epoch of the stream ``owner`` is new; false for a replay."""
        last = self.tables.snapshot().facts
        if last and last["owner"] != owner and not takeover:
            raise OwnedByAnotherQuery(self.root)
        return not last or last["owner"] != owner or epoch > last["epoch"]

    def write(self, df: DataFrame, epoch: int, owner: str = "", takeover: bool = False) -> None:
        """Append one epoch of the stream ``owner``."""
        if self.expects(epoch, owner, takeover):
            self.tables.commit(self.tables.write({_STREAM: df}), {"owner": owner, "epoch": epoch})

    def append(self, df: DataFrame, source: str) -> None:
        """Append rows of ``source``, which is no stream."""
        self.tables.commit(self.tables.write({f"from-{source}": df}))

    def read(self, source: str | None = None) -> DataFrame:
        """All rows, or those that were appended under the name ``source``."""
        now = self.tables.snapshot()
        return self.tables.read(*([f"from-{source}"] if source else {_STREAM, *now.segments}), at=now)

    def compact(self) -> None:
        """Merge what has been appended so far into one segment; the rows stay the same."""
        self.tables.compact()
