"""The current values of a streaming aggregation, kept as the updates of its epochs.

Each epoch appends the keys that it changed; as epochs gather, only the newest
value of every key is kept.  So neither a read nor a write gets slower with the
age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.epoch_log import EpochLog
from viewpulse.sources.segments import MOST_SEGMENTS
from viewpulse.streaming.jobs import newest_values, update_log_schema


class UpdateLog:
    def __init__(self, spark: SparkSession, root: str, aggregate: DataFrame, keys: list[str], most_segments: int = MOST_SEGMENTS):
        self.log = EpochLog(spark, root, update_log_schema(aggregate), lambda rows: newest_values(rows, keys), most_segments)
        self._keys = keys

    def write(self, changed: DataFrame, epoch: int, owner: str = "") -> None:
        """Append one epoch."""
        self.log.write(changed, epoch, owner)

    def read(self) -> DataFrame:
        """The newest value of every key."""
        return newest_values(self.log.read(), self._keys).drop("epoch")
