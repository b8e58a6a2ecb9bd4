"""Running totals in which a later delivery of an event replaces the earlier one.

The last delivery of every event is kept in a table keyed by event id.  A new
batch is compared with it: an event that it delivers again is taken out of the
totals as it was and counted as it is now.  So a batch changes only the totals of
its own events and of those that it replaces.

The last delivery is that of the greatest batch, then of the greatest time (null
and NaN lowest) and values, so neither the order of rows nor that of batches
matters.  Events without an id cannot be matched and count one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.operators.activity import SIGN
from viewpulse.schema import BATCH_ID, CLIP, COUNTRY, EVENT_FIELDS, EVENT_ID, PUBLISHER_ID, TIMESTAMP, VIEW_EVENT_SCHEMA, VIEWABLE_TIME
from viewpulse.sources.state import Commit, RunningTotalsStore, State

#: What tells deliveries of an event apart, in the order in which the greatest is the last.
_ORDER = (BATCH_ID, TIMESTAMP, VIEWABLE_TIME, CLIP, COUNTRY, PUBLISHER_ID)
_DELIVERY = T.StructType([VIEW_EVENT_SCHEMA[c] for c in _ORDER])
_DELIVERIES = T.StructType([VIEW_EVENT_SCHEMA[EVENT_ID], T.StructField("last", _DELIVERY), T.StructField("replaced", _DELIVERY)])


def _last(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy(EVENT_ID).agg(F.max("last").alias("last"))


class CorrectedTotalsStore(RunningTotalsStore):
    """Running totals by batch that count only the last delivery of each event."""

    schemas = RunningTotalsStore.schemas | {"deliveries": _DELIVERIES}
    merges = RunningTotalsStore.merges | {"deliveries": lambda rows: _last(rows).withColumn("replaced", F.lit(None))}

    def _changes(self, events: DataFrame, state: State, segment: str) -> tuple[DataFrame, dict[str, str]]:
        time = F.nanvl(F.col(TIMESTAMP), F.lit(None).cast("double")).alias(TIMESTAMP)
        delivered = F.struct(*(time if c == TIMESTAMP else F.col(c) for c in _ORDER)).alias("last")
        new = _last(events.where(F.col(EVENT_ID).isNotNull()).select(EVENT_ID, delivered))
        # The semi-join leaves only events that come again before anything is grouped.
        known = self.tables.read("deliveries", at=state.at).join(new.select(EVENT_ID), EVENT_ID, "left_semi")
        both = new.join(_last(known).withColumnRenamed("last", "replaced"), EVENT_ID, "left").where("replaced is null or last > replaced")
        written = self.tables.write({"deliveries": both}, segment)
        changed = self.tables.segment_rows("deliveries", [f"{segment}/deliveries"])
        signs = F.array(F.struct(F.lit(1).alias(SIGN), F.col("last").alias("_d")), F.struct(F.lit(-1).alias(SIGN), F.col("replaced").alias("_d")))
        signed = changed.select(EVENT_ID, F.inline(signs)).where("_d is not null").select(EVENT_ID, SIGN, "_d.*")
        unnamed = events.where(F.col(EVENT_ID).isNull()).select(*EVENT_FIELDS, BATCH_ID, F.lit(1).alias(SIGN))
        return signed.unionByName(unnamed), written

    def withdraw(self, batch_id: int) -> Commit | None:
        raise NotImplementedError("what a batch replaced cannot be brought back: deliver the right events again instead")

    def apply_epoch(self, *args, **kwargs) -> Commit | None:
        raise NotImplementedError("deliveries are told apart by batch: use apply_batches")
