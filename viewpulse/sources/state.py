"""Running totals: what every delivery batch or micro-batch added, summed up on read.

The totals are kept as segments (see ``segments``).  A commit appends only what
its events add: activity by publisher and clip, counts by country and time of
day, and a log of the delivery batches.  So its cost follows the new events, not
the totals.  Readers see all of it as one commit left it.

A batch whose id the log has, or that is not above the mark a reset leaves,
changes nothing, and neither does a micro-batch whose number is not above the
last one's: retries are safe.  A batch can be withdrawn: what it added is read
from its own segment and taken back, and its id is free for a corrected delivery.
Events without a batch id belong to no batch and are never folded in by batch.

One writer at a time is assumed, which a streaming query and its checkpoint give;
a commit that another writer overtook is an error and changes nothing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.functions.measures import total_to_double
from viewpulse.operators import activity as A
from viewpulse.schema import ACTIVITY_SCHEMA, APPLIED_BATCHES_SCHEMA, BATCH_ID, CLIP, COUNTRY, COUNTRY_DAYNIGHT_SCHEMA, DAYNIGHT, PUBLISHER_ID, VIEWABLE_TIME
from viewpulse.sources.segments import MOST_SEGMENTS, SegmentedTables, Snapshot
from viewpulse.sources.storage import OwnedByAnotherQuery

#: What happened to a batch in which commit, and the segment that holds what it added.
_LOG = T.StructType([*APPLIED_BATCHES_SCHEMA, T.StructField("segment", T.StringType()), T.StructField("version", T.LongType()), T.StructField("applied", T.BooleanType())])
_COUNTRIES = T.StructType([*COUNTRY_DAYNIGHT_SCHEMA, T.StructField(BATCH_ID, T.LongType())])


def _newest(log: DataFrame) -> DataFrame:
    """The last entry of each batch."""
    others = [f.name for f in _LOG if f.name != BATCH_ID]
    return log.groupBy(BATCH_ID).agg(F.max_by(F.struct(*others), "version").alias("_e")).select(BATCH_ID, "_e.*")


_MERGED = {"activity": A.merged_activity, "country_daynight": A.merged_country_counts, "applied_batches": _newest}


@dataclass(frozen=True)
class Commit:
    """What the newest commit says besides the tables."""

    version: int
    tz: str = "UTC"
    updated_at: float = 0.0
    last_batch_id: int | None = None
    skip_through: int | None = None
    reset_version: int = -1
    epoch: int | None = None
    owner: str = ""


@dataclass(frozen=True)
class State:
    """The totals as one commit left them (empty before the first)."""

    tables: SegmentedTables
    at: Snapshot

    @property
    def commit(self) -> Commit | None:
        return Commit(self.at.version, **self.at.facts) if self.at.version >= 0 else None

    @cached_property
    def activity(self) -> DataFrame:
        return self.tables.read("activity", at=self.at)

    @cached_property
    def publisher_totals(self) -> DataFrame:
        """``publisher_id, viewable_time decimal, count``."""
        sums = self.activity.groupBy(PUBLISHER_ID).agg(F.sum(VIEWABLE_TIME).alias(VIEWABLE_TIME), F.sum("count").alias("count"), F.sum("rows").alias("rows"))
        return sums.where("rows > 0").drop("rows")

    @cached_property
    def publisher_clips(self) -> DataFrame:
        """Distinct ``publisher_id, clip``; the clip is null for events without one."""
        return self.activity.groupBy(PUBLISHER_ID, CLIP).agg(F.sum("rows").alias("rows")).where("rows > 0").drop("rows")

    @cached_property
    def country_daynight(self) -> DataFrame:
        counts = self.tables.read("country_daynight", at=self.at).groupBy(COUNTRY, DAYNIGHT)
        return counts.agg(F.sum("count").alias("count")).where("count > 0")

    @cached_property
    def batch_log(self) -> DataFrame:
        return _newest(self.tables.read("applied_batches", at=self.at))

    @property
    def applied_batches(self) -> DataFrame:
        return self.batch_log.where("applied").select(*APPLIED_BATCHES_SCHEMA.names)

    def publisher_report(self) -> DataFrame:
        """``publisher_id, viewable_time, count, unique_clips_count`` of this state."""
        return A.publisher_report(self.activity)

    def totals_report(self) -> DataFrame:
        """``publisher_id, viewable_time double, count`` of this state."""
        return self.publisher_totals.withColumn(VIEWABLE_TIME, total_to_double(VIEWABLE_TIME))


class RunningTotalsStore:
    """Running totals kept under ``root`` (any Hadoop-compatible path)."""

    schemas = {"activity": ACTIVITY_SCHEMA, "country_daynight": _COUNTRIES, "applied_batches": _LOG}
    merges = _MERGED

    def __init__(self, spark: SparkSession, root: str, most_segments: int = MOST_SEGMENTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = SegmentedTables(spark, self.root, self.schemas, lambda table, rows: self.merges[table](rows), most_segments=most_segments)

    def read(self, version: int | None = None) -> State:
        """The newest committed state, or that of an earlier commit."""
        return State(self.tables, self.tables.snapshot(version))

    def last_commit(self) -> Commit | None:
        return self.read().commit

    # -- writing ---------------------------------------------------------------
    def _commit(self, state: State, written: dict[str, str], replaced: tuple[str, ...] = (), **facts) -> Commit:
        self.tables.commit(written, {"updated_at": time.time(), **facts}, replaced, after=state.at)
        return self.last_commit()

    def _changes(self, events: DataFrame, state: State, segment: str) -> tuple[DataFrame, dict[str, str]]:
        """The events to count, with a sign, and further tables written for them."""
        return events, {}

    def initialize(self, prior_totals: DataFrame, prior_clips: DataFrame, prior_country: DataFrame, applied: DataFrame | None = None, tz: str = "UTC") -> Commit:
        """Start an empty store from totals stored by an earlier run.

        Does nothing when the store already has a commit.
        """
        state = self.read()
        if state.commit is not None:
            return state.commit
        tables = {"activity": A.stored_activity(prior_totals, prior_clips), "country_daynight": A.stored_countries(prior_country)}
        last = None
        if applied is not None:
            log = applied.where(F.col(BATCH_ID).isNotNull()).dropDuplicates([BATCH_ID])
            last = log.agg(F.max(BATCH_ID)).first()[0]
            tables["applied_batches"] = log.select("*", F.lit(None).alias("segment"), F.lit(0).alias("version"), F.lit(True).alias("applied"))
        return self._commit(state, self.tables.write(tables), tz=tz, last_batch_id=last)

    def pending(self, events: DataFrame, state: State | None = None) -> DataFrame:
        """Rows of ``events`` whose delivery batch has not been applied yet."""
        state = state or self.read()
        fresh = events.where(F.col(BATCH_ID).isNotNull())
        if state.commit is not None and state.commit.skip_through is not None:
            fresh = fresh.where(F.col(BATCH_ID) > F.lit(state.commit.skip_through))
        return fresh.join(state.applied_batches.select(BATCH_ID), BATCH_ID, "left_anti").select(*events.columns)

    def apply_batches(self, events: DataFrame, tz: str = "UTC", one_commit_per_batch: bool = False) -> Commit | None:
        """Fold every not-yet-applied delivery batch of ``events`` into the totals.

        All pending batches are folded in by one commit, which gives the same as
        one at a time, or with ``one_commit_per_batch`` by one each, in ascending
        order.  Returns the last new commit, or ``None`` when nothing was pending.
        """
        if one_commit_per_batch:
            commit = None
            while (batch := self.pending(events).agg(F.min(BATCH_ID)).first()[0]) is not None:
                commit = self.apply_batches(events.where(F.col(BATCH_ID) == F.lit(batch)), tz)
            return commit
        state, segment = self.read(), uuid.uuid4().hex
        fresh = self.pending(events, state)
        last = fresh.agg(F.max(BATCH_ID)).first()[0]
        if last is None:
            return None
        changes, written = self._changes(fresh, state, segment)
        entry = F.current_timestamp().alias("committed_at"), F.lit(tz).alias("tz"), F.lit(segment).alias("segment"), F.lit(state.at.version + 1).alias("version"), F.lit(True).alias("applied")
        written |= self.tables.write({
            "activity": A.event_activity(changes, F.col(BATCH_ID)),
            "country_daynight": A.event_country_counts(changes, F.col(BATCH_ID), tz),
            "applied_batches": fresh.select(BATCH_ID).distinct().select(BATCH_ID, *entry)}, segment)
        before = state.commit and state.commit.last_batch_id
        return self._commit(state, written, tz=tz, last_batch_id=last if before is None else max(last, before))

    def withdraw(self, batch_id: int) -> Commit | None:
        """Take a delivery batch back out of the totals and free its id.

        Returns ``None`` if the totals do not hold the batch.
        """
        state = self.read()
        entry = state.batch_log.where(F.col(BATCH_ID) == F.lit(batch_id)).first()
        if entry is None or not entry["applied"] or entry["version"] <= state.commit.reset_version:
            return None
        if entry["segment"] is None:
            raise ValueError(f"batch {batch_id} is part of the totals that the store began with and cannot be told apart")

        def back(table: str) -> DataFrame:
            return A.taken_back(self.tables.segment_rows(table, [f"{entry['segment']}/{table}"]).where(F.col(BATCH_ID) == F.lit(batch_id)))

        gone = state.batch_log.where(F.col(BATCH_ID) == F.lit(batch_id)).withColumns({"version": F.lit(state.at.version + 1), "applied": F.lit(False)})
        written = self.tables.write({"activity": back("activity"), "country_daynight": back("country_daynight"), "applied_batches": gone})
        last = state.applied_batches.where(F.col(BATCH_ID) != F.lit(batch_id)).agg(F.max(BATCH_ID)).first()[0]
        return self._commit(state, written, last_batch_id=last)

    def apply_epoch(self, events: DataFrame, epoch: int, tz: str = "UTC", owner: str = "", takeover: bool = False) -> Commit | None:
        """Fold one streaming micro-batch, identified by its epoch id and the stream ``owner``.

        An epoch at or below the last committed epoch is a replay and changes
        nothing; an epoch without events commits nothing.  Another stream
        numbers its epochs anew: it is refused unless it takes over.
        """
        state = self.read()
        if state.commit is not None and state.commit.epoch is not None:
            if state.commit.owner != owner:
                if not takeover:
                    raise OwnedByAnotherQuery(self.root)
            elif epoch <= state.commit.epoch:
                return None
        if events.isEmpty():
            # Nothing to fold (control messages or rejects only): no new version.
            return None
        none = F.lit(None)
        written = self.tables.write({"activity": A.event_activity(events, none), "country_daynight": A.event_country_counts(events, none, tz)})
        return self._commit(state, written, tz=tz, epoch=epoch, owner=owner)

    def reset(self, tz: str = "UTC") -> Commit:
        """Start again from nothing; batches up to the greatest one applied so far stay out."""
        state = self.read()
        known = [i for i in (state.commit and state.commit.last_batch_id, state.commit and state.commit.skip_through) if i is not None]
        emptied = tuple(t for t in self.schemas if t != "applied_batches")
        return self._commit(state, {}, emptied, tz=tz, skip_through=max(known, default=None), reset_version=state.at.version + 1)
