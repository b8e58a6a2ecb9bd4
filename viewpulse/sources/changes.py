"""Sending a serving store only the statistics that changed since the last time.

An export compares the totals with those of the commit that the previous export
showed, and writes the entries that differ: publishers under their id, countries
with their day and night counts, and the leaderboard.  An entry that is gone has
null values.  The commit that an export shows is recorded only with its entries,
so one that was cut short is simply made again and leaves out nothing.

Only publishers with activity in segments that the previous export did not have
are compared, so an export costs about as much as the batches since then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.operators.activity import publisher_report
from viewpulse.operators.ranking import top_n
from viewpulse.operators.reports import leaderboard
from viewpulse.operators.statistics import country_daynight_pivot
from viewpulse.schema import COUNTRY, PUBLISHER_ID
from viewpulse.sources.segments import SegmentedTables
from viewpulse.sources.state import RunningTotalsStore

#: Each table of an export with its key; the store replaces its entry of that key.
KEYS = {"publishers": PUBLISHER_ID, "countries": COUNTRY, "leaderboard": "name"}


def _schemas(spark: SparkSession) -> dict:
    columns = {"publishers": f"{PUBLISHER_ID} string, viewable_time double, count bigint, unique_clips_count bigint",
               "countries": f"{COUNTRY} string, day bigint, night bigint", "leaderboard": "name string, publishers string"}
    return {table: spark.createDataFrame([], f"{c}, version bigint").schema for table, c in columns.items()}


def _newest(table: str, rows: DataFrame) -> DataFrame:
    values = [c for c in rows.columns if c != KEYS[table]]
    return rows.groupBy(KEYS[table]).agg(F.max_by(F.struct(*values), "version").alias("_v")).select(KEYS[table], "_v.*")


def _changed(before: DataFrame, now: DataFrame, key: str) -> DataFrame:
    """Rows of ``now`` that differ from ``before``; a key that is gone has nulls."""
    values = [c for c in now.columns if c != key]
    both = before.select(key, F.struct(*values).alias("_old")).join(now.select(key, F.struct(*values).alias("_new")), key, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(key, "_new.*")


class ChangedStatistics:
    """The exports of a store of running totals, kept under ``root``."""

    def __init__(self, store: RunningTotalsStore, root: str, top: int = 10):
        self.store, self.top = store, top
        self.tables = SegmentedTables(store.spark, root, _schemas(store.spark), _newest)

    def send(self) -> None:
        """Write what changed since the last export; the first one writes everything."""
        shown = self.tables.snapshot()
        now = self.store.read()
        last = shown.facts.get("shown", -1)
        if last == now.at.version:
            return
        before = self.store.read(last) if last >= 0 else None
        old = before.at.segments.get("activity", []) if before else []
        current = now.at.segments.get("activity", [])
        if all(s in current for s in old):
            added = self.store.tables.segment_rows("activity", [f"{name}/activity" for name, level in current if [name, level] not in old])
            touched = added.select(PUBLISHER_ID).distinct()
        else:  # merged or emptied since: any publisher may have changed
            touched = None

        def entries(state) -> dict[str, DataFrame]:
            if state is None:
                return {t: self.tables.segment_rows(t, []).drop("version") for t in KEYS}
            activity = state.activity if touched is None else state.activity.join(touched, PUBLISHER_ID, "left_semi")
            board = leaderboard(top_n(state.publisher_totals.select(PUBLISHER_ID, "count"), self.top))
            return {"publishers": publisher_report(activity), "countries": country_daynight_pivot(state.country_daynight), "leaderboard": board.select(F.lit("top publishers").alias("name"), "publishers")}

        a, b = entries(before), entries(now)
        changes = {t: _changed(a[t], b[t], key).withColumn("version", F.lit(now.at.version)) for t, key in KEYS.items()}
        self.tables.commit(self.tables.write(changes), {"shown": now.at.version}, after=shown)

    def last(self, table: str) -> DataFrame:
        """The entries of ``table`` that the last export wrote."""
        shown = self.tables.snapshot().facts["shown"]
        return self.tables.read(table).where(F.col("version") == shown).drop("version")

    def read(self, table: str) -> DataFrame:
        """All entries as the serving store has them after the last export."""
        value = [f.name for f in self.tables.schemas[table] if f.name not in (KEYS[table], "version")][0]
        return _newest(table, self.tables.read(table)).where(F.col(value).isNotNull()).drop("version")
