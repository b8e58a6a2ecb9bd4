"""Each batch job equals its declarative SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from viewpulse.plans import countries as C
from viewpulse.plans import declarative_sql as Q
from viewpulse.plans import incremental as I
from viewpulse.plans import publishers as P
from viewpulse.plans import streams as ST

TABLES = ("view_events", "view_messages", "prior_publisher_totals", "prior_publisher_clips",
          "prior_country_daynight", "applied_batches")

CASES = {
    "viewable_time_per_publisher": (P.viewable_time_per_publisher, Q.VIEWABLE_TIME_PER_PUBLISHER_SQL),
    "event_count_per_publisher": (P.event_count_per_publisher, Q.EVENT_COUNT_PER_PUBLISHER_SQL),
    "top_publishers": (P.top_publishers, Q.TOP_PUBLISHERS_SQL),
    "publisher_leaderboard": (P.publisher_leaderboard, Q.PUBLISHER_LEADERBOARD_SQL),
    "latest_batch_top_publishers": (P.latest_batch_top_publishers, Q.LATEST_BATCH_TOP_PUBLISHERS_SQL),
    "top_publishers_per_batch": (P.top_publishers_per_batch, Q.TOP_PUBLISHERS_PER_BATCH_SQL),
    "clip_set_per_publisher": (P.clip_set_per_publisher, Q.CLIP_SET_PER_PUBLISHER_SQL),
    "clip_count_per_publisher": (P.clip_count_per_publisher, Q.CLIP_COUNT_PER_PUBLISHER_SQL),
    "clip_list_per_publisher": (P.clip_list_per_publisher, Q.CLIP_LIST_PER_PUBLISHER_SQL),
    "publisher_clip_pairs": (P.publisher_clip_pairs, Q.PUBLISHER_CLIP_PAIRS_SQL),
    "publisher_summary": (P.publisher_summary, Q.PUBLISHER_SUMMARY_SQL),
    "latest_event_per_publisher": (P.latest_event_per_publisher, Q.LATEST_EVENT_PER_PUBLISHER_SQL),
    "cumulative_publisher_totals": (P.cumulative_publisher_totals, Q.CUMULATIVE_PUBLISHER_TOTALS_SQL),
    "leaderboard_history": (P.leaderboard_history, Q.LEADERBOARD_HISTORY_SQL),
    "event_daynight_label": (C.event_daynight_label, Q.EVENT_DAYNIGHT_LABEL_SQL),
    "country_daynight_views": (C.country_daynight_views, Q.COUNTRY_DAYNIGHT_VIEWS_SQL),
    "country_daynight_views_tz": (C.country_daynight_views_tz, Q.COUNTRY_DAYNIGHT_VIEWS_TZ_SQL),
    "country_daynight_pivot": (C.country_daynight_pivot, Q.COUNTRY_DAYNIGHT_PIVOT_SQL),
    "records_roundtrip": (C.records_roundtrip, Q.COUNTRY_DAYNIGHT_VIEWS_SQL),
    "cumulative_country_daynight": (C.cumulative_country_daynight, Q.CUMULATIVE_COUNTRY_DAYNIGHT_SQL),
    "merge_viewable_time": (I.merge_viewable_time, Q.MERGE_VIEWABLE_TIME_SQL),
    "merge_publisher_counts": (I.merge_publisher_counts, Q.MERGE_PUBLISHER_COUNTS_SQL),
    "merge_clip_sets": (I.merge_clip_sets, Q.MERGE_CLIP_SETS_SQL),
    "merge_country_counts": (I.merge_country_counts, Q.MERGE_COUNTRY_COUNTS_SQL),
    "merged_top_publishers": (I.merged_top_publishers, Q.MERGED_TOP_PUBLISHERS_SQL),
    "incremental_batch_update": (I.incremental_batch_update, Q.INCREMENTAL_BATCH_UPDATE_SQL),
    "reset_running_totals": (I.reset_running_totals, Q.RESET_RUNNING_TOTALS_SQL),
    "withdraw_delivery_batch": (I.withdraw_delivery_batch, Q.WITHDRAW_DELIVERY_BATCH_SQL),
    "publisher_statistics_with_corrections": (I.publisher_statistics_with_corrections, Q.PUBLISHER_STATISTICS_WITH_CORRECTIONS_SQL),
    "changed_statistics_export": (I.changed_statistics_export, Q.CHANGED_STATISTICS_EXPORT_SQL),
    "delivery_quality_report": (P.delivery_quality_report, Q.DELIVERY_QUALITY_REPORT_SQL),
    "running_statistics_from_files": (ST.running_statistics_from_files, Q.RUNNING_STATISTICS_FROM_FILES_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    return sorted((tuple(_norm(x) for x in rec) for rec in df.itertuples(index=False)), key=repr)


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_equals_its_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    want = con.sql(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _rows(got) == _rows(want)
