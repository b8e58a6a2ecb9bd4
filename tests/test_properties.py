"""Property test: on generated odd event tables, the jobs equal their SQL statements in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from viewpulse.plans import countries as C
from viewpulse.plans import declarative_sql as Q
from viewpulse.plans import publishers as P

# Ids made up for the test: equal up to case, padding or spaces, so that only
# exact string comparison keeps them apart.
IDS = st.sampled_from(["0000007", "7", "0000007 ", " 0000007", "abc", "ABC", "", "é", "0000012"])
CLIPS = st.one_of(st.none(), st.sampled_from(["0042", "42", " 0042", "9999", "0000", "x"]))
COUNTRIES = st.one_of(st.none(), st.sampled_from(["IT", "it", " IT", "", "ÍT", "US", "XX"]))
AMOUNTS = st.one_of(
    st.none(), st.just(float("nan")), st.integers(-50, 300).map(lambda k: k / 10),
    st.integers(0, 90_000_000_000).map(lambda k: k / 1e6),
)
EDGES = [1704092400.0, 1704135600.0, 1774746000.0, 1774789200.0]  # 07:00 and 19:00 UTC, two days
TIMES = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.tuples(st.sampled_from(EDGES), st.sampled_from([-1e-6, -5e-7, -2e-7, -1e-7, 0.0, 1e-7, 5e-7, 1e-6, -3600.0]))
    .map(lambda t: t[0] + t[1]),
    st.floats(946684800.0, 1800000000.0),
)
ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["e1", "e2", "e3", "e4"])),
    st.one_of(st.none(), IDS),
    CLIPS,
    COUNTRIES,
    AMOUNTS,
    TIMES,
    st.integers(0, 4),
)

CASES = {
    "viewable_time_per_publisher": (P.viewable_time_per_publisher, Q.VIEWABLE_TIME_PER_PUBLISHER_SQL),
    "event_count_per_publisher": (P.event_count_per_publisher, Q.EVENT_COUNT_PER_PUBLISHER_SQL),
    "top_publishers": (P.top_publishers, Q.TOP_PUBLISHERS_SQL),
    "clip_list_per_publisher": (P.clip_list_per_publisher, Q.CLIP_LIST_PER_PUBLISHER_SQL),
    "publisher_clip_pairs": (P.publisher_clip_pairs, Q.PUBLISHER_CLIP_PAIRS_SQL),
    "latest_event_per_publisher": (P.latest_event_per_publisher, Q.LATEST_EVENT_PER_PUBLISHER_SQL),
    "cumulative_publisher_totals": (P.cumulative_publisher_totals, Q.CUMULATIVE_PUBLISHER_TOTALS_SQL),
    "leaderboard_history": (P.leaderboard_history, Q.LEADERBOARD_HISTORY_SQL),
    "event_daynight_label": (C.event_daynight_label, Q.EVENT_DAYNIGHT_LABEL_SQL),
    "country_daynight_views_tz": (C.country_daynight_views_tz, Q.COUNTRY_DAYNIGHT_VIEWS_TZ_SQL),
    "country_daynight_pivot": (C.country_daynight_pivot, Q.COUNTRY_DAYNIGHT_PIVOT_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    return sorted((tuple(_norm(x) for x in rec) for rec in df.astype(object).itertuples(index=False)), key=repr)


@settings(
    max_examples=6,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_jobs_equal_sql_on_generated_tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="viewpulse-prop-")
    table = pa.table(
        {
            "event_id": pa.array([r[0] for r in rows], pa.string()),
            "publisher_id": pa.array([r[1] for r in rows], pa.string()),
            "clip": pa.array([r[2] for r in rows], pa.string()),
            "country": pa.array([r[3] for r in rows], pa.string()),
            "viewable_time": pa.array([r[4] for r in rows], pa.float64()),
            "timestamp": pa.array([r[5] for r in rows], pa.float64()),
            "batch_id": pa.array([r[6] for r in rows], pa.int64()),
        }
    )
    pq.write_table(table, os.path.join(folder, "view_events.parquet"))
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    # A DuckDB table (not a view over the file): DuckDB then plans with its own
    # column statistics, which account for NaN.
    con.sql(f"CREATE TABLE view_events AS SELECT * FROM read_parquet('{folder}/view_events.parquet')")
    for name, (job, sql) in CASES.items():
        got = job(spark, folder).toPandas()
        want = con.sql(sql).df()
        assert _rows(got) == _rows(want), name
