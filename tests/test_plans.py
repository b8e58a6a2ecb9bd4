"""Physical plans: JVM-only expressions, pruned and filtered scans, map-side combining, bounded top-k."""

from __future__ import annotations

from viewpulse.operators import ranking as R
from viewpulse.plans import countries as C
from viewpulse.plans import documents as D
from viewpulse.plans import incremental as I
from viewpulse.plans import publishers as P
from viewpulse.sources.export import keyed_events
from viewpulse.sources.tables import view_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_core_statistics_run_without_python(spark, sf001):
    for job in (P.viewable_time_per_publisher, P.top_publishers, P.clip_set_per_publisher, P.publisher_summary,
                C.country_daynight_views, C.event_daynight_label, I.merge_clip_sets, P.leaderboard_history):
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scans_read_only_the_needed_columns_and_push_filters(spark, sf001):
    plan = _plan(P.event_count_per_publisher(spark, sf001))
    assert "ReadSchema: struct<event_id:string,publisher_id:string>" in plan
    assert "PushedFilters: [IsNotNull(publisher_id)]" in plan
    plan = _plan(C.country_daynight_views(spark, sf001))
    assert "ReadSchema: struct<country:string,timestamp:double>" in plan


def test_aggregates_combine_map_side(spark, sf001):
    plan = _plan(P.viewable_time_per_publisher(spark, sf001))
    assert "partial_sum" in plan
    plan = _plan(P.clip_count_per_publisher(spark, sf001))
    # The distinct count first shuffles on (publisher_id, clip), spreading a hot publisher.
    assert "hashpartitioning(publisher_id#" in plan and "clip#" in plan


def test_top_n_is_bounded(spark, sf001):
    plan = _plan(P.top_publishers(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    optimized = _optimized(P.top_publishers_per_batch(spark, sf001))
    assert "WindowGroupLimit" in optimized


def test_global_rank_reads_one_materialized_sort(spark, sf001):
    df = P.publisher_summary(spark, sf001)
    plan = _plan(df)
    # Both the numbering and the partition sizes read the same checkpointed rows.
    assert plan.count("Scan ExistingRDD") == 2
    assert "rangepartitioning" not in plan


def test_heavy_hitters_summarise_once(spark, sf001):
    plan = _plan(P.approx_top_publishers(spark, sf001))
    assert plan.count("MapInPandas") == 1
    assert "TakeOrderedAndProject" in plan


def test_clip_pairs_scan_the_events_once(spark, sf001):
    df = P.publisher_clip_pairs(spark, sf001)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_documents_take_time_and_count_from_one_aggregate(spark, sf001):
    for job in (D.statistics_document, D.statistics_map_document):
        df = job(spark, sf001)
        df.collect()
        final = _plan(df).split("\n+- == Initial Plan ==")[0]
        # Publisher totals, clip sets and country counts are scanned; the ranking and its string reuse the totals.
        assert final.count("ColumnarToRow") == 3, job.__name__
        assert final.count("ReusedExchange") == 2, job.__name__


def test_export_ships_each_field_once(spark, sf001):
    optimized = _optimized(keyed_events(view_events(spark, sf001)))
    ordering = next(line for line in optimized.splitlines() if "max(struct(" in line)
    assert ordering.count(" viewable_time#") == ordering.count(" clip#") == ordering.count(" country#") == 1
