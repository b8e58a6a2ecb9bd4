"""The job catalogue: every named job of ``viewpulse.plans`` by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewpulse.plans import countries, documents, incremental, messages, publishers, streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "viewable_time_per_publisher": publishers.viewable_time_per_publisher,
    "event_count_per_publisher": publishers.event_count_per_publisher,
    "top_publishers": publishers.top_publishers,
    "publisher_leaderboard": publishers.publisher_leaderboard,
    "latest_batch_top_publishers": publishers.latest_batch_top_publishers,
    "top_publishers_per_batch": publishers.top_publishers_per_batch,
    "clip_set_per_publisher": publishers.clip_set_per_publisher,
    "clip_count_per_publisher": publishers.clip_count_per_publisher,
    "clip_list_per_publisher": publishers.clip_list_per_publisher,
    "publisher_clip_pairs": publishers.publisher_clip_pairs,
    "publisher_summary": publishers.publisher_summary,
    "latest_event_per_publisher": publishers.latest_event_per_publisher,
    "cumulative_publisher_totals": publishers.cumulative_publisher_totals,
    "leaderboard_history": publishers.leaderboard_history,
    "approx_clip_count_per_publisher": publishers.approx_clip_count_per_publisher,
    "approx_top_publishers": publishers.approx_top_publishers,
    "event_daynight_label": countries.event_daynight_label,
    "country_daynight_views": countries.country_daynight_views,
    "country_daynight_views_tz": countries.country_daynight_views_tz,
    "country_daynight_pivot": countries.country_daynight_pivot,
    "records_roundtrip": countries.records_roundtrip,
    "cumulative_country_daynight": countries.cumulative_country_daynight,
    "merge_viewable_time": incremental.merge_viewable_time,
    "merge_publisher_counts": incremental.merge_publisher_counts,
    "merge_clip_sets": incremental.merge_clip_sets,
    "merge_country_counts": incremental.merge_country_counts,
    "merged_top_publishers": incremental.merged_top_publishers,
    "incremental_batch_update": incremental.incremental_batch_update,
    "reset_running_totals": incremental.reset_running_totals,
    "running_totals_after_reset_and_refold": incremental.running_totals_after_reset_and_refold,
    "audit_stored_totals": incremental.audit_stored_totals,
    "publisher_statistics_with_corrections": incremental.publisher_statistics_with_corrections,
    "withdraw_delivery_batch": incremental.withdraw_delivery_batch,
    "changed_statistics_export": incremental.changed_statistics_export,
    "delivery_quality_report": publishers.delivery_quality_report,
    "decode_event_messages": messages.decode_event_messages,
    "message_rejects": messages.message_rejects,
    "publish_event_messages": messages.publish_event_messages,
    "keyed_event_export": messages.keyed_event_export,
    "synthetic_view_events": messages.synthetic_view_events,
    "statistics_document": documents.statistics_document,
    "statistics_map_document": documents.statistics_map_document,
    "running_statistics_stream": streams.running_statistics_stream,
    "continuous_statistics": streams.continuous_statistics,
    "recover_rejected_messages": streams.recover_rejected_messages,
    "running_statistics_from_files": streams.running_statistics_from_files,
    "message_ingest_stream": streams.message_ingest_stream,
    "compact_landed_events": streams.compact_landed_events,
    "streaming_viewable_time": streams.streaming_viewable_time,
    "streaming_top_publishers": streams.streaming_top_publishers,
    "streaming_clip_count": streams.streaming_clip_count,
    "streaming_clip_sets": streams.streaming_clip_sets,
    "streaming_country_daynight": streams.streaming_country_daynight,
    "streaming_approx_clip_count": streams.streaming_approx_clip_count,
    "streaming_latest_message_top": streams.streaming_latest_message_top,
}
