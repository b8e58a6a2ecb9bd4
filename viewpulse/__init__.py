"""viewpulse: running statistics over clip-view events, built on Spark DataFrames.

The package computes, for a stream of view events reported by video players,
total viewable time per publisher, the top publishers by event count, the
exact (or estimated) distinct clips per publisher and the views per country by
day and by night.  Every statistic is a DataFrame-to-DataFrame function, so the
same code serves a whole table, an incremental batch and a Structured
Streaming micro-batch, and all of them give the same answer.

Layout:

* ``viewpulse.schema``       event, message and state schemas
* ``viewpulse.functions``    column expressions (wall-clock time, day/night
                             label, exact amounts, null-safe set union)
* ``viewpulse.sources``      table scans, message decoding and encoding,
                             keyed export, synthetic events, versioned state
* ``viewpulse.operators``    aggregations, top-N, ranking, merges with stored
                             totals, sketches and reports
* ``viewpulse.plans``        the named jobs, each a function of
                             ``(spark, tables_dir)`` returning a DataFrame
* ``viewpulse.streaming``    streaming sources and the continuous jobs
"""

from viewpulse.schema import EVENT_FIELDS, EVENT_SCHEMA, MESSAGE_SCHEMA, VIEW_EVENT_SCHEMA

__all__ = ["EVENT_FIELDS", "EVENT_SCHEMA", "MESSAGE_SCHEMA", "VIEW_EVENT_SCHEMA"]
