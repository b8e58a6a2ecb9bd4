"""Events made up for the tests."""

from __future__ import annotations

from viewpulse.schema import VIEW_EVENT_SCHEMA

# Ten hand-computed events on 2024-01-01 in two delivery batches (made up for
# the tests): batch_id, event_id, publisher_id, clip, country, viewable_time,
# timestamp.
GOLDEN_EVENTS = [
    (0, "e01", "02", "0001", "IT", 10.0, 1704092399.0),
    (0, "e02", "02", "0001", "IT", 5.5, 1704092400.0),
    (0, "e03", "02", "0002", "FR", 0.0, 1704110400.0),
    (0, "e04", "01", "0001", "FR", 29.9, 1704135599.0),
    (0, "e05", "01", "0003", "US", 0.1, 1704135600.0),
    (0, "e06", "03", "0004", "IT", 1.5, 1704067200.0),
    (1, "e07", "03", "0004", "IT", 2.5, 1704110400.0),
    (1, "e08", "03", "0005", "JP", 3.0, 1704153599.0),
    (1, "e09", "03", "0001", "US", 4.0, 1704135600.0),
    (1, "e10", "00", "0002", "FR", 7.0, 1704092400.0),
]


def make_events(spark, rows):
    """Events from tuples ``(batch_id, event_id, publisher_id, clip, country, viewable_time, timestamp)``."""
    data = [(clip, country, eid, pub, vt, ts, batch) for batch, eid, pub, clip, country, vt, ts in rows]
    return spark.createDataFrame(data, VIEW_EVENT_SCHEMA)
