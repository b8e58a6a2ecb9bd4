"""SQL statements (DuckDB dialect) of what the batch jobs return.

Each constant is a self-contained query over the stored tables registered as
views under their own names.  They state the jobs' results declaratively so
that tests can compare the Spark plans with an independent engine; the jobs
do not use them.
"""

# Day/night label of an epoch-seconds "timestamp": wall time in UTC rounded to
# the microsecond (ties to even), day from 07:00:00 to before 19:00:00.
_MICROS = (
    'CAST(floor("timestamp") AS BIGINT) * 1000000'
    ' + CAST(round_even(("timestamp" - floor("timestamp")) * 1000000, 0) AS BIGINT)'
)
_UTC_LABEL = (
    'CASE WHEN "timestamp" IS NULL OR isnan("timestamp") THEN NULL'
    f" WHEN hour(make_timestamp({_MICROS})) BETWEEN 7 AND 18 THEN 'day' ELSE 'night' END"
)
_ROME_LABEL = (
    'CASE WHEN "timestamp" IS NULL OR isnan("timestamp") THEN NULL'
    f" WHEN hour(timezone('Europe/Rome', make_timestamp({_MICROS})::TIMESTAMPTZ)) BETWEEN 7 AND 18"
    " THEN 'day' ELSE 'night' END"
)
_AMOUNT = "CAST(CASE WHEN isnan(viewable_time) THEN NULL ELSE viewable_time END AS DECIMAL(28,6))"
_STORED = "COALESCE(CAST(CASE WHEN isnan(viewable_time) THEN NULL ELSE viewable_time END AS DECIMAL(38,6)), 0)"

VIEWABLE_TIME_PER_PUBLISHER_SQL = f"""
SELECT publisher_id, COALESCE(CAST(sum({_AMOUNT}) AS DOUBLE), 0.0) AS viewable_time
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

EVENT_COUNT_PER_PUBLISHER_SQL = """
SELECT publisher_id, count(event_id) AS "count"
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

TOP_PUBLISHERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, publisher_id) AS INTEGER) AS "rank", publisher_id, "count"
FROM (SELECT publisher_id, count(event_id) AS "count" FROM view_events
      WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
ORDER BY "rank" LIMIT 10
"""

PUBLISHER_LEADERBOARD_SQL = """
SELECT COALESCE(string_agg(publisher_id, ',' ORDER BY n DESC, publisher_id), '') AS publishers
FROM (SELECT publisher_id, count(event_id) AS n FROM view_events WHERE publisher_id IS NOT NULL
      GROUP BY publisher_id ORDER BY n DESC, publisher_id LIMIT 10)
"""

LATEST_BATCH_TOP_PUBLISHERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, publisher_id) AS INTEGER) AS "rank", publisher_id, "count"
FROM (SELECT publisher_id, count(event_id) AS "count" FROM view_events
      WHERE publisher_id IS NOT NULL AND batch_id = (SELECT max(batch_id) FROM view_events)
      GROUP BY publisher_id)
ORDER BY "rank" LIMIT 10
"""

TOP_PUBLISHERS_PER_BATCH_SQL = """
SELECT batch_id, "rank", publisher_id, "count" FROM (
  SELECT batch_id, publisher_id, "count",
         CAST(row_number() OVER (PARTITION BY batch_id ORDER BY "count" DESC, publisher_id) AS INTEGER) AS "rank"
  FROM (SELECT batch_id, publisher_id, count(event_id) AS "count" FROM view_events
        WHERE publisher_id IS NOT NULL GROUP BY batch_id, publisher_id))
WHERE "rank" <= 10
"""

CLIP_SET_PER_PUBLISHER_SQL = """
SELECT publisher_id,
       COALESCE(list_sort(list(DISTINCT clip) FILTER (WHERE clip IS NOT NULL)), []::VARCHAR[]) AS unique_clips
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

CLIP_COUNT_PER_PUBLISHER_SQL = """
SELECT publisher_id, count(DISTINCT clip) AS unique_clips_count
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

CLIP_LIST_PER_PUBLISHER_SQL = """
SELECT publisher_id, COALESCE(string_agg(DISTINCT clip, ',' ORDER BY clip), '') AS clips,
       count(DISTINCT clip) AS unique_clips_count
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

PUBLISHER_CLIP_PAIRS_SQL = """
SELECT DISTINCT publisher_id, clip FROM view_events WHERE publisher_id IS NOT NULL AND clip IS NOT NULL
UNION ALL
SELECT publisher_id, NULL FROM view_events WHERE publisher_id IS NOT NULL
GROUP BY publisher_id HAVING count(clip) = 0
"""

PUBLISHER_SUMMARY_SQL = f"""
SELECT publisher_id, viewable_time, "count", unique_clips_count,
       CAST(row_number() OVER (ORDER BY "count" DESC, publisher_id) AS INTEGER) AS "rank"
FROM (SELECT publisher_id, COALESCE(CAST(sum({_AMOUNT}) AS DOUBLE), 0.0) AS viewable_time,
             count(event_id) AS "count", count(DISTINCT clip) AS unique_clips_count
      FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
"""

LATEST_EVENT_PER_PUBLISHER_SQL = """
SELECT publisher_id, event_id, "timestamp" FROM view_events WHERE publisher_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY publisher_id
  ORDER BY CASE WHEN isnan("timestamp") THEN NULL ELSE "timestamp" END DESC NULLS LAST, event_id DESC NULLS LAST) = 1
"""

CUMULATIVE_PUBLISHER_TOTALS_SQL = f"""
SELECT batch_id, publisher_id,
       CAST(sum(n) OVER w AS BIGINT) AS "count",
       CAST(sum(t) OVER w AS DOUBLE) AS viewable_time
FROM (SELECT batch_id, publisher_id, count(event_id) AS n, COALESCE(sum({_AMOUNT}), 0) AS t
      FROM view_events WHERE publisher_id IS NOT NULL GROUP BY batch_id, publisher_id)
WINDOW w AS (PARTITION BY publisher_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LEADERBOARD_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM view_events),
per AS (SELECT batch_id, publisher_id, count(event_id) AS n FROM view_events
        WHERE publisher_id IS NOT NULL GROUP BY batch_id, publisher_id),
cum AS (SELECT b.batch_id AS upto, per.publisher_id, sum(per.n) AS n
        FROM b JOIN per ON per.batch_id <= b.batch_id GROUP BY b.batch_id, per.publisher_id),
ranked AS (SELECT upto, publisher_id, n,
                  row_number() OVER (PARTITION BY upto ORDER BY n DESC, publisher_id) AS r FROM cum)
SELECT b.batch_id, COALESCE(string_agg(publisher_id, ',' ORDER BY r), '') AS publishers
FROM b LEFT JOIN ranked ON ranked.upto = b.batch_id AND ranked.r <= 10
GROUP BY b.batch_id
"""

EVENT_DAYNIGHT_LABEL_SQL = f"""
SELECT event_id, "timestamp",
       CASE WHEN "timestamp" IS NULL OR isnan("timestamp") THEN NULL ELSE make_timestamp({_MICROS}) END AS wall_time,
       {_UTC_LABEL} AS daynight
FROM view_events
"""

COUNTRY_DAYNIGHT_VIEWS_SQL = f"""
SELECT country, daynight, count(*) AS "count"
FROM (SELECT country, {_UTC_LABEL} AS daynight FROM view_events)
WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY country, daynight
"""

COUNTRY_DAYNIGHT_VIEWS_TZ_SQL = f"""
SELECT country, daynight, count(*) AS "count"
FROM (SELECT country, {_ROME_LABEL} AS daynight FROM view_events)
WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY country, daynight
"""

CUMULATIVE_COUNTRY_DAYNIGHT_SQL = f"""
SELECT batch_id, country, daynight,
       CAST(sum(n) OVER (PARTITION BY country, daynight ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS "count"
FROM (SELECT batch_id, country, daynight, count(*) AS n
      FROM (SELECT batch_id, country, {_UTC_LABEL} AS daynight FROM view_events)
      WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY batch_id, country, daynight)
"""

COUNTRY_DAYNIGHT_PIVOT_SQL = f"""
SELECT country, count(*) FILTER (WHERE daynight = 'day') AS "day",
       count(*) FILTER (WHERE daynight = 'night') AS night
FROM (SELECT country, {_UTC_LABEL} AS daynight FROM view_events)
WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY country
"""

MERGE_VIEWABLE_TIME_SQL = f"""
SELECT publisher_id, CAST(sum(t) AS DOUBLE) AS viewable_time FROM (
  SELECT publisher_id, {_STORED} AS t FROM prior_publisher_totals
  UNION ALL
  SELECT publisher_id, COALESCE(sum({_AMOUNT}), 0) FROM view_events
  WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
GROUP BY publisher_id
"""

MERGE_PUBLISHER_COUNTS_SQL = """
SELECT publisher_id, CAST(sum(n) AS BIGINT) AS "count" FROM (
  SELECT publisher_id, COALESCE("count", 0) AS n FROM prior_publisher_totals
  UNION ALL
  SELECT publisher_id, count(event_id) FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
GROUP BY publisher_id
"""

MERGED_TOP_PUBLISHERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY "count" DESC, publisher_id) AS INTEGER) AS "rank", publisher_id, "count"
FROM ({MERGE_PUBLISHER_COUNTS_SQL})
ORDER BY "rank" LIMIT 10
"""

MERGE_CLIP_SETS_SQL = """
WITH pairs AS (
  SELECT publisher_id, unnest(COALESCE(unique_clips, []::VARCHAR[])) AS clip FROM prior_publisher_clips
  UNION ALL
  SELECT publisher_id, NULL FROM prior_publisher_clips
  UNION ALL
  SELECT publisher_id, clip FROM view_events WHERE publisher_id IS NOT NULL)
SELECT publisher_id,
       COALESCE(list_sort(list(DISTINCT clip) FILTER (WHERE clip IS NOT NULL)), []::VARCHAR[]) AS unique_clips,
       count(DISTINCT clip) AS unique_clips_count
FROM pairs GROUP BY publisher_id
"""

MERGE_COUNTRY_COUNTS_SQL = f"""
SELECT country, daynight, CAST(sum(n) AS BIGINT) AS "count" FROM (
  SELECT DISTINCT country, daynight, COALESCE("count", 0) AS n FROM prior_country_daynight
  UNION ALL
  SELECT country, daynight, count(*) FROM (SELECT country, {_UTC_LABEL} AS daynight FROM view_events)
  WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY country, daynight)
GROUP BY country, daynight
"""

INCREMENTAL_BATCH_UPDATE_SQL = f"""
WITH fresh AS (SELECT * FROM view_events WHERE batch_id NOT IN (SELECT batch_id FROM applied_batches)),
totals AS (
  SELECT publisher_id, sum(t) AS t, sum(n) AS n FROM (
    SELECT publisher_id, {_STORED} AS t, COALESCE("count", 0) AS n FROM prior_publisher_totals
    UNION ALL
    SELECT publisher_id, COALESCE(sum({_AMOUNT}), 0), count(event_id) FROM fresh
    WHERE publisher_id IS NOT NULL GROUP BY publisher_id)
  GROUP BY publisher_id),
clips AS (
  SELECT publisher_id, count(DISTINCT clip) AS c FROM (
    SELECT publisher_id, unnest(COALESCE(unique_clips, []::VARCHAR[])) AS clip FROM prior_publisher_clips
    UNION ALL
    SELECT publisher_id, NULL FROM prior_publisher_clips
    UNION ALL
    SELECT publisher_id, clip FROM fresh WHERE publisher_id IS NOT NULL)
  GROUP BY publisher_id)
SELECT COALESCE(totals.publisher_id, clips.publisher_id) AS publisher_id,
       COALESCE(CAST(totals.t AS DOUBLE), 0.0) AS viewable_time,
       CAST(COALESCE(totals.n, 0) AS BIGINT) AS "count",
       COALESCE(clips.c, 0) AS unique_clips_count
FROM totals FULL OUTER JOIN clips ON totals.publisher_id = clips.publisher_id
"""

RESET_RUNNING_TOTALS_SQL = """
SELECT publisher_id, viewable_time, "count" FROM prior_publisher_totals WHERE false
"""

RUNNING_STATISTICS_FROM_FILES_SQL = f"""
SELECT publisher_id, COALESCE(CAST(sum({_AMOUNT}) AS DOUBLE), 0.0) AS viewable_time,
       count(event_id) AS "count", count(DISTINCT clip) AS unique_clips_count
FROM view_events WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""

def _totals(events: str) -> str:
    """Publisher totals over ``events`` alone."""
    return f"""
SELECT publisher_id, COALESCE(CAST(sum({_AMOUNT}) AS DOUBLE), 0.0) AS viewable_time,
       count(event_id) AS "count", count(DISTINCT clip) AS unique_clips_count
FROM {events} WHERE publisher_id IS NOT NULL GROUP BY publisher_id
"""


WITHDRAW_DELIVERY_BATCH_SQL = _totals("(FROM view_events WHERE batch_id <> 12)")

PUBLISHER_STATISTICS_WITH_CORRECTIONS_SQL = _totals("""(
  SELECT * FROM view_events QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id ORDER BY batch_id DESC, CASE WHEN isnan("timestamp") THEN NULL ELSE "timestamp" END DESC NULLS LAST,
    viewable_time DESC NULLS LAST, clip DESC NULLS LAST, country DESC NULLS LAST, publisher_id DESC NULLS LAST) = 1)""")

# What the stored totals hold after the pending batches are folded in, without what they held before.
CHANGED_STATISTICS_EXPORT_SQL = f"""
{INCREMENTAL_BATCH_UPDATE_SQL}
EXCEPT
({INCREMENTAL_BATCH_UPDATE_SQL.replace("FROM view_events WHERE", "FROM view_events WHERE false AND", 1)})
"""

DELIVERY_QUALITY_REPORT_SQL = """
WITH first AS (SELECT batch_id, count(*) AS n FROM (
  SELECT min(batch_id) AS batch_id FROM view_events WHERE event_id IS NOT NULL GROUP BY event_id) GROUP BY batch_id)
SELECT e.batch_id, count(*) AS events,
       count(*) FILTER (clip IS NULL OR country IS NULL OR event_id IS NULL OR publisher_id IS NULL OR viewable_time IS NULL
         OR isnan(viewable_time) OR "timestamp" IS NULL OR isnan("timestamp")) AS incomplete,
       count(*) FILTER (country NOT IN ('IT', 'FR', 'EN', 'US', 'CH', 'RU', 'DE', 'NE', 'JP')) AS unknown_country,
       count(event_id) - COALESCE(any_value(first.n), 0) AS repeated
FROM view_events e LEFT JOIN first ON e.batch_id = first.batch_id GROUP BY e.batch_id
"""
