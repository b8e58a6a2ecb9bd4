"""Reports: records round trips, leaderboards and the statistics document.

``to_records`` nests a statistic as one sorted array of records and
``from_records`` expands it back; it is meant for bounded statistics such as
the per-country day/night counts (two rows per country).

The statistics document comes in two layouts:

* the records layout, each statistic as records (publisher totals, the
  ranked top N with its leaderboard string, clip sets, country counts);
* the map layout, keyed by publisher or country, with comma-joined clips and
  day and night side by side.

Both are long tables, one row per record with a ``section`` column, so the
document never gathers a whole statistic into one row or one task; written
as JSON lines, it is a folder of part files that any reader can stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.operators.ranking import top_n
from viewpulse.schema import COUNTRY, PUBLISHER_ID


def to_records(stat: DataFrame, name: str = "records") -> DataFrame:
    """Nest a statistic as one row holding a sorted array of its rows as structs."""
    cols = [F.col(c) for c in stat.columns]
    return stat.agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


def from_records(records: DataFrame, name: str = "records") -> DataFrame:
    """Expand a records column back into one row per record."""
    return records.select(F.inline(F.col(name)))


def leaderboard(top: DataFrame) -> DataFrame:
    """One row, ``publishers``: ids of a ranked top-N table joined by commas in rank order.

    The empty string when the table is empty.
    """
    return top.agg(
        F.coalesce(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("rank", PUBLISHER_ID))), lambda x: x[PUBLISHER_ID]),
                ",",
            ),
            F.lit(""),
        ).alias("publishers")
    )


def clip_list(clip_sets: DataFrame) -> DataFrame:
    """``publisher_id, clips, unique_clips_count``: comma-joined sorted clips and their number."""
    return clip_sets.select(
        PUBLISHER_ID,
        F.array_join("unique_clips", ",").alias("clips"),
        F.size("unique_clips").cast("bigint").alias("unique_clips_count"),
    )


def _stamp(update_time: float | None) -> Column:
    if update_time is not None:
        return F.lit(float(update_time)).cast("double")
    return (F.unix_micros(F.current_timestamp()) / F.lit(1e6)).cast("double")


RECORD_COLUMNS = (
    ("section", "string"),
    ("publisher_id", "string"),
    ("viewable_time", "double"),
    ("count", "bigint"),
    ("rank", "int"),
    ("publishers", "string"),
    ("unique_clips", "array<string>"),
    ("unique_clips_count", "bigint"),
    ("country", "string"),
    ("daynight", "string"),
)

MAP_RECORD_COLUMNS = (
    ("section", "string"),
    ("key", "string"),
    ("viewable_time", "double"),
    ("count", "bigint"),
    ("rank", "int"),
    ("publishers", "string"),
    ("clips", "string"),
    ("unique_clips_count", "bigint"),
    ("day", "bigint"),
    ("night", "bigint"),
)


def _section(df: DataFrame, name: str, columns: tuple[tuple[str, str], ...], **values: Column) -> DataFrame:
    """Rows of one section, every column of the document present (null where unused)."""
    cols = [F.lit(name).alias("section")]
    for col, dtype in columns[1:]:
        cols.append((values[col] if col in values else F.lit(None)).cast(dtype).alias(col))
    return df.select(*cols)


def statistics_records(
    viewable_time: DataFrame,
    counts: DataFrame,
    clip_sets: DataFrame,
    country_counts: DataFrame,
    n: int = 10,
    update_time: float | None = None,
) -> DataFrame:
    """The statistics document in the records layout, one row per record.

    ``section`` names the statistic: ``viewable_time_sum_per_publisher``,
    ``top_n_publisher_by_count`` (the top ``n`` with their rank, each row
    also carrying the comma-joined leaderboard), ``unique_clips_count_per_publisher``
    and ``clips_count_per_country_day_night``.  Every row carries
    ``last_update_timestamp``.  The document stays a distributed table: no
    statistic is gathered into one row, whatever the number of publishers.
    """
    top = top_n(counts, n)
    board = leaderboard(top).select("publishers")
    col = F.col
    parts = [
        _section(viewable_time, "viewable_time_sum_per_publisher", RECORD_COLUMNS,
                 publisher_id=col(PUBLISHER_ID), viewable_time=col("viewable_time")),
        _section(top.select("rank", PUBLISHER_ID, "count", board.scalar().alias("publishers")),
                 "top_n_publisher_by_count", RECORD_COLUMNS,
                 publisher_id=col(PUBLISHER_ID), count=col("count"), rank=col("rank"), publishers=col("publishers")),
        _section(clip_sets, "unique_clips_count_per_publisher", RECORD_COLUMNS,
                 publisher_id=col(PUBLISHER_ID), unique_clips=col("unique_clips"),
                 unique_clips_count=F.size("unique_clips")),
        _section(country_counts, "clips_count_per_country_day_night", RECORD_COLUMNS,
                 country=col(COUNTRY), daynight=col("daynight"), count=col("count")),
    ]
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.unionByName(p)
    return doc.withColumn("last_update_timestamp", _stamp(update_time))


def statistics_map_records(
    viewable_time: DataFrame,
    counts: DataFrame,
    clip_sets: DataFrame,
    country_pivot: DataFrame,
    n: int = 10,
    update_time: float | None = None,
) -> DataFrame:
    """The statistics document in the map layout, one row per (section, key).

    Viewable time keyed by publisher; the top ``n`` with rank and the
    leaderboard string; clips keyed by publisher as a comma-joined list with
    their number; and day and night counts side by side keyed by country.
    """
    top = top_n(counts, n)
    board = leaderboard(top).select("publishers")
    cl = clip_list(clip_sets)
    col = F.col
    parts = [
        _section(viewable_time, "viewable_time_sum_per_publisher", MAP_RECORD_COLUMNS,
                 key=col(PUBLISHER_ID), viewable_time=col("viewable_time")),
        _section(top.select("rank", PUBLISHER_ID, "count", board.scalar().alias("publishers")),
                 "top_n_publisher_by_count", MAP_RECORD_COLUMNS,
                 key=col(PUBLISHER_ID), count=col("count"), rank=col("rank"), publishers=col("publishers")),
        _section(cl, "unique_clips_count_per_publisher", MAP_RECORD_COLUMNS,
                 key=col(PUBLISHER_ID), clips=col("clips"), unique_clips_count=col("unique_clips_count")),
        _section(country_pivot, "clips_count_per_country_day_night", MAP_RECORD_COLUMNS,
                 key=col(COUNTRY), day=col("day"), night=col("night")),
    ]
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.unionByName(p)
    return doc.withColumn("last_update_timestamp", _stamp(update_time))
