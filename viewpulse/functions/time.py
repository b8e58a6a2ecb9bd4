"""Event time: epoch seconds to wall-clock time and the day/night label.

Event times arrive as epoch seconds in a double.  They become wall-clock time
rounded to the nearest microsecond, ties to even, in an explicit time zone that
does not depend on the session time zone.  The rounding is exact: the whole
seconds and the fraction are split first, and ``fraction * 1e6`` is exact in
double arithmetic for any timestamp of the last and next few centuries, so a
value a fraction of a microsecond before 07:00:00 rounds to 07:00:00.

Everything is a built-in expression and runs inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Microseconds since the epoch fit a bigint up to about 9.22e12 seconds, so a
# time sent in milliseconds is still labelled; only times beyond are not.
_MAX_ABS_SECONDS = 9.2e12

# Day runs from 07:00:00 inclusive to 19:00:00 exclusive, local wall time.
DAY_START_HOUR = 7
NIGHT_START_HOUR = 19



def _epoch_ntz() -> Column:
    # A string cast to timestamp_ntz involves no time zone (a datetime literal would).
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_time(ts: Column | str) -> Column:
    """Whether an event time can be labelled: not null, NaN, infinite or out of range."""
    return F.abs(_col(ts)) < F.lit(_MAX_ABS_SECONDS)


def epoch_micros(ts: Column | str) -> Column:
    """Epoch seconds (double) to epoch microseconds (bigint), half-even.

    Null, NaN, infinite and out-of-range inputs give null.
    """
    t = _col(ts)
    t = F.when(has_time(t), t)
    whole = F.floor(t)
    frac_us = F.rint((t - whole) * F.lit(1e6)).cast("bigint")
    return whole * F.lit(1_000_000) + frac_us


def wall_time(ts: Column | str, tz: str = "UTC") -> Column:
    """Local wall-clock time (timestamp_ntz) of an epoch-seconds column in ``tz``.

    The zone's offset and daylight-saving rule at that instant apply.  The
    session time zone plays no part.
    """
    utc = F.timestamp_add("MICROSECOND", epoch_micros(ts), _epoch_ntz())
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def daynight(ts: Column | str, tz: str = "UTC") -> Column:
    """``'day'`` from 07:00:00 to before 19:00:00 local time, else ``'night'``.

    Null when the event time is null, NaN or out of range, so that such events
    are left out of the per-country counts instead of being called night.
    """
    wt = wall_time(ts, tz)
    h = F.hour(wt)
    return F.when(h.isNull(), F.lit(None).cast("string")).when(
        (h >= DAY_START_HOUR) & (h < NIGHT_START_HOUR), F.lit("day")
    ).otherwise(F.lit("night"))
