"""Exact arithmetic on viewable time.

Floating-point sums depend on how rows are split into batches and partitions.
Each viewable time is therefore taken to six decimals and summed as a decimal,
so that a table, any split of it into increments and a stream all give the
same total to the last digit.  The result is a double only at the edge.

Null, NaN and infinite values are skipped, and so is anything that a decimal
cannot hold: viewable times from 1e22 seconds and stored totals from 1e32 on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewpulse.schema import AMOUNT_TYPE, TOTAL_TYPE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _within(value: Column | str, type_: T.DecimalType) -> Column:
    """A double as a decimal of ``type_``, or null where that has no room for it."""
    v = _col(value).cast("double")
    return F.when(F.abs(v) < 10.0 ** (type_.precision - type_.scale), v).cast(type_)


def exact_amount(value: Column | str) -> Column:
    """A double measure as decimal(28,6); NaN and infinity become null."""
    return _within(value, AMOUNT_TYPE)


def stored_total(value: Column | str) -> Column:
    """A stored double total as decimal(38,6); null, NaN and infinity count as zero."""
    return F.coalesce(_within(value, TOTAL_TYPE), F.lit(0).cast(TOTAL_TYPE))


def amount_total(value: Column | str) -> Column:
    """Aggregate: exact sum of a double measure as decimal(38,6), zero if empty."""
    return F.coalesce(F.sum(exact_amount(value)), F.lit(0)).cast(TOTAL_TYPE)


def total_to_double(total: Column | str) -> Column:
    """A decimal total as the double reported to users (0.0 for null)."""
    return F.coalesce(_col(total).cast("double"), F.lit(0.0))
