"""Null-safe unions of set-valued cells.

A stored clip set may be null or hold null elements; neither adds a clip.  The
union of any number of such cells is a sorted array of distinct strings (binary
order), never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _clean(c: Column) -> Column:
    return F.filter(F.coalesce(c, F.array().cast("array<string>")), lambda x: x.isNotNull())


def sorted_set_union(*cols: Column | str) -> Column:
    """Union of array<string> columns, nulls treated as empty, sorted, distinct."""
    if not cols:
        return F.array().cast("array<string>")
    arrays = [_clean(F.col(c) if isinstance(c, str) else c) for c in cols]
    acc = F.array_distinct(arrays[0])
    for a in arrays[1:]:
        acc = F.array_union(acc, a)
    return F.array_sort(acc)
