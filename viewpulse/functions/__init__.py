"""Column expressions shared by every statistic."""

from viewpulse.functions.measures import exact_amount, amount_total, total_to_double
from viewpulse.functions.sets import sorted_set_union
from viewpulse.functions.time import daynight, epoch_micros, wall_time

__all__ = [
    "amount_total",
    "daynight",
    "epoch_micros",
    "exact_amount",
    "sorted_set_union",
    "total_to_double",
    "wall_time",
]
