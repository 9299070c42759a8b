"""Calendar helpers: weeks start on Monday, day names are English."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts) -> Column:
    """The Monday of the week holding ``ts``, as a date."""
    return F.to_date(F.date_trunc("week", _col(ts)))


def day_index(ts) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(ts))


def day_name(index) -> Column:
    """English full day name of a Monday-based day index."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(index) + 1)
