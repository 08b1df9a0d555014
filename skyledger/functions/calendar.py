"""Date expressions for months, adjacent days and day-of-month bitmasks.

``bit_or`` over :func:`day_bit` collects distinct days in a regular aggregation, so readings are
deduplicated before the shuffle and no separate ``distinct`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def adjacent_day_value(
    value: Column | str, offset: int, window_spec: WindowSpec
) -> Column:
    """Return the value for the next (``offset`` 1) or previous (-1) calendar day, or null if that day is missing.

    ``window_spec`` must be ordered by ``obs_date``, with one row per day in each partition.
    """
    is_adjacent = F.lead("obs_date", offset).over(window_spec) == F.date_add(
        "obs_date", offset
    )
    return F.when(is_adjacent, F.lead(value, offset).over(window_spec))


def day_bit(day: Column | str) -> Column:
    """Return a bitmask with only the date's day of month set. Day 1 is the least significant bit."""
    return _power_of_two(F.dayofmonth(day) - 1)


def first_days_mask(num_days: Column) -> Column:
    """Return a bitmask of the first ``num_days`` days of a month."""
    return _power_of_two(F.least(num_days, F.lit(31))) - 1


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)
