"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true if all the named columns are non-null."""
    return all_of(F.isnotnull(name) for name in names)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown on it.

    Pushing a filter below a projection inlines every expression it references, so a date would
    be parsed once for each bound of a range and again for the output. Filters on a generator's
    output are not pushed down, while filters on other columns still reach the scan.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def lookup(key: Column, mapping: Mapping[str, object], data_type: str) -> Column:
    """Map ``key`` to its literal value in ``mapping``, or null if there is no match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
    for name, value in mapping.items():
        case_expr = case_expr.when(key == name, value)
    return case_expr


def typed_array(items: Iterable[Column], item_type: str) -> Column:
    """Build an array with an explicit element type, even when it is empty."""
    return F.array(*items).cast(f"array<{item_type}>")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.array_compact(typed_array(labels, "string"))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
