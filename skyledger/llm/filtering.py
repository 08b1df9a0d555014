"""Filter out documents by id without shuffling their text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.joins import Lookup


def exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the single-column ``ids``. ``df`` is shuffled only if ``ids`` is very large."""
    (join_key,) = ids.columns
    return Lookup(ids).join(df, join_key, "left_anti").select(df["*"])
