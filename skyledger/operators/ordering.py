"""Ranking operators that avoid moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.workspace import materialize

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


def with_global_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    width: str | None = None,
) -> DataFrame:
    """Number all rows from 0 by ``order_by``, which should have no ties. Each row spans ``width`` positions (default 1).

    Rows are sorted into range partitions and numbered within each. Only the partition sizes are
    collected, to compute the global offsets. The sorted rows are materialized first because
    recomputing the sort could produce different partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    size = F.count("*")
    local_position = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    if width:
        size = F.sum(width)
        local_position = F.sum(width).over(
            Window.partitionBy(partition_id).orderBy(output_col)
        ) - F.col(width)
    partition_sizes = dict(sorted_df.groupBy(partition_id).agg(size).collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(output_col, partition_offset + local_position)


def with_lead_value(
    df: DataFrame, value: Column, offset: int, output_col: str
) -> DataFrame:
    """Add the ``value`` from the row at ``position + offset``, implementing ``lead`` as a self-join."""
    shifted = df.select(
        (F.col("position") - offset).alias("position"), value.alias(output_col)
    )
    return df.join(shifted, "position", "left")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, ranked from 1.

    Spark applies a rank limit of up to 1000 on both sides of the shuffle, so each task emits
    at most ``limit`` rows of even the largest group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(F.col(output_col) <= limit)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``, limited before the shuffle as in :func:`top_per_group`."""
    return top_per_group(df, group_by, order_by, 1, "_rank").drop("_rank")
