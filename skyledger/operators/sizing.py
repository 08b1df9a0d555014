"""Size shuffle partitions so that rows per task stay constant as a table grows.

Spark sizes tasks by compressed bytes. Readings compress to a few bytes each but need dozens of
times more memory in a sort or hash table, so those stages are sized by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import lookup

ROWS_PER_TASK_SETTING = "spark.skyledger.rowsPerTask"
ROWS_PER_TASK = 1_500_000
TASK_COLUMN = "_task"


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for ``spark.skyledger.rowsPerTask`` rows per task, with at least one task per core."""
    spark = df.sparkSession
    return max(
        _tasks_for_row_count(spark, df.count()), spark.sparkContext.defaultParallelism
    )


def estimate_tasks_by_partition(df: DataFrame, partition_col: Column) -> dict[int, int]:
    """Return the task count for each value of a low-cardinality partition column, such as month."""
    row_counts = df.groupBy(partition_col).count().collect()
    return {
        partition: _tasks_for_row_count(df.sparkSession, row_count)
        for partition, row_count in sorted(row_counts)
    }


def repartition_by_allocation(
    df: DataFrame,
    partition_col: Column,
    task_counts: Mapping[int, int],
    key_cols: Sequence[str],
) -> DataFrame:
    """Allocate dedicated tasks to each partition value and hash its rows across them by ``key_cols``.

    Task IDs map directly to Spark partitions, since hashing them would overload some and leave others empty.
    The ID is added as ``TASK_COLUMN``; a grouping that includes it needs no further shuffle.
    """
    offsets = dict(
        zip(task_counts, accumulate(task_counts.values(), initial=0), strict=False)
    )
    offset, task_count = (
        lookup(F.col(TASK_COLUMN), mapping, "int") for mapping in (offsets, task_counts)
    )
    with_task_id = df.withColumn(TASK_COLUMN, partition_col).withColumn(
        TASK_COLUMN, offset + F.pmod(F.xxhash64(*key_cols), task_count).cast("int")
    )
    return with_task_id.repartitionById(
        max(1, sum(task_counts.values())), F.col(TASK_COLUMN)
    )


def _tasks_for_row_count(spark: SparkSession, row_count: int) -> int:
    return math.ceil(
        row_count / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))
    )
