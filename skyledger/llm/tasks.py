"""Helpers for running NumPy and tokenizer code in Spark tasks on chunks of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Built = TypeVar("Built")

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Text bytes or list elements per chunk, small enough for the derived arrays to fit in the CPU cache.
CHUNK_SIZE = 1 << 18

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def chunked_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to small chunks of texts or lists, never splitting a value.

    Spark sizes batches by row count, so long texts can make them very large. This sets the session's byte
    limit per batch unless one is already configured.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_chunks(batch))

    return F.arrow_udf(apply_in_chunks, result_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and caches the result across tasks.

    ``args`` are broadcast, so they must be plain values of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    get_lengths = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = (
        np.cumsum(get_lengths(values).fill_null(0).to_numpy(), dtype=np.int64)
        // CHUNK_SIZE
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    ):
        yield values.slice(start, end - start)
