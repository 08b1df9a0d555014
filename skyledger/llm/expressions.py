"""Native Spark expressions shared by several operators. None of them uses a Python UDF."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import bind_once

# Matches runs of digits, a-z and non-ASCII characters. Assumes A-Z has already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words, lowercasing A-Z. Null yields an empty array."""
    return F.regexp_extract_all(
        ascii_lower(null_to_empty(text)), F.lit(WORD_PATTERN), 0
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a compact document grouping key that distinguishes texts with duplicate or null ids."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, which must not contain nulls."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.concat(matches, F.array(F.lit(False))), False) - 1).cast(
        "int"
    )


def running_totals(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    A scan with doubling strides is O(n log n), whereas a fold that appends to an array would be O(n^2).
    """

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    def compute_prefix_sums(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
            numbers,
            scan_step,
        )

    return bind_once(values.cast("array<bigint>"), compute_prefix_sums)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range ``[start, end)``."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, embedded in the query plan as a single literal."""
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")
        )
    )
