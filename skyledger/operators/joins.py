"""Joins that handle data skew, where one key holds a large share of the rows.

Most jobs avoid skew by aggregating first, which collapses a hot key before the shuffle, and then
joining the small result. When rows cannot be aggregated, the other side is broadcast if its
measured size is small enough. Otherwise, adaptive query execution (AQE) splits each skewed
partition and joins every split with the matching part of the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of, total
from skyledger.sources.workspace import materialize

BROADCAST_BYTES_CONF = "spark.skyledger.broadcastBytes"
BROADCAST_BYTES = 128 << 20
# Overhead of a broadcast hash table entry, excluding its string data.
_BYTES_PER_ENTRY = 96
_MAX_PUSHDOWN_STATIONS = 200


class Lookup:
    """A lookup table, usually but not always small, that is materialized in the shared folder and measured.

    It is broadcast if it fits within ``spark.skyledger.broadcastBytes``. Otherwise both sides are
    shuffled and AQE splits the skewed partitions. The join result is the same either way.
    """

    def __init__(self, table: DataFrame) -> None:
        self.rows = materialize(table)
        entry_bytes = F.octet_length(F.to_json(F.struct("*"))) + _BYTES_PER_ENTRY
        self.count, size_bytes = self.rows.agg(F.count("*"), total(entry_bytes)).first()
        self.hinted = (
            F.broadcast(self.rows)
            if size_bytes <= _get_broadcast_threshold(table)
            else self.rows.hint("merge")
        )

    def join(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Join ``df`` to this table on a shared key column."""
        return df.join(self.hinted, key, how)


def filter_by_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep rows whose ``station_id`` has an exact match in ``stations``, which may contain duplicates.

    Apply this after aggregating by station. If the list is small enough to broadcast, Catalyst
    pushes the join down to the scan; otherwise, only the aggregated rows are shuffled.
    """
    return df.join(distinct_station_ids(stations), "station_id", "left_semi")


def filter_readings_by_stations(
    readings: DataFrame, stations: DataFrame, broadcast_bytes: int | None = None
) -> DataFrame:
    """Filter like :func:`filter_by_stations`, for unaggregated rows that may be skewed towards one station.

    Shuffling all readings is expensive enough to justify measuring the ids first and using a much
    higher broadcast threshold than Spark's own.
    """
    station_ids = distinct_station_ids(stations)
    if station_ids.agg(_estimate_key_bytes(station_ids.columns)).first()[0] <= (
        broadcast_bytes or _get_broadcast_threshold(station_ids)
    ):
        return readings.join(F.broadcast(station_ids), "station_id", "left_semi")
    return join_lookup(readings, station_ids, ["station_id"], "left_semi")


def unmatched_station_ids(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct station ids in ``df`` that are not in ``stations``."""
    return distinct_station_ids(df).join(
        distinct_station_ids(stations), "station_id", "left_anti"
    )


def distinct_station_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``station_id`` values."""
    return df.select("station_id").distinct()


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    AQE splits a skewed partition only when both sides of the join come directly from a shuffle. An
    aggregate would keep its existing partitioning for the join, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(keys), how)


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose ``keys`` have no match in ``other_df``, treating nulls as equal."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def build_key_prefilter(
    batch: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps at least the stored rows whose ``keys`` are in the batch.

    A short list of station ids is pushed down to the scan, enabling data skipping in files sorted by station.
    The keys are also broadcast if their measured size is small enough; otherwise a Bloom filter of them is used.
    """
    batch_keys = batch.select(*keys)
    can_broadcast = batch_keys.agg(_estimate_key_bytes(keys)).first()[
        0
    ] <= _get_broadcast_threshold(batch)
    num_words = _get_broadcast_threshold(batch) // _BYTES_PER_ENTRY
    station_ids = (
        [row[0] for row in distinct_station_ids(batch).take(_MAX_PUSHDOWN_STATIONS + 1)]
        if "station_id" in keys
        else [None]
    )

    def prefilter(stored: DataFrame) -> DataFrame:
        if len(station_ids) <= _MAX_PUSHDOWN_STATIONS and None not in station_ids:
            stored = stored.filter(F.col("station_id").isin(station_ids))
        if can_broadcast:
            return _filter_by_keys(stored, F.broadcast(batch_keys), keys, "left_semi")
        return (
            _bloom_filter_by_keys(stored, batch_keys, keys, num_words)
            if num_words > 0
            else stored
        )

    return prefilter


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = all_of(
        F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}")) for key in keys
    )
    return df.alias("rows").join(other_df.alias("others"), join_condition, how)


def _bloom_filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], num_words: int
) -> DataFrame:
    """Keep rows whose ``keys`` are in ``other_df``, plus false positives. Each key sets two bits in one bitmap word."""
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_bit_index(key_hash, offset)
        )
        for offset in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bitmap = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bitmap), might_contain, "left_semi")


def _extract_bit_index(key_hash: Column, offset: int) -> Column:
    return F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")


def _estimate_key_bytes(keys: Sequence[str]) -> Column:
    return total(F.octet_length(F.concat_ws("", *keys)) + _BYTES_PER_ENTRY)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(BROADCAST_BYTES)))
