"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones are durable, and the job cannot
read the data it is replacing. Every write therefore goes to a new folder and is committed by a small
version file listing the table's folders. A job that fails before the commit leaves the table unchanged.

Upserts are written as *amendments*: delta files that are merged on read. A partition is rewritten only
once its amendments are a sizable fraction of it, keeping maintenance cost proportional to the change.

A process deletes only folders that it wrote itself. Each table is assumed to have one writer at a time.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.operators.joins import null_safe_anti_join, union_all
from skyledger.operators.ordering import first_per_group
from skyledger.operators.sizing import (
    TASK_COLUMN,
    repartition_by_allocation,
    estimate_tasks_by_partition,
)
from skyledger.sources.filesystem import Folder
from skyledger.sources.tables import create_literal_table
from skyledger.sources.workspace import new_scratch_path
from skyledger.window import DateWindow

# A partition is rewritten when its amendments exceed this fraction of its base size, or this count.
AMENDED_SHARE = 0.25
MOST_AMENDMENTS = 48
# Compaction targets FILE_BYTES per file and skips folders whose files average at least SMALL_FILE_BYTES.
# A single task reads and sorts a file's rows, which are many times larger in memory than on disk.
FILE_BYTES = 64 << 20
SMALL_FILE_BYTES = 32 << 20
_AMENDED_IN = "_amended_in_version"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """A scheme for partitioning rows by ``obs_date`` into ``<name>=<number>`` folders.

    If ``gathered``, rows are rebalanced by partition before writing, so a small partition becomes one
    file and a large one is split across tasks. Otherwise each task writes a file for every partition
    it has rows for, which suits coarse partitioning of very large tables.
    """

    name: str
    number: Callable
    gathered: bool = True

    def column(self) -> Column:
        """Return an expression for each row's partition value."""
        return self.number(F.year("obs_date"), F.month("obs_date"))

    def covering(self, window: DateWindow) -> range:
        """Return the range of partition values that covers the date window."""
        first, last = (
            self.number(day.year, day.month) for day in (window.start, window.end)
        )
        return range(first, last + 1)


BY_YEAR = Partitioning("obs_year", lambda year, month: year, gathered=False)
BY_MONTH = Partitioning("obs_month", lambda year, month: year * 100 + month)


class StoredTable:
    """A versioned table with atomic writes.

    A write may include a ``batch`` ID and metadata in ``notes``. Both are committed together with
    the rows, so a restarted job can tell which work is already done.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        by_station: bool = False,
    ) -> None:
        self.spark = spark
        self.partitioning = partitioning
        self._by_station = by_station
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.exists(_version_file(1))

    def last_batch(self) -> int:
        """Return the highest committed load or micro-batch ID, or -1 if there is none."""
        return self._current()["batch"]

    def notes(self) -> dict:
        """Return the latest committed value of each metadata key."""
        return self._current()["notes"]

    def folders(self) -> list[str]:
        """List the current version's folders. After :meth:`compact` they can be read as plain Parquet."""
        current = self._current()
        return [
            f"{self._folder.uri}/{name}"
            for name in current["folders"] + current["amendments"]
        ]

    def unused_folders(self) -> list[str]:
        """List folders of superseded or uncommitted writes, which are safe to delete while no job is running."""
        return [f"{self._folder.uri}/{name}" for name in self._unused()]

    def partitions_of(self, df: DataFrame) -> set[int] | None:
        """Collect the partition values in ``df`` (at most one per month), or return None if unpartitioned."""
        if self.partitioning is None:
            return None
        return {
            row[0] for row in df.select(self.partitioning.column()).distinct().collect()
        }

    def read(
        self,
        partitions: Collection[int] | None = None,
        narrow: RowFilter = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions`` and filtered on key columns by ``narrow``."""
        current = self._current()
        if current["schema"] is None:
            raise FileNotFoundError(f"no table is stored at {self._folder.uri}")
        return self._rows(
            _filter_version_folders(
                current, lambda name: _is_in_partitions(name, partitions)
            ),
            narrow,
        )

    def read_window(self, window: DateWindow) -> DataFrame:
        """Read the rows in the date window, pruning partitions outside it."""
        partitions = self.partitioning.covering(window) if self.partitioning else None
        return self.read(partitions).filter(window.contains())

    def held(self) -> tuple[DataFrame, int]:
        """Return the rows of all data files under the table path, including superseded ones, and the file count."""
        all_folders = [
            name for write_dir in self._writes() for name in self._folders_of(write_dir)
        ]
        df = self._load(all_folders, StructType.fromJson(self._current()["schema"]))
        return df, sum(len(self._folder.part_sizes(name)) for name in all_folders)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        batch: int = -1,
        **notes: object,
    ) -> StoredTable:
        """Create or overwrite the table, including its schema, or overwrite only the given partitions."""
        base_version = _filter_version_folders(
            self._current(), lambda name: not _is_in_partitions(name, partitions)
        )
        return self._record(self._with_rows(base_version, df), batch, notes)

    def replace_reduced(
        self,
        df: DataFrame,
        key: Sequence[str],
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> StoredTable:
        """Overwrite a partitioned table with ``aggregate(df)``, using one shuffle for aggregation and file layout.

        ``aggregate`` receives rows co-located by ``key``. It should also group by ``TASK_COLUMN``, then drop it.
        """
        partition_expr = self.partitioning.column()
        repartitioned_df = repartition_by_allocation(
            df, partition_expr, estimate_tasks_by_partition(df, partition_expr), key
        )
        no_rebalance = replace(self.partitioning, gathered=False)
        StoredTable(
            self.spark, self._folder.uri, no_rebalance, self._by_station
        ).replace(aggregate(repartitioned_df))
        return self

    def replace_unless(self, df: DataFrame, error_column: str) -> bool:
        """Overwrite the table unless ``error_column`` is true in any row. Return whether the write was committed.

        Rows are computed once and validated after writing, so the column is in the files but not the table schema.
        """
        new_folders = self._write_files(df)
        if not self._load(new_folders, df.schema).filter(F.col(error_column)).isEmpty():
            for name in new_folders:
                self._folder.remove_own(name)
            return False
        empty_version = _filter_version_folders(self._current(), lambda name: False)
        self._record(
            self._with_columns(empty_version, df.drop(error_column))
            | {"folders": new_folders},
            -1,
            {},
        )
        return True

    def append(self, df: DataFrame, batch: int = -1, **notes: object) -> StoredTable:
        """Append rows, creating the table if needed. No row may share a key with an existing amendment."""
        return self._record(self._with_rows(self._current(), df), batch, notes)

    def amend(
        self, df: DataFrame, key: Collection[str], batch: int = -1, **notes: object
    ) -> StoredTable:
        """Upsert rows using null-safe equality on ``key``. ``df`` must be unique on ``key``."""
        if not self.exists():
            return self.append(df, batch, **notes)
        version = self._with_columns(self._current(), df) | {"key": list(key)}
        new_folders = self._write_files(
            df.withColumn(_AMENDED_IN, F.lit(version["number"] + 1))
        )
        version["amendments"] = version["amendments"] + new_folders
        base_folders = _group_by_partition(version["folders"])
        amendments = _group_by_partition(version["amendments"])
        to_rewrite = {
            partition
            for partition in _group_by_partition(new_folders)
            if len(amendments[partition]) > MOST_AMENDMENTS
            or sum(self._sizes(amendments[partition]))
            > AMENDED_SHARE * sum(self._sizes(base_folders[partition]))
        }
        if to_rewrite:
            merged_df = self._rows(
                _filter_version_folders(
                    version, lambda name: _parse_partition(name) in to_rewrite
                )
            )
            version = self._with_rows(
                _filter_version_folders(
                    version, lambda name: _parse_partition(name) not in to_rewrite
                ),
                merged_df,
            )
        for name in set(new_folders) - set(version["amendments"]):
            self._folder.remove_own(name)
        return self._record(version, batch, notes)

    def compact(self) -> StoredTable:
        """Merge all amendments into the base data and combine small files, skipping already compacted data."""
        current = self._current()
        to_compact = set()
        file_counts = {}
        amendments = _group_by_partition(current["amendments"])
        for partition, names in _group_by_partition(
            current["folders"] + current["amendments"]
        ).items():
            candidates = (
                names
                if partition in amendments
                else list(filter(self._has_small_files, names))
            )
            sizes = self._sizes(candidates)
            target_count = max(1, math.ceil(sum(sizes) / FILE_BYTES))
            if partition in amendments or (
                len(sizes) > target_count
                and not set(candidates) <= set(current["compacted"])
            ):
                to_compact.update(candidates)
                file_counts[partition] = min(target_count, len(sizes))
        if not to_compact:
            return self
        df = self._rows(
            _filter_version_folders(current, lambda name: name in to_compact)
        )
        version = self._with_rows(
            _filter_version_folders(current, lambda name: name not in to_compact),
            df,
            file_counts,
        )
        return self._record(version | {"compacted": version["folders"]}, -1, {})

    def remove_superseded(self) -> list[str]:
        """Delete the unused folders written by this process, and return those left by other runs.

        This invalidates DataFrames read from the table before its latest commit.
        """
        return [
            f"{self._folder.uri}/{name}"
            for name in self._unused()
            if not self._folder.remove_own(name)
        ]

    def _rows(self, version: dict, narrow: RowFilter = lambda df: df) -> DataFrame:
        schema = StructType.fromJson(version["schema"])
        amendments = _group_by_partition(version["amendments"])
        unamended_df = narrow(
            self._load(
                [
                    name
                    for name in version["folders"]
                    if _parse_partition(name) not in amendments
                ],
                schema,
            )
        )
        if not amendments:
            return unamended_df
        base_df = narrow(
            self._load(
                [
                    name
                    for name in version["folders"]
                    if _parse_partition(name) in amendments
                ],
                schema,
            )
        )
        updates_df = narrow(
            self._load(
                version["amendments"],
                StructType(list(schema)).add(_AMENDED_IN, "integer"),
            )
        )
        latest_df = first_per_group(
            updates_df, version["key"], [F.desc(_AMENDED_IN)]
        ).drop(_AMENDED_IN)
        return union_all(
            [
                unamended_df,
                null_safe_anti_join(base_df, updates_df, version["key"]),
                latest_df,
            ]
        )

    def _load(self, names: Collection[str], schema: StructType) -> DataFrame:
        if not names:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._folder.uri}/{name}" for name in names)
        )

    def _with_columns(self, version: dict, df: DataFrame) -> dict:
        schema = df.schema.toNullable()
        has_rows = version["folders"] or version["amendments"]
        if (
            has_rows
            and schema.simpleString()
            != StructType.fromJson(version["schema"]).simpleString()
        ):
            raise ValueError(
                f"{self._folder.uri} has other columns; rebuild it as a whole"
            )
        return version | {"schema": schema.jsonValue()}

    def _with_rows(
        self, version: dict, df: DataFrame, file_counts: Mapping[int, int] | None = None
    ) -> dict:
        return self._with_columns(version, df) | {
            "folders": version["folders"] + self._write_files(df, file_counts)
        }

    def _record(self, version: dict, batch: int, notes: dict) -> StoredTable:
        number = version["number"] + 1
        new_version = version | {
            "number": number,
            "batch": max(batch, version["batch"]),
            "notes": version["notes"] | notes,
        }
        self._folder.create_text(_version_file(number), json.dumps(new_version))
        return self

    def _write_files(
        self, df: DataFrame, file_counts: Mapping[int, int] | None = None
    ) -> list[str]:
        """Write ``df`` to a new folder. ``file_counts`` optionally caps the number of files per partition."""
        write_dir = self._folder.new_subfolder("data/")
        partition_cols, partition_expr = [], F.lit(0)
        if self.partitioning:
            partition_cols = [self.partitioning.name]
            partition_expr = self.partitioning.column()
            df = df.withColumn(self.partitioning.name, partition_expr)
        if file_counts:
            df = repartition_by_allocation(
                df, partition_expr, file_counts, df.columns
            ).drop(TASK_COLUMN)
        elif self.partitioning and self.partitioning.gathered:
            df = df.hint("rebalance", *partition_cols)
        if self._by_station:
            df = df.sortWithinPartitions(*partition_cols, "station_id")
        df.write.parquet(
            f"{self._folder.uri}/{write_dir}", partitionBy=partition_cols or None
        )
        return self._folders_of(write_dir)

    def _writes(self) -> list[str]:
        return [f"data/{name}" for name in self._folder.names("data")]

    def _unused(self) -> list[str]:
        """List fully unreferenced write directories, plus the unreferenced partitions of the remaining ones."""
        current, unused = self._current(), []
        referenced = {*current["folders"], *current["amendments"]}
        for write_dir in self._writes():
            names = set(self._folders_of(write_dir))
            unused += sorted(names - referenced) if names & referenced else [write_dir]
        return unused

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partitioning is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._folder.names(write_dir)
            if "=" in name
        ]

    def _sizes(self, names: Iterable[str]) -> list[int]:
        return [size for name in names for size in self._folder.part_sizes(name)]

    def _has_small_files(self, name: str) -> bool:
        sizes = self._folder.part_sizes(name)
        return sum(sizes) < SMALL_FILE_BYTES * len(sizes)

    def _current(self) -> dict:
        """Load the latest version. Numbers are contiguous and streams create many, so find it by binary search."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(_version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        defaults = {"number": 0, "batch": -1, "notes": {}, "schema": None, "key": None}
        defaults |= {"folders": [], "amendments": [], "compacted": []}
        if upper_bound == 1:
            return defaults
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return defaults | json.loads(
            self._folder.read_text(_version_file(latest_number))
        )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _parse_partition(folder: str) -> int:
    """Parse the partition value from a folder name. Unpartitioned tables use partition 0."""
    return int(folder.partition("=")[2] or 0)


def _is_in_partitions(folder: str, partitions: Collection[int] | None) -> bool:
    return partitions is None or _parse_partition(folder) in partitions


def _group_by_partition(folders: Iterable[str]) -> dict[int, list[str]]:
    grouped = defaultdict(list)
    for folder in folders:
        grouped[_parse_partition(folder)].append(folder)
    return grouped


def _filter_version_folders(version: dict, predicate: Callable[[str], bool]) -> dict:
    return version | {
        kind: list(filter(predicate, version[kind]))
        for kind in ("folders", "amendments")
    }


# Tables that are read or updated by date range. All others are unpartitioned.
_PARTITIONING = {
    "daily_weather": BY_MONTH,
    "current_observations": BY_MONTH,
    "distinct_observations": BY_MONTH,
    "typed_observations": BY_YEAR,
}
# Tables that serve lookups for a few stations. Their files are sorted by station to enable data skipping.
_STATION_KEYED_TABLES = {
    "daily_weather",
    "current_observations",
    "distinct_observations",
    "narratives",
}


class Warehouse:
    """A directory of stored tables. Defaults to a new scratch path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (
            str(path).rstrip("/") if path else new_scratch_path(spark, "warehouse")
        )

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(
            self.spark,
            f"{self.path}/{name}",
            _PARTITIONING.get(name),
            name in _STATION_KEYED_TABLES,
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current snapshot of every stored table, keyed by name."""
        candidates = {
            name: self.table(name) for name in Folder(self.spark, self.path).names(".")
        }
        return {
            name: table.read() for name, table in candidates.items() if table.exists()
        }
