"""Write and download files with exact names, which Spark's built-in writers do not support.

Lines are encoded and compressed in chunks, so even a single large file is distributed across tasks.
Gzip allows concatenated members, so the final step only copies bytes, one chunk at a time.
Executors access the output directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import gzip
import os
import posixpath
import shutil
import sys
import urllib.request
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from http.client import HTTPException
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_BLOCK = 100_000
_GZIP_LEVEL = 3
_TIMEOUT_SECONDS = 120
_CHUNK_SCHEMA = "file_path string, position bigint, record_count bigint, content binary"


def with_file_exists(files_df: DataFrame, folder_uri: str) -> DataFrame:
    """Add a ``present`` column indicating whether ``file_path`` exists in the directory, checked on the executors."""
    _ensure_local_folder(folder_uri)

    def check_files_exist(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, root = _resolve_filesystem(folder_uri)
        for batch in batches:
            file_infos = store.get_file_info(
                [f"{root}/{file_path}" for file_path in batch["file_path"].to_pylist()]
            )
            yield batch.append_column(
                "present", pa.array([info.is_file for info in file_infos], pa.bool_())
            )

    return files_df.mapInArrow(
        check_files_exist,
        files_df.withColumn("present", F.lit(None).cast("boolean")).schema,
    )


def build_ordered_chunks(lines_df: DataFrame) -> DataFrame:
    """Encode (file_path, line_no, line) rows as file chunks, preserving line order."""
    blocks_df = lines_df.withColumn(
        "block", F.floor(F.col("line_no") / _LINES_PER_BLOCK)
    )
    sorted_df = blocks_df.repartition("file_path", "block").sortWithinPartitions(
        "file_path", "line_no"
    )
    return sorted_df.mapInArrow(partial(_encode_chunks, ""), _CHUNK_SCHEMA)


def build_unordered_chunks(lines_df: DataFrame, suffix: str = "") -> DataFrame:
    """Encode (file_path, line) rows as file chunks, with no ordering guarantee.

    Short paths are cheaper to shuffle and sort. Callers that append to the paths later must pass that ``suffix``.
    """
    rebalanced_df = lines_df.hint("rebalance", "file_path").sortWithinPartitions(
        "file_path"
    )
    placeholder = F.lit(0).cast("bigint")
    return rebalanced_df.withColumns(
        {"block": placeholder, "line_no": placeholder}
    ).mapInArrow(partial(_encode_chunks, suffix), _CHUNK_SCHEMA)


def write_files(
    files_df: DataFrame, chunks_df: DataFrame, folder_uri: str
) -> DataFrame:
    """Return (file_path, record_count) for each file in ``files_df``. Evaluating the result writes the files.

    Files without chunks are written empty. Writes are atomic and existing files are skipped,
    so tasks can be safely retried at any point.
    """
    _ensure_local_folder(folder_uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _resolve_filesystem(folder_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_path, chunks in groupby(rows, itemgetter("file_path")):
            record_count = _write_chunks(store, f"{root}/{file_path}", chunks)
            yield pa.record_batch(
                {"file_path": [file_path], "record_count": [record_count]}
            )

    empty_content = F.when(
        F.col("file_path").endswith(".gz"), F.lit(gzip.compress(b"", mtime=0))
    ).otherwise(F.lit(b""))
    empty_chunks_df = files_df.select(
        "file_path",
        F.lit(0).cast("bigint").alias("record_count"),
        empty_content.alias("content"),
    )
    partitioned_df = chunks_df.unionByName(
        empty_chunks_df, allowMissingColumns=True
    ).repartition("file_path")
    sorted_df = partitioned_df.sortWithinPartitions(
        "file_path", F.asc_nulls_last("position")
    )
    return sorted_df.mapInArrow(
        write_partition, "file_path string, record_count bigint"
    )


def download_files(
    files_df: DataFrame, folder_uri: str, max_connections: int
) -> DataFrame:
    """Return (file_path, size_bytes, error_text) per (file_path, url) row. Evaluating the result runs the downloads.

    A failed download leaves no file at its target path and does not stop the others.
    """
    _ensure_local_folder(folder_uri)

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        store, root = _resolve_filesystem(folder_uri)
        schema = pa.schema(
            {
                "file_path": pa.string(),
                "size_bytes": pa.int64(),
                "error_text": pa.string(),
            }
        )
        for batch in batches:
            results = [
                row | _download(store, row["url"], f"{root}/{row['file_path']}")
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    partitioned_df = files_df.select("file_path", "url").repartition(
        max_connections, "file_path"
    )
    return partitioned_df.mapInArrow(
        download_partition, "file_path string, size_bytes bigint, error_text string"
    )


def _ensure_local_folder(folder_uri: str) -> None:
    """Create a ``file:`` directory on the driver. If executors then cannot see it, it is not on a shared mount."""
    scheme, _, location = folder_uri.partition(":")
    if scheme == "file":
        os.makedirs(location, exist_ok=True)


def _resolve_filesystem(folder_uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, location = folder_uri.partition(":")
    if scheme == "file":
        if not os.path.isdir(location):
            raise FileNotFoundError(f"{folder_uri} is not shared with the executors")
        return pyarrow.fs.LocalFileSystem(), location
    return pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(location, '/:@')}"
    )


def _encode_chunks(
    suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one chunk per run of consecutive rows in a batch that share a file and block."""
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[column]).run_ends.to_pylist()
            for column in ("file_path", "block")
        )
        start = 0
        for end in sorted(set().union(*run_ends)):
            file_path = batch["file_path"][start].as_py()
            lines = pa.ListArray.from_arrays(
                [start, end], batch["line"].cast(pa.binary())
            )
            content = pc.binary_join(lines, b"\n")[0].as_py() + b"\n"
            chunk = {
                "file_path": [file_path],
                "position": [batch["line_no"][start].as_py()],
                "record_count": [end - start],
                "content": [
                    (
                        gzip.compress(content, _GZIP_LEVEL, mtime=0)
                        if (file_path + suffix).endswith(".gz")
                        else content
                    )
                ],
            }
            yield pa.record_batch(chunk)
            start = end


def _write_chunks(
    store: pyarrow.fs.FileSystem, path: str, chunks: Iterator[dict]
) -> int:
    if store.get_file_info(path).is_file:
        return sum(chunk["record_count"] for chunk in chunks)
    record_count = 0
    with _open_atomic_writer(store, path) as stream:
        for chunk in chunks:
            stream.write(chunk["content"])
            record_count += chunk["record_count"]
    return record_count


def _download(store: pyarrow.fs.FileSystem, url: str, path: str) -> dict:
    try:
        if not store.get_file_info(path).is_file:
            with urllib.request.urlopen(
                url, timeout=_TIMEOUT_SECONDS
            ) as response, _open_atomic_writer(store, path) as stream:
                shutil.copyfileobj(response, stream)
                if stream.tell() != int(
                    response.headers.get("Content-Length", stream.tell())
                ):
                    raise OSError(f"the transfer broke off after {stream.tell()} bytes")
    except (OSError, HTTPException) as error:
        return {"error_text": str(error)}
    return {"size_bytes": store.get_file_info(path).size}


@contextmanager
def _open_atomic_writer(
    store: pyarrow.fs.FileSystem, path: str
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``path`` on success."""
    store.create_dir(posixpath.dirname(path))
    temp_path = f"{path}.{uuid4().hex}.tmp"
    with store.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    store.move(temp_path, path)
