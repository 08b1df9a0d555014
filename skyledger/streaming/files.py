"""Helpers for reading input tables as file streams and writing streams to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.inputs import Data, Inputs
from skyledger.sources.tables import SCHEMAS, create_literal_table, table_path
from skyledger.sources.warehouse import StoredTable, Warehouse


@dataclass(frozen=True)
class Pace:
    """Rate limit and trigger settings for a file stream.

    ``max_files`` caps the files per micro-batch, oldest first. With a trigger ``interval``, such as
    '1 minute', the stream runs until stopped. Without one it processes the available data and exits.
    """

    max_files: int | None = None
    interval: str | None = None

    def source_options(self) -> dict[str, str]:
        """Return file source options that apply the rate limit and prevent old files from being skipped."""
        rate_limit = (
            {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}
        )
        # By default Spark ignores files over a week older than the newest one, which can skip restored copies.
        return {"maxFileAge": "36500d", **rate_limit}


def read_table_stream(
    spark: SparkSession, data: Data, name: str, options: Pace
) -> DataFrame:
    """Read an input table's Parquet files as a stream, ignoring incomplete ``.tmp`` files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        pathGlobFilter="*.parquet", **options.source_options()
    )
    # A glob pattern lets the path be either a single file or a directory.
    return reader.parquet(table_path(Inputs.of(data).data_dir, f"{{{name}}}"))


def write_table_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[StoredTable, DataFrame, int], object],
    options: Pace,
    output_mode: str = "append",
) -> DataFrame:
    """Pass each micro-batch and its ID to ``write_batch``, and return the named table when the stream ends.

    The checkpoint is stored in the table's directory, so the two are kept or dropped together. An
    incomplete micro-batch is replayed on restart, so ``write_batch`` must be idempotent.
    """
    table = warehouse.table(name)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(table, batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=f"{warehouse.path}/{name}/stream")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(create_literal_table(warehouse.spark, [], stream_df.schema), -1)
    return table.read()
