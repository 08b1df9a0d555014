"""Streaming ingestion of LLM responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.layers import Layers
from skyledger.plans.narration import store_responses
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import StoredTable, Warehouse
from skyledger.streaming.files import Pace, write_table_stream, read_table_stream


def stream_ingest_responses(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append the first valid response for each station-day to ``narratives`` as calls are logged.

    The earliest call takes precedence within a micro-batch, and existing rows are never overwritten.
    Rejected items are written to ``rejected_items``.
    """
    layers = Layers(spark, data)
    warehouse = Warehouse(spark, warehouse_dir)

    def write_batch(_table: StoredTable, batch_df: DataFrame, _batch_id: int) -> None:
        store_responses(layers, None, batch_df, warehouse)

    calls_df = read_table_stream(spark, data, "narrative_calls", pace)
    return write_table_stream(
        warehouse, "narratives", calls_df, write_batch, pace
    ).drop("generated_at")
