"""Narrative generation for published days: backlog planning, model requests and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import backlog, prompts, responses, writing
from skyledger.operators.backlog import BATCH_SIZE
from skyledger.operators.daily import DAY_HEADER_COLUMNS, metric_columns
from skyledger.operators.joins import build_key_prefilter
from skyledger.operators.merging import insert_missing_rows
from skyledger.operators.stations import with_expected_elements
from skyledger.plans.layers import Layers
from skyledger.session import run_concurrently
from skyledger.sources.exports import write_export
from skyledger.sources.formats import LOSSLESS_CSV, PARQUET
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import StoredTable, Warehouse
from skyledger.sources.workspace import materialize
from skyledger.window import DEFAULT_WINDOW, DateWindow


def pending_station_days(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """List the published station-days that have no narrative yet."""
    layers = Layers(spark, data, window)
    return layers.unnarrated([]).join(layers.targets, "station_id")


def next_batch(
    spark: SparkSession,
    data: Data,
    window: DateWindow = DEFAULT_WINDOW,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next batch of pending station-days with all their daily values.

    The batch keys are selected first, so only readings for the stations in the batch are pivoted.
    """
    layers = Layers(spark, data, window)
    batch_keys_df = backlog.get_first_batch(layers.pending_keys, batch_size)
    keys, columns = run_concurrently(
        spark, batch_keys_df.collect, lambda: layers.columns
    )
    pending_days = layers.unnarrated(columns).filter(
        F.col("station_id").isin(sorted({key.station_id for key in keys}))
    )
    enriched_days = pending_days.join(layers.headers, "station_id").select(
        *DAY_HEADER_COLUMNS, *metric_columns(pending_days)
    )
    return backlog.get_first_batch(enriched_days, batch_size)


def batch_plan(
    spark: SparkSession,
    data: Data,
    window: DateWindow = DEFAULT_WINDOW,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Split the whole backlog into consecutive batches in submission order."""
    return backlog.with_batches(Layers(spark, data, window).pending_keys, batch_size)


def expected_element_sets(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Return the set of metrics that each target station's narratives may mention."""
    layers = Layers(spark, data, window)
    element_sets = with_expected_elements(layers.targets, layers.expected)
    return element_sets.select(
        "station_id", "elements", F.size("elements").alias("element_count")
    )


def absence_classes(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Classify each element of every published day as never reported, unavailable that day, or present."""
    layers = Layers(spark, data, window)
    return writing.classify_absences(
        with_expected_elements(layers.day_values, layers.expected), layers.columns
    )


def pruned_records(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Serialise each pending day as JSON, omitting metrics that its station never reports."""
    layers = Layers(spark, data, window)
    stations = with_expected_elements(layers.headers, layers.expected)
    return writing.build_pruned_records(
        layers.unnarrated(layers.columns).join(stations, "station_id"), layers.columns
    )


def prompt_batches(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Export one request per backlog batch to the ``prompt_batches`` folder, ready for any client to send."""
    layers = Layers(spark, data, window)
    stations = with_expected_elements(layers.headers, layers.expected)
    requests = build_narrative_requests(
        layers,
        backlog.with_station_batches(
            layers.unnarrated(layers.columns), stations, batch_size
        ),
    )
    formatted_keys = F.transform(
        "sent_keys",
        lambda key: prompts.format_station_day_key(key["station_id"], key["obs_date"]),
    )
    output_dir = f"{Warehouse(spark, warehouse_dir).path}/prompt_batches"
    return write_export(
        requests.withColumn("sent_keys", formatted_keys), output_dir, PARQUET
    )


def render_narratives(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Render a factual narrative for every published day from a template, without a language model."""
    layers = Layers(spark, data, window)
    return writing.render_narratives(
        with_expected_elements(layers.day_values, layers.expected), layers.columns
    )


def generate_narratives(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Insert a narrative from the logged model responses for each published day that lacks one.

    Returns the stored table, with ``is_new`` marking rows that are not in the input narratives.
    """
    layers = Layers(spark, data, window)
    stored = store_responses(
        layers, layers.day_keys, layers.calls, Warehouse(spark, warehouse_dir)
    )
    input_keys = layers.narratives.select(
        *STATION_DAY_KEY, F.lit(False).alias("is_new")
    )
    return (
        stored.join(input_keys, STATION_DAY_KEY, "left")
        .fillna({"is_new": True})
        .drop("call_id")
    )


def export_narratives_csv(
    spark: SparkSession, data: Data, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the narratives to the ``narratives_csv`` folder as CSV with a header, and return the exported rows."""
    output_dir = f"{Warehouse(spark, warehouse_dir).path}/narratives_csv"
    return write_export(Layers(spark, data).narratives, output_dir, LOSSLESS_CSV)


def days_to_narrate(
    layers: Layers, days: DataFrame, narratives: DataFrame
) -> DataFrame:
    """Return the daily rows that have no narrative, with the elements each narrative may mention."""
    return with_expected_elements(
        backlog.get_pending_days(days, narratives), layers.expected
    )


def build_narrative_requests(layers: Layers, batched_days: DataFrame) -> DataFrame:
    """Build narrative requests from :func:`days_to_narrate` rows that have been assigned to batches."""
    return prompts.build_requests(
        batched_days,
        writing.record(layers.columns),
        layers.elements,
        prompts.WRITING_RULES,
    )


def get_narrative_table(layers: Layers, warehouse: Warehouse) -> StoredTable:
    """Get or create the ``narratives`` table, seeding a new one with any input narratives.

    The schema adds ``call_id`` to the input columns: the model call that produced the narrative, if known.
    """
    table = warehouse.table("narratives")
    if not table.exists():
        table.replace(
            layers.narratives.withColumn("call_id", F.lit(None).cast("bigint"))
        )
    return table


def store_responses(
    layers: Layers,
    days: DataFrame | None,
    calls: DataFrame,
    warehouse: Warehouse,
    batch: int = -1,
) -> DataFrame:
    """Append accepted responses for pending days, limited to ``days`` if given, and return the narrative table.

    Items that are incomplete or have an unknown key are written to ``rejected_items``.
    """
    table, items = run_concurrently(
        layers.spark,
        lambda: get_narrative_table(layers, warehouse),
        lambda: materialize(responses.parse_response_items(calls)),
    )
    insert_missing_rows(
        warehouse.table("rejected_items"),
        responses.rejected_items(items),
        responses.ITEM_KEY,
    )
    accepted_items = responses.get_accepted_daily_items(items)
    if days is not None:
        accepted_items = accepted_items.join(days, STATION_DAY_KEY, "left_semi")
    stored = table.read(
        narrow=build_key_prefilter(
            responses.get_valid_daily_items(items), STATION_DAY_KEY
        )
    )
    return table.append(
        to_narrative_rows(backlog.get_pending_days(accepted_items, stored)), batch
    ).read()


def store_templates(layers: Layers, days: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a template narrative for each pending row in ``days`` and return the narrative table."""
    table = get_narrative_table(layers, warehouse)
    return table.append(
        to_narrative_rows(
            render_template_texts(layers, backlog.get_pending_days(days, table.read()))
        )
    ).read()


def render_template_texts(layers: Layers, days: DataFrame) -> DataFrame:
    """Render the template narrative for each daily row and add provenance columns."""
    narratives = writing.render_narratives(
        with_expected_elements(days, layers.expected), layers.columns
    )
    return narratives.withColumns(
        {
            "model_name": F.lit(writing.TEMPLATE_MODEL),
            "call_id": F.lit(None).cast("bigint"),
        }
    )


def to_narrative_rows(narratives: DataFrame) -> DataFrame:
    """Select the narrative table's columns, setting ``generated_at`` to the current UTC time."""
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return narratives.select(
        *STATION_DAY_KEY,
        "narrative",
        "model_name",
        now_utc.alias("generated_at"),
        "call_id",
    )
