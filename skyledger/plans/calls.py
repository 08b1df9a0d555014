"""Reports on the text model call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import responses
from skyledger.plans.layers import Layers
from skyledger.sources.inputs import Data
from skyledger.window import DEFAULT_WINDOW, DateWindow


def classify_response_items(spark: SparkSession, data: Data) -> DataFrame:
    """Parse the logged responses and label each item as accepted or with its rejection reason."""
    return responses.classify_items(
        responses.parse_response_items(Layers(spark, data).calls)
    )


def enforce_answer_schema(spark: SparkSession, data: Data) -> DataFrame:
    """Report whether each call's response conforms to the requested response schema."""
    return responses.validate_response_schema(
        Layers(spark, data).calls, responses.build_response_schema()
    )


def batch_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute per-request metrics: records sent, items received and discarded, and narratives added."""
    layers = Layers(spark, data)
    return responses.batch_metrics(layers.calls, layers.narratives)


def stalled_runs(spark: SparkSession, data: Data) -> DataFrame:
    """Audit runs against the stop condition: three consecutive answered batches with no valid item."""
    return responses.summarize_stalled_runs(Layers(spark, data).calls)


def unanswered_keys(spark: SparkSession, data: Data) -> DataFrame:
    """List station-days that were sent but never received a valid response, with their attempts."""
    return responses.find_unanswered_keys(Layers(spark, data).calls)


def model_daily_usage(spark: SparkSession, data: Data) -> DataFrame:
    """Report requests per text model and day, and when each daily quota was exhausted."""
    return responses.compute_daily_usage(Layers(spark, data).calls)


def backlog_forecast(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the requests and days of quota each text model needs to clear the backlog."""
    layers = Layers(spark, data, window)
    return responses.forecast_backlog(layers.calls, layers.pending_keys)
