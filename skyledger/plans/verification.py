"""Validation of stored narratives against the daily table, and withdrawal of those that fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import attribution, backlog, fact_checks
from skyledger.operators.daily import convert_units
from skyledger.operators.joins import filter_by_stations, union_all
from skyledger.operators.merging import insert_missing_rows
from skyledger.operators.stations import with_expected_elements
from skyledger.plans.layers import Layers
from skyledger.plans.narration import get_narrative_table
from skyledger.sources.inputs import Data
from skyledger.sources.warehouse import Warehouse
from skyledger.sources.workspace import materialize
from skyledger.window import DEFAULT_WINDOW, DateWindow

BUILT_IN_JUDGE = "built-in checks"


def verify_parity(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Check that the narrative count matches the number of published station-days."""
    layers = Layers(spark, data, window)
    return backlog.parity(
        layers.day_keys, layers.narratives if layers.has("narratives") else None
    )


def reconcile_narrative_keys(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Reconcile narratives with daily rows by key, since equal counts can hide missing and orphaned rows."""
    layers = Layers(spark, data, window)
    return backlog.reconcile_keys(layers.day_keys, layers.narratives)


def validate_narrative_numbers(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Check the numbers with units in each narrative against its daily row and flag mismatches."""
    return _check_narrative_numbers(Layers(spark, data, window)).select(
        *STATION_DAY_KEY, "mentions", "unmatched", "status"
    )


def narrative_rule_audit(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find narratives that violate the writing rules on values, trace amounts, missing data and other days."""
    layers = Layers(spark, data, window)
    daily_df = with_expected_elements(layers.day_values, layers.expected)
    return fact_checks.find_rule_violations(
        layers.narratives, daily_df, layers.elements
    )


def misattributed_numbers(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find numbers that match the daily row but are attributed to the wrong metric, such as a low given as the high.

    Covers narratives and any drafts, distinguished by ``origin``. A number whose clause does not identify
    a metric is also returned, as 'unjudged', so that ambiguous cases are not mistaken for passes.
    """
    layers = Layers(spark, data, window)
    return _attribute_mentions(layers, layers.day_values).filter(
        F.col("verdict") != "confirmed"
    )


def judge_drafts(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Judge each text of a trial in ``narrative_drafts`` by the built-in checks, before that style is adopted."""
    return judge_by_checks(Layers(spark, data, window), "narrative_drafts")


def judge_by_checks(layers: Layers, origin: str) -> DataFrame:
    """Evaluate each narrative in the ``origin`` table for numeric accuracy, metric attribution and rule compliance."""
    daily_df = materialize(layers.day_values)
    matches_origin = F.col("origin") == origin
    narratives = _union_narrative_texts(layers).filter(matches_origin)
    evaluations = fact_checks.evaluate_narratives(
        fact_checks.check_numbers(narratives, daily_df, layers.elements),
        _attribute_mentions(layers, daily_df).filter(matches_origin),
        fact_checks.find_rule_violations(
            narratives,
            with_expected_elements(daily_df, layers.expected),
            layers.elements,
        ),
    )
    return evaluations.withColumn(
        "judge_name", F.when(F.col("judgement") != "no_source", BUILT_IN_JUDGE)
    )


def stale_narratives(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Find narratives whose daily values were changed by readings that landed after generation."""
    return _find_stale_values(Layers(spark, data, window))


def model_provenance(
    spark: SparkSession, data: Data, window: DateWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Report narrative counts, generation times and the frequency of numeric mismatches per model."""
    return fact_checks.model_provenance(
        _check_narrative_numbers(Layers(spark, data, window))
    )


def sample_narratives(spark: SparkSession, data: Data) -> DataFrame:
    """Return a deterministic sample of 25 narratives per model for manual review."""
    return fact_checks.sample_per_model(Layers(spark, data).narratives)


def requeue_bad_narratives(
    spark: SparkSession,
    data: Data,
    warehouse_dir: str | None = None,
    window: DateWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Move orphaned, stale and divergent narratives to ``withdrawn_narratives`` so they can be regenerated.

    The audit table is written first. If the job stops between the two writes, the narratives exist in
    both tables until the next run detects them again and completes the move.
    """
    layers = Layers(spark, data, window)
    warehouse = Warehouse(spark, warehouse_dir)
    narrative_table = get_narrative_table(layers, warehouse)
    audit_table = warehouse.table("withdrawn_narratives")
    current_layers = layers.using(narratives=narrative_table.read())
    to_withdraw = materialize(
        fact_checks.find_narratives_to_withdraw(
            _check_narrative_numbers(current_layers), _find_stale_values(current_layers)
        )
    )
    insert_missing_rows(audit_table, to_withdraw, [*STATION_DAY_KEY, "generated_at"])
    if not to_withdraw.isEmpty():
        narrative_table.replace(
            narrative_table.read().join(to_withdraw, STATION_DAY_KEY, "left_anti")
        )
    return audit_table.read()


def _union_narrative_texts(layers: Layers) -> DataFrame:
    tables = {"narratives": layers.narratives}
    if layers.has("narrative_drafts"):
        tables["narrative_drafts"] = layers.source("narrative_drafts")
    return union_all(
        df.select(F.lit(name).alias("origin"), *STATION_DAY_KEY, "narrative")
        for name, df in tables.items()
    )


def _attribute_mentions(layers: Layers, days: DataFrame) -> DataFrame:
    mentions = materialize(
        attribution.match_mentions(
            _union_narrative_texts(layers), days, layers.elements
        )
    )
    return attribution.attribute_mentions(mentions, layers.elements)


def _check_narrative_numbers(layers: Layers) -> DataFrame:
    return fact_checks.check_numbers(
        layers.narratives, layers.day_values, layers.elements
    )


def _find_stale_values(layers: Layers) -> DataFrame:
    converted_readings = convert_units(layers.landings, layers.elements, "landed_at")
    return fact_checks.find_stale_values(
        filter_by_stations(layers.narratives, layers.target_list), converted_readings
    )
