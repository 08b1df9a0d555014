"""Validate stored narratives against their source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import prose
from skyledger.functions.columns import any_of, all_not_null, matching_labels
from skyledger.keys import READING_KEY, STATION_DAY_KEY
from skyledger.operators.elements import Element
from skyledger.operators.ordering import top_per_group
from skyledger.operators.prompts import format_station_day_key
from skyledger.operators.writing import is_expected

# Half a unit in a narrative's last decimal place, plus a margin for floating-point error.
TOLERANCE = 0.051


def mention_matches(mention: Column, element: Element, tolerance: float) -> Column:
    """Return whether a mention matches the element's unit and, within ``tolerance``, its daily value."""
    same_unit = mention["unit"] == prose.ascii_lower(F.lit(element.unit))
    within_tolerance = F.abs(mention["number"] - F.col(element.column)) < tolerance
    return all_not_null(element.column) & within_tolerance & same_unit


def _with_mentions(narratives: DataFrame, elements: Sequence[Element]) -> DataFrame:
    return narratives.withColumn(
        "found",
        prose.extract_mentions(
            F.col("narrative"), (element.unit for element in elements)
        ),
    )


def check_numbers(
    narratives: DataFrame,
    daily_df: DataFrame,
    elements: Sequence[Element],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add a ``mentions`` count, the ``unmatched`` numbers and a ``status`` to each narrative.

    A number can match any of the day's values with the same unit. Whether it is attributed to
    the correct metric is checked in :mod:`skyledger.operators.attribution`.
    """
    metrics = [element for element in elements if element.column in daily_df.columns]
    joined = narratives.join(
        daily_df.withColumn("published", F.lit(True)), STATION_DAY_KEY, "left"
    )
    unmatched = F.filter(
        "found",
        lambda mention: ~any_of(
            mention_matches(mention, metric, tolerance) for metric in metrics
        ),
    )
    checked = _with_mentions(joined, elements).withColumns(
        {"mentions": F.size("found"), "unmatched": unmatched["number"]}
    )
    status = (
        F.when(F.isnull("published"), "no_source")
        .when(F.col("mentions") == 0, "no_numbers")
        .when(F.size("unmatched") > 0, "divergent")
        .otherwise("ok")
    )
    return checked.select(
        *narratives.columns, "mentions", "unmatched", status.alias("status")
    )


def find_rule_violations(
    narratives: DataFrame,
    daily_df: DataFrame,
    elements: Sequence[Element],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row per narrative and violated writing rule. ``daily_df`` must include the expected ``elements``."""
    metrics = [element for element in elements if element.column in daily_df.columns]
    text = F.col("narrative")

    def is_trace(element: Element) -> Column:
        return F.col(element.trace_column).eqNullSafe(True)

    def is_omitted(element: Element) -> Column:
        is_mentioned = F.exists(
            "found", lambda mention: mention_matches(mention, element, tolerance)
        )
        return all_not_null(element.column) & ~is_trace(element) & ~is_mentioned

    has_trace = any_of(is_expected(metric) & is_trace(metric) for metric in metrics)
    has_gap = any_of(
        is_expected(metric) & F.isnull(metric.column) for metric in metrics
    )
    mentions_trace = prose.contains_ignore_case(text, "trace")
    mentions_gap = prose.contains_ignore_case(text, "unavailable")
    violations = matching_labels(
        {
            "trace_unsaid": has_trace & ~mentions_trace,
            "trace_invented": ~has_trace & mentions_trace,
            "gap_unsaid": has_gap & ~mentions_gap,
            "gap_invented": ~has_gap & mentions_gap,
            "value_omitted": any_of(
                is_expected(metric) & is_omitted(metric) for metric in metrics
            ),
            "other_date": F.exists(
                prose.extract_dates(text),
                lambda day: day != F.col("obs_date").cast("string"),
            ),
        }
    )
    joined = _with_mentions(narratives.join(daily_df, STATION_DAY_KEY), elements)
    return joined.select(*STATION_DAY_KEY, F.explode(violations).alias("violation"))


def evaluate_narratives(
    number_checks: DataFrame, attributions: DataFrame, violations: DataFrame
) -> DataFrame:
    """Return each narrative's ``judgement`` and first ``reason`` from the number, attribution and rule checks."""
    misattribution_message = F.format_string(
        "%s %s is said of %s, but is the value of %s.",
        "number",
        "unit",
        "said_of",
        F.col("fits")[0],
    )
    misattributions = attributions.filter(all_not_null("said_of")).select(
        *STATION_DAY_KEY, misattribution_message.alias("mix_up")
    )
    summary = (
        misattributions.unionByName(violations, allowMissingColumns=True)
        .groupBy(*STATION_DAY_KEY)
        .agg(
            F.min("mix_up").alias("mix_up"),
            F.array_join(F.sort_array(F.collect_set("violation")), ", ").alias(
                "broken"
            ),
        )
    )
    failure_reason = F.coalesce(
        F.concat(
            F.lit("No metric with that unit is "),
            F.get("unmatched", 0).cast("string"),
            F.lit("."),
        ),
        "mix_up",
        F.concat(F.lit("It breaks the writing rules: "), "broken", F.lit(".")),
    )
    is_orphan = F.col("status") == "no_source"
    judgement = (
        F.when(is_orphan, "no_source")
        .when(failure_reason.isNull(), "faithful")
        .otherwise("unfaithful")
    )
    reason = F.when(
        ~is_orphan, F.coalesce(failure_reason, F.lit("No check finds a fault."))
    )
    return number_checks.join(summary, STATION_DAY_KEY, "left").select(
        *STATION_DAY_KEY, judgement.alias("judgement"), reason.alias("reason")
    )


def find_stale_values(narratives: DataFrame, converted: DataFrame) -> DataFrame:
    """Return values that increased or first arrived after their day's narrative was generated.

    ``converted`` must include ``landed_at``. Only the first arrival of each value matters, so
    re-sent readings are deduplicated before the join with the narratives.
    """
    value = F.col("value_converted")
    first_arrivals = converted.groupBy(*READING_KEY, value).agg(
        F.min("landed_at").alias("landed_at")
    )
    generation_times = narratives.filter(all_not_null("generated_at")).select(
        *STATION_DAY_KEY, "generated_at"
    )
    compared = (
        first_arrivals.join(generation_times, STATION_DAY_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.when(F.col("landed_at") <= F.col("generated_at"), value)).alias(
                "value_then"
            ),
            F.max(value).alias("value_now"),
            F.max_by("landed_at", value).alias("changed_at"),
        )
    )
    return compared.filter(~F.col("value_then").eqNullSafe(F.col("value_now")))


def find_narratives_to_withdraw(
    number_checks: DataFrame, stale_values: DataFrame
) -> DataFrame:
    """Return the rows from :func:`check_numbers` to regenerate or drop, each with a ``reason``."""
    stale_days = stale_values.select(
        *STATION_DAY_KEY, F.lit(True).alias("stale")
    ).distinct()
    status = F.col("status")
    reason = (
        F.when(status == "no_source", "orphan")
        .when(F.col("stale"), "stale")
        .when(status == "divergent", status)
    )
    classified = number_checks.join(stale_days, STATION_DAY_KEY, "left").withColumn(
        "reason", reason
    )
    return classified.filter(all_not_null("reason")).drop(
        "mentions", "unmatched", "status", "stale"
    )


def model_provenance(number_checks: DataFrame) -> DataFrame:
    """Summarize narrative counts, generation times and the numeric divergence rate per text model."""
    model_stats = number_checks.groupBy("model_name").agg(
        F.count("*").alias("narrative_count"),
        F.count_distinct("station_id").alias("stations"),
        F.min("generated_at").alias("first_at"),
        F.max("generated_at").alias("last_at"),
        F.count_if(F.col("status").isin("ok", "divergent")).alias("checked"),
        F.count_if(F.col("status") == "divergent").alias("divergent"),
    )
    return model_stats.withColumn(
        "divergent_share", F.try_divide("divergent", "checked")
    )


def sample_per_model(narratives: DataFrame, sample_size: int = 25) -> DataFrame:
    """Return a deterministic sample of each text model's narratives: those with the smallest key hashes."""
    hashed = narratives.withColumn(
        "digest",
        F.sha2(format_station_day_key(F.col("station_id"), F.col("obs_date")), 256),
    )
    sample = top_per_group(
        hashed, ["model_name"], ["digest"], sample_size, "sample_rank"
    )
    return sample.select(*STATION_DAY_KEY, "model_name", "sample_rank", "narrative")
