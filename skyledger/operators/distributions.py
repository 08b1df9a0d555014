"""Per-element distribution statistics. Map-side aggregation keeps large elements from causing skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_start
from skyledger.functions.columns import all_not_null
from skyledger.keys import STATION_DAY_KEY
from skyledger.operators.joins import join_lookup

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# 2**14 registers: at most 16 KB for a sketch, and a standard error of 0.8 %.
SKETCH_BITS = 14


def value_quantiles(converted: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute approximate ``QUANTILES`` per element and month, each within ``rank_error`` of its true rank."""
    estimates = F.percentile_approx(
        "value_converted", list(QUANTILES.values()), round(1 / rank_error)
    )
    monthly_stats = converted.groupBy(
        "element", month_start("obs_date").alias("observation_month")
    ).agg(F.count("value_converted").alias("value_count"), estimates.alias("estimates"))
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return (
        monthly_stats.filter(F.col("value_count") > 0)
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def coverage_sketches(staged: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the stations and station-days with a valid value, per element and month."""
    valid = staged.filter(
        F.col("passed_qa") & all_not_null("station_id", "element", "value")
    )
    return valid.groupBy(
        "element", month_start("obs_date").alias("observation_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("station_id"), SKETCH_BITS).alias("stations"),
        F.hll_sketch_agg(F.xxhash64(*STATION_DAY_KEY), SKETCH_BITS).alias(
            "station_days"
        ),
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Merge the monthly sketches into approximate distinct counts for each month, each year and 'all'."""
    month, year = (
        F.date_format("observation_month", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    periods = sketches.withColumn(
        "period", F.explode(F.array(month, year, F.lit("all")))
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("stations", "station_days")
    )
    return periods.groupBy("element", "period").agg(
        F.sum("row_count").alias("row_count"), *estimates
    )


def frequent_values(staged: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the raw values that make up at least ``min_percent`` of their element's non-null values.

    Instrument values have low cardinality, so exact counts cost no more than a sketch would.
    """
    counts = staged.groupBy("element", "value").agg(
        F.count("value").alias("estimated_rows")
    )
    counts = counts.filter(all_not_null("element") & (F.col("estimated_rows") > 0))
    totals = counts.groupBy("element").agg(
        F.sum("estimated_rows").alias("element_rows")
    )
    is_frequent = F.col("estimated_rows") * 100 >= F.col("element_rows") * min_percent
    return join_lookup(counts, totals, ["element"], "inner").filter(is_frequent)
