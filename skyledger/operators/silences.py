"""Sessionize station arrivals into reporting periods and detect the gaps between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import filter_by_stations


def compute_landing_spans(arrivals: DataFrame, max_gap_days: int) -> DataFrame:
    """Return each station's ``first`` and ``last`` arrival per bucket of ``max_gap_days`` days.

    A longer gap cannot fit inside one bucket, so intermediate arrivals can be dropped.
    """
    bucket = F.floor(F.unix_date(F.to_date("landed_at")) / max_gap_days)
    grouped = arrivals.groupBy("station_id", bucket)
    return grouped.agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    ).select("station_id", "first", "last")


def merge_spans(spans: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each station's spans that overlap or are at most ``max_gap_days`` apart."""
    station_window = Window.partitionBy("station_id").orderBy("first", "last")
    previous_end = F.max("last").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "resumes",
            F.col("first") > previous_end + F.lit(timedelta(days=max_gap_days)),
        )
        .withColumn("period", F.count_if("resumes").over(station_window))
        .groupBy("station_id", "period")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("period")
    )


def find_reporting_gaps(
    periods: DataFrame, target_list: DataFrame, max_gap_days: int
) -> DataFrame:
    """Find gaps longer than ``max_gap_days`` for the target stations.

    An ongoing gap is measured up to the latest arrival from any station.
    """
    latest_arrival = periods.agg(F.max("last")).scalar()
    resumed_at = F.lead("first").over(Window.partitionBy("station_id").orderBy("first"))
    gaps = filter_by_stations(periods, target_list).select(
        "station_id",
        F.col("last").alias("silent_since"),
        resumed_at.alias("resumed_at"),
    )
    return gaps.filter(
        F.coalesce("resumed_at", latest_arrival)
        > F.col("silent_since") + F.lit(timedelta(days=max_gap_days))
    )
