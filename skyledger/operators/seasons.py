"""Fit an annual temperature curve to each station using harmonic regression."""

from __future__ import annotations

from datetime import date
from math import tau

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def fit_yearly_curves(
    daily_df: DataFrame,
    origin: date,
    metric: str = "tmax",
    min_days: int = 180,
    outlier_threshold: float = 12.0,
) -> DataFrame:
    """Fit ``intercept + cos_weight cos a + sin_weight sin a`` to each station by least squares.

    The angle ``a`` is 0 at ``origin`` and has a period of one year. The weights are computed in
    closed form from the station's covariances, so the fit and residuals share a single shuffle.
    """
    angle = F.datediff("obs_date", F.lit(origin)) * (tau / DAYS_PER_YEAR)
    samples = daily_df.select(
        "station_id",
        F.col(metric).alias("y"),
        F.cos(angle).alias("c"),
        F.sin(angle).alias("s"),
    ).filter(F.isnotnull("y"))
    moments = {
        "days": F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in "ycs"},
        **{a + b: F.covar_pop(a, b) for a, b in ("cc", "ss", "cs", "cy", "sy")},
    }
    station_window = Window.partitionBy("station_id")
    with_moments = samples.withColumns(
        {name: moment.over(station_window) for name, moment in moments.items()}
    )

    cc, ss, cs, cy, sy = map(F.col, ("cc", "ss", "cs", "cy", "sy"))
    determinant = cc * ss - cs * cs
    weights = {
        "cos_weight": F.try_divide(cy * ss - sy * cs, determinant),
        "sin_weight": F.try_divide(sy * cc - cy * cs, determinant),
    }

    def seasonal_term(cos_col: str, sin_col: str):
        return F.col("cos_weight") * F.col(cos_col) + F.col("sin_weight") * F.col(
            sin_col
        )

    fitted = (
        with_moments.filter(F.col("days") >= min_days)
        .withColumns(weights)
        .withColumn("intercept", F.col("mean_y") - seasonal_term("mean_c", "mean_s"))
    )
    residual = F.col("y") - F.col("intercept") - seasonal_term("c", "s")
    return fitted.groupBy("station_id").agg(
        F.count("*").cast("int").alias("days"),
        *(F.first(name).alias(name) for name in ("intercept", *weights)),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
        F.count_if(F.abs(residual) > outlier_threshold).cast("int").alias("far_days"),
    )
