"""Model the source's quality flags to score temperatures that it has not quality-checked.

The model is a logistic regression on five features, all derived from values and none from
flags. For training, the features are rounded and aggregated into counts. This takes one pass over
the readings and leaves fewer than 12,000 weighted rows for the solver to iterate over.
"""

from __future__ import annotations

from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_start
from skyledger.functions.columns import all_not_null
from skyledger.keys import READING_KEY, STATION_DAY_KEY, STATION_ELEMENT_KEY
from skyledger.operators.sizing import estimate_task_count
from skyledger.sources.tables import create_literal_table
from skyledger.sources.workspace import materialize

TEMPERATURES = ("TMAX", "TMIN", "TAVG")
# Each feature ranges from 0 to this upper bound. The two deviations are in degrees.
FAULT_FEATURES = {
    "off_month": 30,
    "off_adjacent_days": 15,
    "stuck": 2,
    "out_of_order": 1,
    "conflicting": 1,
}
_RAW_UNITS_PER_DEGREE = 10
_MODEL_SCHEMA = "term string, weight double"


def build_fault_examples(staged: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return the maximum value, label and features per station, day and temperature element.

    Readings are split into ``tasks`` partitions by their full key to avoid skew when a station re-sends
    its history. They are repartitioned by station only after deduplication.
    """
    tasks = tasks or estimate_task_count(staged)
    readings = (
        staged.filter(
            F.col("element").isin(*TEMPERATURES) & all_not_null("station_id", "value")
        )
        .repartition(tasks, *READING_KEY)
        .groupBy(*READING_KEY)
        .agg(
            F.max("value").alias("value"),
            F.min("value").alias("lowest"),
            F.bool_or(~F.col("passed_qa")).alias("flagged"),
        )
        .repartition(tasks, "station_id")
    )
    degrees = F.col("value") / _RAW_UNITS_PER_DEGREE
    series_window = Window.partitionBy(*STATION_ELEMENT_KEY).orderBy("obs_date")
    month_window = Window.partitionBy(*STATION_ELEMENT_KEY, month_start("obs_date"))
    prev_degrees = F.lag(degrees).over(series_window)
    next_degrees = F.lead(degrees).over(series_window)
    tmax, tmin = (
        F.max(F.when(F.col("element") == name, degrees)).over(
            Window.partitionBy(*STATION_DAY_KEY)
        )
        for name in ("TMAX", "TMIN")
    )
    features = {
        "off_month": F.abs(F.col("value") - F.avg("value").over(month_window))
        / _RAW_UNITS_PER_DEGREE,
        "off_adjacent_days": F.least(
            F.abs(degrees - prev_degrees), F.abs(degrees - next_degrees)
        ),
        "stuck": degrees.eqNullSafe(prev_degrees).cast("int")
        + degrees.eqNullSafe(next_degrees).cast("int"),
        "out_of_order": (tmax < tmin) & (F.col("element") != "TAVG"),
        "conflicting": F.col("value") != F.col("lowest"),
    }
    capped_features = (
        F.least(
            F.coalesce(features[name].cast("double"), F.lit(0.0)),
            F.lit(float(upper_bound)),
        ).alias(name)
        for name, upper_bound in FAULT_FEATURES.items()
    )
    return readings.select(*READING_KEY, "value", "flagged", *capped_features)


def train_fault_model(examples: DataFrame) -> DataFrame:
    """Fit the model and return (term, weight) rows. Fall back to the base rate if either class is missing."""
    spark = examples.sparkSession
    training_df = examples.groupBy(
        F.col("flagged").cast("double").alias("label"),
        *(F.rint(name).alias(name) for name in FAULT_FEATURES),
    ).count()
    # A fixed row order makes the solver's sums, and therefore its weights, deterministic.
    training_df = materialize(
        training_df.repartition(1).sortWithinPartitions("label", *FAULT_FEATURES)
    )
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        odds = (label_counts.get(1.0, 0) + 1) / (label_counts.get(0.0, 0) + 1)
        return create_literal_table(spark, [("intercept", log(odds))], _MODEL_SCHEMA)
    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(F.array(*FAULT_FEATURES)))
    )
    terms = [
        ("intercept", model.intercept),
        *zip(FAULT_FEATURES, model.coefficients.toArray().tolist(), strict=True),
    ]
    return create_literal_table(spark, terms, _MODEL_SCHEMA)


def score_faults(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Score each example with its predicted probability of being faulty."""
    weights = dict(
        model.filter(F.col("term").isin("intercept", *FAULT_FEATURES)).collect()
    )
    logit = sum(
        (F.col(name) * weights.get(name, 0.0) for name in FAULT_FEATURES),
        F.lit(weights["intercept"]),
    )
    return examples.select(
        *READING_KEY, "value", "flagged", (1 / (1 + F.exp(-logit))).alias("score")
    )
