"""Tests comparing approximations with exact results, and fitted models with NumPy and held-out labels."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from skyledger.crosscheck import build_crosscheck_sql
from skyledger.operators import climates, distributions
from skyledger.operators.ordering import with_global_position
from skyledger.plans import plausibility
from skyledger.sources.tables import create_literal_table
from tests.builders import ALDER, make_reading, collect_sorted_rows, write_tables
from tests.comparison import run_sql, sample_data
from tests.messy import generate_messy_tables


@pytest.fixture(params=["sample", "messy"])
def data(request, spark, messy) -> str:
    return messy if request.param == "messy" else sample_data("sf0.01")


def run_reference_query(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_crosscheck_sql(name), data_dir).to_pandas(date_as_object=False)


def get_valid_tmax_rows(data_dir: str) -> pd.DataFrame:
    return run_reference_query("build_daily_weather", data_dir).query(
        "-60 <= tmax <= 50"
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_global_positions_are_contiguous_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    indexed_df = with_global_position(
        spark.range(5000).select((F.col("id") * 7919 % 5000).alias("key")), ["key"]
    )
    assert indexed_df.select(F.spark_partition_id()).distinct().count() == 13
    assert indexed_df.where(F.col("position") != F.col("key")).isEmpty()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    values_pdf = run_reference_query("convert_units", data).dropna(
        subset="value_converted"
    )
    groups = values_pdf.groupby(
        ["element", values_pdf.obs_date.dt.to_period("M").dt.start_time.dt.date]
    ).value_converted
    estimates = plausibility.approx_value_quantiles(spark, data).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.element, row.observation_month))
        assert row.value_count == len(group)
        for name, quantile in distributions.QUANTILES.items():
            min_rank = (group < row[name]).sum() + 1
            max_rank = (group <= row[name]).sum()
            tolerance = 0.002 * len(group) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(group)
                <= max_rank + tolerance
            )


def test_distinct_counts_from_stored_sketches(spark, data, warehouse):
    readings_pdf = (
        run_reference_query("stage_observations", data)
        .query("passed_qa")
        .dropna(subset=["station_id", "element", "value"])
    )
    periods_pdf = pd.concat(
        [
            readings_pdf.assign(period=readings_pdf.obs_date.dt.strftime(fmt))
            for fmt in ("%Y-%m", "%Y", "all")
        ]
    )
    groups = periods_pdf.groupby(["element", "period"])
    estimates = plausibility.approx_coverage_counts(
        spark, data, warehouse.path
    ).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        group = groups.get_group((row.element, row.period))
        assert row.row_count == len(group)
        assert row.stations == pytest.approx(
            group.station_id.nunique(), rel=0.05, abs=2
        )
        station_days = len(group.drop_duplicates(["station_id", "obs_date"]))
        assert row.station_days == pytest.approx(station_days, rel=0.05, abs=2)
    assert (
        warehouse.table("coverage_sketches")
        .read()
        .agg(F.max(F.length("station_days")))
        .first()[0]
        < 17_000
    )


def assert_good_clusters(result: pd.DataFrame, profiles: pd.DataFrame) -> None:
    result = result.set_index("station_id").sort_index()
    assert list(result.index) == list(profiles.index)
    num_clusters = min(5, len(profiles.drop_duplicates()))
    assert sorted(set(result.cluster_id)) == list(range(num_clusters))
    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result.annual_mean, profiles.mean(axis=1), atol=1e-8)
    np.testing.assert_allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id], atol=1e-8
    )
    assert (result.distance <= distances.min(axis=1) + 1e-8).mean() >= 0.99
    quantile_bins = (
        (result.annual_mean.rank(method="first") - 1) * num_clusters // len(result)
    )
    baseline_residuals = profiles - profiles.groupby(quantile_bins).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals**2).sum().sum() + 1e-8


@pytest.mark.parametrize(
    "levels",
    [[0] * 40 + [1, 2, 30, 31], [5] * 9, [1] * 7 + [2, 3]],
    ids=["crowd", "one", "three"],
)
def test_duplicate_profiles_do_not_produce_empty_clusters(spark, levels):
    profiles = pd.DataFrame(
        {f"S{i:02d}": [float(level)] * 12 for i, level in enumerate(levels)}
    ).T
    rows = [
        (station_id, list(profile), profile.mean())
        for station_id, profile in profiles.iterrows()
    ]
    profiles_df = create_literal_table(
        spark, rows, "station_id string, profile array<double>, annual_mean double"
    )
    assert_good_clusters(climates.cluster_profiles(profiles_df).toPandas(), profiles)


def test_clipping_iterates_and_keeps_values_at_threshold(spark, tmp_path):
    january_dates = [
        date(year, 1, 1) + timedelta(offset)
        for year in (2023, 2024)
        for offset in range(31)
    ]
    values = {
        "TMAX": [0] * 49 + [7] * 4,
        "TMIN": [0] * 50 + [10**power for power in range(1, 10)],
    }
    readings = [
        make_reading(ALDER, day, element, value)
        for element in values
        for day, value in zip(january_dates, values[element])
    ]
    ranges_df = plausibility.clipped_value_ranges(
        spark, write_tables(tmp_path, observations=readings)
    )
    assert collect_sorted_rows(
        ranges_df, "element", "rounds", "removed_days", "high_value"
    ) == [("TMAX", 0, 0, 7), ("TMIN", 9, 9, 0)]


def test_fault_scores_outperform_monthly_mean_deviation_baseline(spark, warehouse):
    scored_pdf = plausibility.predict_qa_failures(
        spark, sample_data("sf0.01"), warehouse.path
    ).toPandas()
    monthly_groups = scored_pdf.groupby(
        ["station_id", "element", pd.to_datetime(scored_pdf.obs_date).dt.to_period("M")]
    )
    baseline = (scored_pdf.value - monthly_groups.value.transform("mean")).abs()
    assert scored_pdf.score.between(0, 1).all()
    assert (
        area_under_curve(scored_pdf.score, scored_pdf.flagged)
        > area_under_curve(baseline, scored_pdf.flagged)
        > 0.7
    )
    assert warehouse.table("fault_model").exists()


def test_fault_scores_ignore_holdout_labels_and_row_order(spark, tmp_path):
    rows = [
        row
        for row in generate_messy_tables()["observations"]
        if (row[1] or "").isascii() and (row[1] or "").isdigit()
    ]
    relabeled_rows = [
        (*row[:5], "X", *row[6:]) if row[1] >= "20231001" else row for row in rows
    ]
    Random(2).shuffle(relabeled_rows)

    def compute_scores(subdir, readings):
        data_dir = write_tables(tmp_path / subdir, observations=readings)
        return collect_sorted_rows(
            plausibility.predict_qa_failures(spark, data_dir).drop("flagged")
        )

    original_scores = compute_scores("one", rows)
    relabeled_scores = compute_scores("other", relabeled_rows)
    assert original_scores and original_scores == relabeled_scores


def test_fault_scores_without_training_examples(spark, tmp_path):
    readings = [
        make_reading(ALDER, "20231001", "TMAX", 5),
        make_reading(ALDER, "20231001", "TMAX", 3, q_flag="X"),
    ]
    scored_df = plausibility.predict_qa_failures(
        spark, write_tables(tmp_path, observations=readings)
    )
    assert collect_sorted_rows(scored_df) == [
        (ALDER, date(2023, 10, 1), "TMAX", 5, True, 0.5)
    ]
