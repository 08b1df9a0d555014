"""Tests for the physical plan properties that determine how the jobs scale on a large cluster."""

import re
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import backlog, revisions
from skyledger.operators.joins import (
    BROADCAST_BYTES_CONF,
    join_lookup,
    filter_readings_by_stations,
)
from skyledger.plans import (
    calls,
    maintenance,
    narration,
    quality,
    staging,
    verification,
)
from skyledger.plans.layers import Layers
from skyledger.session import SQL_DEFAULTS, build_session, run_concurrently
from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)\)", plan)
    ]


def test_staging_needs_no_shuffle(spark, messy):
    assert "Exchange" not in get_physical_plan(staging.stage_observations(spark, messy))


def test_date_window_filter_is_pushed_down_to_raw_readings_scan(spark, messy):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)",
        get_physical_plan(staging.stage_observations(spark, messy)),
    )
    assert "GreaterThanOrEqual(observation_date,20220401)" in pushed_filters


def test_daily_enrichment_uses_one_join_that_shuffles_only_above_broadcast_threshold(
    spark, messy, settings
):
    settings(NO_BROADCAST)
    assert extract_shuffle_keys(get_physical_plan(Layers(spark, messy).daily)) == [
        STATION_DAY_KEY
    ]
    settings({BROADCAST_BYTES_CONF: "0"})
    assert extract_shuffle_keys(get_physical_plan(Layers(spark, messy).daily)) == [
        STATION_DAY_KEY,
        ["station_id"],
        ["station_id"],
    ]


def test_pending_day_selection_and_batching_each_use_one_shuffle(
    spark, messy, settings
):
    settings(NO_BROADCAST)
    layers = Layers(spark, messy)
    batched_df = backlog.with_station_batches(
        layers.unnarrated(layers.columns), layers.headers
    )
    for df in (layers.unnarrated(layers.columns), batched_df):
        assert len(re.findall(r"\) Exchange\nInput.*max#", get_physical_plan(df))) == 1
    assert collect_sorted_rows(
        batched_df, *STATION_DAY_KEY, "batch_id", "batch_position"
    ) == collect_sorted_rows(narration.batch_plan(spark, messy))


@pytest.mark.parametrize("job", [calls.classify_response_items, calls.batch_metrics])
def test_result_plan_does_not_reparse_response_json(spark, messy, job):
    assert "from_json" not in get_physical_plan(job(spark, messy))


def test_narrative_numbers_are_extracted_once(spark, messy):
    assert (
        get_physical_plan(verification.validate_narrative_numbers(spark, messy)).count(
            "regexp_extract_all(narrative"
        )
        == 1
    )


def test_readings_are_partially_aggregated_before_single_shuffle(
    spark, messy, settings
):
    settings(NO_BROADCAST | {BROADCAST_BYTES_CONF: "0"})
    plan = get_physical_plan(Layers(spark, messy).daily)
    assert "Broadcast" not in plan
    assert extract_shuffle_keys(plan)[0] == ["station_id", "obs_date"]
    assert ["station_id", "obs_date"] not in extract_shuffle_keys(plan)[1:]
    assert plan.index("partial_max") < plan.index("hashpartitioning")


def test_small_target_station_list_uses_broadcast_semi_join(spark, messy, settings):
    settings(NO_BROADCAST)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        staging.convert_units(spark, messy)
    )


def test_date_is_parsed_once_across_multiple_filters(spark, messy):
    assert (
        get_physical_plan(
            Layers(spark, messy).daily.filter("obs_date > '2023-01-01'")
        ).count("make_date")
        == 1
    )


def test_single_element_check_uses_predicate_pushdown_and_column_pruning(spark, messy):
    plan = get_physical_plan(quality.tmax_out_of_range(spark, messy))
    assert "EqualTo(element,TMAX)" in plan
    assert "m_flag" not in plan and "landed_at" not in plan


def test_next_batch_avoids_global_sort_of_backlog(spark, messy):
    plan = get_physical_plan(narration.next_batch(spark, messy))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert re.search(
        r"PushedFilters: .*(EqualTo|In)\(station_id.*\nReadSchema: .*observation_date",
        plan,
    )


@pytest.mark.parametrize(
    "job", [maintenance.latest_observations, verification.sample_narratives]
)
def test_window_group_limit_is_applied_before_shuffle(spark, messy, job):
    plan = get_physical_plan(job(spark, messy))
    assert plan.index(", Partial") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    "join",
    [
        lambda readings_df, stations_df: filter_readings_by_stations(
            readings_df, stations_df, broadcast_bytes=50_000
        ),
        lambda readings_df, stations_df: join_lookup(
            readings_df, stations_df.groupBy("station_id").count(), ["station_id"]
        ),
    ],
    ids=["filter", "lookup"],
)
def test_skewed_station_key_triggers_adaptive_skew_join(spark, settings, join):
    size_conf_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    settings(
        NO_BROADCAST
        | {"spark.sql.shuffle.partitions": "32"}
        | {f"spark.sql.adaptive.{key}": "20k" for key in size_conf_keys}
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) station_id", "xxhash64(id) x"
    )
    joined_df = join(skewed_df, spark.range(2000).selectExpr("id % 999 station_id"))
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_versions_of_frequently_revised_reading_are_numbered_across_partitions(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    readings_df = spark.range(3000).selectExpr(
        "'A' station_id",
        "date '2023-01-05' obs_date",
        "'TMAX' element",
        "nullif(int(id div 3 % 2), 0) value",
        "string(null) qflag",
        "timestampadd(SECOND, id, timestamp_ntz '2023-01-06') landed_at",
    )
    history_df = revisions.build_revision_history(readings_df)
    validity_seconds = [
        F.minute(column) * 60 + F.second(column)
        for column in ("valid_from", "valid_to")
    ]
    versions_df = history_df.select("version_no", "value", *validity_seconds).toDF(
        "number", "value", "start", "end"
    )
    assert collect_sorted_rows(versions_df) == [
        (n + 1, n % 2 or None, 3 * n, 3 * n + 3 if n < 999 else None)
        for n in range(1000)
    ]


def test_session_defaults_apply_without_overriding_explicit_config(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    effective_conf = {key: build_session().conf.get(key) for key in SQL_DEFAULTS}
    assert effective_conf == SQL_DEFAULTS | {"spark.sql.session.timeZone": "Asia/Tokyo"}


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=30)

    def get_owner() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "nightly")
    assert run_concurrently(spark, get_owner, get_owner) == ["nightly", "nightly"]


def test_action_error_is_raised_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
