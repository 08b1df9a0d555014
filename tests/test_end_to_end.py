"""End-to-end tests for the pipeline and CLI."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from skyledger import DateWindow, cli
from skyledger.config import RunConfig, load_config
from skyledger.plans import publish
from skyledger.plans.end_to_end import PipelineRun, run_end_to_end
from skyledger.plans.quality import STANDARD_SUITE
from skyledger.sources.tables import SCHEMAS, create_literal_table
from tests.builders import (
    ALDER,
    BIRCH,
    make_inventory_line,
    write_text_file,
    make_reading,
    collect_sorted_rows,
    make_station_line,
    write_tables,
)

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def data(spark, tmp_path):
    readings = [
        make_reading(ALDER, "20200105", "TMAX", 700),
        make_reading(BIRCH, "20200105", "TMAX", 70),
    ]
    return write_tables(tmp_path / "data", observations=readings, narratives=None)


def test_failed_data_tests_abort_strict_run_and_stage_runs_standalone(
    spark, data, tmp_path, warehouse, capsys
):
    config_path = tmp_path / "run.toml"
    config_path.write_text(
        f'data_dir = "{data}"\nlanding_dir = "{tmp_path}/landing"\nwarehouse_dir = "{warehouse.path}"\n'
        "stop_on_failed_tests = true\n[window]\nstart = 2020-01-01\nend = 2020-01-31\n"
    )

    def run_cli(*args):
        return cli.main([*map(str, args)], spark), capsys.readouterr().out

    exit_code, stdout = run_cli("run", config_path)
    assert exit_code == 1 and "daily_tmax_range" in stdout
    assert (
        "days: 2, narratives: None, parity: NOT_GENERATED"
        in run_cli("verify", config_path)[1]
    )
    assert run_cli("run", config_path, "--stage", "narrate")[0] == 0
    exit_code, stdout = run_cli("verify", config_path)
    assert exit_code == 0 and "parity: OK" in stdout and "Birchwood" in stdout
    assert (
        "High: 7.0 celsius."
        in run_cli("sql", warehouse.path, "SELECT narrative FROM narratives")[1]
    )


def test_pipeline_runs_from_archive_and_example_lists_without_input_tables(
    spark, tmp_path, warehouse
):
    archive_dir = tmp_path / "archive"
    write_text_file(
        archive_dir / "index/all-stations.txt",
        [make_station_line(ALDER, name="ALDER FIELD")],
    )
    write_text_file(
        archive_dir / "index/all-inventory.txt",
        [make_inventory_line(ALDER, "SNOW"), make_inventory_line(ALDER, "PRCP")],
    )
    write_text_file(archive_dir / "index/all-countries.txt", ["XA Andia"])
    write_text_file(
        archive_dir / f"by_station/{ALDER}.csv.gz",
        [f"{ALDER},20230125,{element},218,,,C," for element in ("PRCP", "SNOW")],
    )
    write_text_file(archive_dir / f"by_station/{BIRCH}.csv.gz", [])
    output_dirs = {
        "landing_dir": str(tmp_path / "landing"),
        "warehouse_dir": warehouse.path,
    }
    example_paths = {
        "lists_dir": str(EXAMPLES / "lists"),
        "layouts_file": str(EXAMPLES / "archive_layouts.toml"),
    }
    run = PipelineRun(
        spark,
        RunConfig(archive_url=archive_dir.as_uri(), **example_paths, **output_dirs),
    )
    run.execute()
    daily_df = warehouse.table("daily_weather").read()
    assert collect_sorted_rows(daily_df, "station_name", "prcp", "snow") == [
        ("ALDER FIELD", 21.8, 218.0)
    ]
    assert collect_sorted_rows(run.parity()) == [(1, 1, "OK")]


def test_layers_in_new_session_reflect_raw_tables_within_build_window(
    spark, data, tmp_path, warehouse, capsys
):
    january = DateWindow.parse("2020-01-01..2020-01-31")
    run_end_to_end(
        spark, data, str(tmp_path / "landing"), str(tmp_path / "built"), january
    )
    shutil.copytree(tmp_path / "built", warehouse.path)
    new_readings = [
        make_reading(ALDER, day, "TMAX", 5)
        for day in ("20200106", "20200107", "20200108", "20230105")
    ]
    warehouse.table("raw_observations").replace(
        create_literal_table(spark, new_readings, SCHEMAS["observations"])
    )

    assert (
        cli.main(
            ["sql", warehouse.path, "SELECT sum(value_converted) FROM convert_units"],
            spark.newSession(),
        )
        == 0
    )
    assert "1.5|" in capsys.readouterr().out
    profile_df = publish.profile_layers(spark.newSession(), warehouse.path)
    assert dict(collect_sorted_rows(profile_df, "layer", "row_count")) == {
        **{
            "stage_observations": 3,
            "stage_stations": 2,
            "stage_inventory": 3,
            "stage_countries": 0,
        },
        **{"station_elements": 3, "convert_units": 3, "daily_pivot": 3},
        **{"build_daily_weather": 2, "build_quality_summary": 0},
    }
    non_null_counts = dict(
        collect_sorted_rows(
            profile_df.filter("layer = 'daily_pivot'"), "column_name", "filled_count"
        )
    )
    assert non_null_counts == {
        "station_id": 3,
        "obs_date": 3,
        "prcp": 0,
        "prcp_is_trace": 0,
        "tmax": 3,
        "tmax_is_trace": 0,
    }


def test_suite_file_overrides_bounds_and_adds_custom_tests(
    spark, data, tmp_path, warehouse
):
    def run_suite(suite: str) -> tuple[int, dict]:
        (tmp_path / "suite.toml").write_text(suite)
        options = [
            "--window",
            "2020-01-01..2020-01-31",
            "--strict",
            "--suite-file",
            str(tmp_path / "suite.toml"),
        ]
        exit_code = cli.main(
            ["run_configured_tests", data, "--warehouse-dir", warehouse.path, *options],
            spark,
        )
        return exit_code, dict(
            collect_sorted_rows(
                warehouse.table("data_tests").read().filter("status != 'pass'"),
                "test_name",
                "failures",
            )
        )

    standard_suite = STANDARD_SUITE.read_text()
    assert run_suite(standard_suite) == (
        1,
        {"daily_tmax_range": 1, "daily_tmax_gte_tmin": None},
    )
    assert run_suite(standard_suite.replace("high = 50", "high = 70")) == (
        0,
        {"daily_tmax_gte_tmin": None},
    )
    custom_suite = """
        both = {kind = "query", sql = "SELECT 1 FROM daily_weather JOIN target_stations USING (station_id);"}
        braces = {kind = "query", sql = "WITH a AS (FROM daily_pivot) SELECT * FROM a WHERE station_id RLIKE '0{7}1'"}
        absent = {kind = "query", sql = "SELECT gust FROM daily_weather"}
        scoped = {kind = "not_null", table = "daily_weather", column = "prcp", scope = "city = 'Alderton'"}
        nulls = {kind = "unique", table = "daily_weather", columns = ["prcp"], nulls_equal = true}
    """
    assert run_suite(custom_suite) == (
        1,
        {"both": 2, "braces": 1, "absent": None, "scoped": 1, "nulls": 1},
    )


def test_job_accepts_parameters_as_cli_options(spark, data, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--window",
        "2020-01-01..2020-01-31",
        "--batch-size",
        "1",
        "--output",
        output_path,
    ]
    assert cli.main(["batch_plan", data, *options], spark) == 0
    day = date(2020, 1, 5)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (ALDER, day, 0, 1),
        (BIRCH, day, 1, 1),
    ]


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_has_help_and_is_in_the_readme(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert name in capsys.readouterr().out
    assert f"`{name}`" in (Path(__file__).parents[1] / "README.md").read_text(
        encoding="utf-8"
    )


def test_load_config_accepts_example_and_rejects_unknown_key(tmp_path):
    example_path = EXAMPLES / "run.toml"
    assert load_config(str(example_path)).window.start == date(2022, 4, 1)
    (tmp_path / "typo.toml").write_text(f"batchsize = 5\n{example_path.read_text()}")
    with pytest.raises(TypeError, match="batchsize"):
        load_config(str(tmp_path / "typo.toml"))
