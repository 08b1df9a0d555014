"""Command-line interface to run or verify the pipeline, query stored tables, or run a single job."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import load_config
from skyledger.plans import (
    calls,
    coverage,
    end_to_end,
    ingest,
    landing,
    live,
    maintenance,
    narration,
    plausibility,
    publish,
    quality,
    staging,
    verification,
)
from skyledger.session import build_session
from skyledger.sources.inputs import REUSABLE_TABLES, Inputs
from skyledger.sources.layouts import load_layouts
from skyledger.sources.tables import SCHEMAS
from skyledger.sources.text_model import CallPolicy, ChatEndpoint
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import answers, deliveries, readings
from skyledger.streaming.files import Pace
from skyledger.window import DateWindow

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(landing, ingest, staging, publish, quality, coverage, plausibility, maintenance),
    *(narration, live, calls, verification, deliveries, readings, answers),
)
# Job parameters that map directly to a CLI option of the same name.
_SCALAR_OPTIONS = {
    "archive_url": {"help": "address under which the source files lie"},
    "connections": {"type": int, "help": "downloads at once"},
    "landing_dir": {"help": "folder of landed source files"},
    "layouts": {
        "type": load_layouts,
        "metavar": "TOML",
        "help": "file layouts in place of the packaged ones",
    },
    "suite_file": {
        "metavar": "TOML",
        "help": "data tests in place of the packaged ones",
    },
    "window": {
        "type": DateWindow.parse,
        "metavar": "FIRST..LAST",
        "help": "the days to publish",
    },
    "days": {
        "type": DateWindow.parse,
        "metavar": "FIRST..LAST",
        "help": "the days to rebuild",
    },
    "batch_size": {"type": int, "help": "records in one request"},
    "score_from": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "first day to score; earlier ones train",
    },
    "quiet_days": {"type": int, "help": "the longest pause that is not yet a silence"},
    "table_name": {"help": "name of a stored table"},
    "strict": {"action": "store_true", "help": "exit with 1 if a test fails"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code.

    The exit code is 1 on failed downloads, failed data tests, exhausted model retries or a parity mismatch.
    """
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        return arguments.command(spark or build_session(), arguments)
    except quality.DataTestsFailed as exc:
        exc.report.show(exc.report.count(), truncate=False)
        log.error("%s", exc)
    except landing.DownloadsFailed as exc:
        exc.failures.show(truncate=False)
        log.error("%s", exc)
    except live.ModelGaveUp as exc:
        log.error("%s", exc)
    return 1


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name. A job is a function defined in a job module whose first parameter is ``spark``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Daily weather-station readings on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, command: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run, _run)
    verify = add_command("verify", _verify, _verify)
    sql = add_command("sql", _sql, _sql)
    for subparser in (run, verify):
        subparser.add_argument(
            "config", type=load_config, help="TOML file with the run's settings"
        )
    run.add_argument(
        "--stage", nargs="+", choices=end_to_end.STAGES, default=end_to_end.STAGES
    )
    sql.add_argument("warehouse_dir")
    sql.add_argument("statement")
    _add_output_options(verify)
    _add_output_options(sql)
    for name, job in discover_jobs().items():
        _add_job_options(add_command(name, _job, job), job)
    return parser


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run all or selected pipeline stages (land, load, build, test, narrate) from a configuration file."""
    end_to_end.PipelineRun(spark, arguments.config).execute(arguments.stage)
    return 0


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check that a run's narrative count matches its day count, and show coverage per city."""
    run = end_to_end.PipelineRun(spark, arguments.config)
    day_count, narrative_count, parity_status = run.parity().first()
    print(f"days: {day_count}, narratives: {narrative_count}, parity: {parity_status}")
    _output_result(run.coverage(), arguments)
    return int(parity_status == "MISMATCH")


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a Spark SQL statement on the tables stored in a warehouse and the layers of its last build."""
    publish.register_views(Warehouse(spark, arguments.warehouse_dir))
    return _output_result(spark.sql(arguments.statement), arguments)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parameters = inspect.signature(job).parameters
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    parser.set_defaults(job=job)
    parser.add_argument(
        "--warehouse-dir",
        required="warehouse_dir" in required,
        help="folder of the stored tables",
    )
    if "data" in parameters:
        parser.add_argument("data_dir", help="folder of the input tables")
        parser.add_argument(
            "--lists-dir", help="folder with the station and element lists as CSV"
        )
        parser.add_argument(
            "--stored",
            nargs="+",
            choices=REUSABLE_TABLES,
            default=(),
            help="stored tables to use as input",
        )
    for name in filter(parameters.get, _SCALAR_OPTIONS):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=name in required,
            **_SCALAR_OPTIONS[name],
        )
    if "loads" in parameters:
        parser.add_argument(
            "--loads",
            nargs="+",
            required=True,
            help="a Parquet path of raw readings per load",
        )
    if "pace" in parameters:
        parser.add_argument("--max-files", type=int, help="files in one micro-batch")
        parser.add_argument(
            "--interval",
            help="keep running, and look for files this often, e.g. '1 minute'",
        )
    if "model" in parameters:
        parser.add_argument("--model-name", required="model" in required)
        parser.add_argument(
            "--model-url",
            required="model" in required,
            help="address of a chat-completions endpoint",
        )
        parser.add_argument(
            "--request-options",
            type=json.loads,
            default={},
            metavar="JSON",
            help="sent with each call",
        )
        parser.add_argument(
            "--pause-seconds", type=float, default=CallPolicy.pause_seconds
        )
    _add_output_options(parser)


def _job(spark: SparkSession, given: argparse.Namespace) -> int:
    arg_factories = {
        "data": lambda: Inputs(
            given.data_dir, given.lists_dir, given.warehouse_dir, given.stored
        ),
        "loads": lambda: {
            path: spark.read.schema(SCHEMAS["observations"]).parquet(path)
            for path in given.loads
        },
        "pace": lambda: Pace(given.max_files, given.interval),
        "model": lambda: _build_endpoint(given),
        "policy": lambda: CallPolicy(given.pause_seconds),
    }
    kwargs = {
        name: (
            arg_factories[name]()
            if name in arg_factories
            else getattr(given, name, None)
        )
        for name in inspect.signature(given.job).parameters
    }
    return _output_result(
        given.job(
            spark,
            **{name: value for name, value in kwargs.items() if value is not None},
        ),
        given,
    )


def _build_endpoint(given: argparse.Namespace) -> ChatEndpoint | None:
    if bool(given.model_name) != bool(given.model_url):
        raise SystemExit("--model-name and --model-url go together")
    return given.model_url and ChatEndpoint(
        given.model_name, given.model_url, request_options=given.request_options
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="otherwise print this many rows",
    )


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=100)
    return 0
