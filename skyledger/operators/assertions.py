"""Declarative data quality tests on table columns, run as Spark jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import all_not_null, matching_labels, total
from skyledger.operators.joins import union_all
from skyledger.sources.tables import create_literal_table


@dataclass(frozen=True)
class DataTest:
    """A named test on columns of one table, or a ``sql`` query that returns failing rows.

    ``fails_when`` is a SQL predicate that is true for a failing row; a null result passes.
    If it is unset, the test checks that ``columns`` are unique among rows matching the ``counted`` predicate.
    """

    name: str
    table: str | None = None
    columns: tuple[str, ...] = ()
    fails_when: str | None = None
    counted: str = "TRUE"
    sql: str | None = None


def not_null(name: str, table: str, column: str, scope: str = "TRUE") -> DataTest:
    """Build a test that fails for each row in ``scope`` where the column is null."""
    return DataTest(name, table, (column,), f"({scope}) AND `{column}` IS NULL")


def unique(
    name: str, table: str, *columns: str, nulls_equal: bool = False, scope: str = "TRUE"
) -> DataTest:
    """Fails once for each combination of values that ``scope`` has more than once. Nulls pass unless they are equal."""
    not_null_filters = (
        [] if nulls_equal else [f"`{column}` IS NOT NULL" for column in columns]
    )
    return DataTest(
        name, table, columns, counted=" AND ".join([f"({scope})", *not_null_filters])
    )


def in_range(
    name: str,
    table: str,
    column: str,
    low: float | None = None,
    high: float | None = None,
    scope: str = "TRUE",
) -> DataTest:
    """Build a test that fails for each row in ``scope`` whose value is below ``low`` or above ``high``."""
    bounds = {"<": low, ">": high}
    out_of_range = [
        f"`{column}` {operator} {bound}"
        for operator, bound in bounds.items()
        if bound is not None
    ]
    if not out_of_range:
        raise ValueError(f"{name} needs a low or a high bound")
    return DataTest(
        name, table, (column,), f"({scope}) AND ({' OR '.join(out_of_range)})"
    )


def at_least(
    name: str, table: str, column: str, other: str, scope: str = "TRUE"
) -> DataTest:
    """Build a test that fails for each row in ``scope`` where ``column`` is less than the ``other`` column."""
    return DataTest(
        name, table, (column, other), f"({scope}) AND `{column}` < `{other}`"
    )


def query(name: str, sql: str) -> DataTest:
    """Build a test that fails for each row returned by a Spark SQL query, which may reference any table by name."""
    return DataTest(name, sql=sql)


def load_suite(path: str | Path) -> dict[str, DataTest]:
    """Load tests from a TOML file, keyed by name. Each section gives a builder as ``kind``, plus its arguments."""
    builders = {
        builder.__name__: builder
        for builder in (not_null, unique, in_range, at_least, query)
    }
    suite = {}
    for name, config in tomllib.loads(Path(path).read_text(encoding="utf-8")).items():
        if (kind := config.pop("kind", None)) not in builders:
            raise ValueError(f"the kind of {name} must be one of {sorted(builders)}")
        positional_args = (
            [config.pop("table"), *config.pop("columns")] if kind == "unique" else []
        )
        suite[name] = builders[kind](name, *positional_args, **config)
    return suite


def find_failing_rows(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per input row and failed row-level test, with ``test_name`` as the first column."""
    conditions = {
        test.name: F.expr(test.fails_when) for test in tests if test.fails_when
    }
    any_fails = " OR ".join(f"({test.fails_when})" for test in tests if test.fails_when)
    failed_test = F.explode(matching_labels(conditions)).alias("test_name")
    return df.filter(any_fails or "FALSE").select(failed_test, "*")


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """The non-null values of ``columns`` that occur more than once, with their ``row_count``."""
    grouped = df.filter(all_not_null(*columns)).groupBy(*columns)
    return grouped.agg(F.count("*").alias("row_count"), *aggregations).filter(
        F.col("row_count") > 1
    )


def run_tests(tests: Sequence[DataTest], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each test's failure count and status: 'pass', 'fail', or 'skipped' if a column is missing."""
    if unknown_tables := {test.table for test in tests} - {None, *tables}:
        raise ValueError(
            f"no table is called {sorted(unknown_tables)}; choose from {sorted(tables)}"
        )
    spark = next(iter(tables.values())).sparkSession
    query_results = {
        test.name: _query_rows(test.sql, tables) for test in tests if test.sql
    }
    runnable = [
        test
        for test in tests
        if not test.sql and set(test.columns) <= set(tables[test.table].columns)
    ]
    skipped = [
        (test.name, None)
        for test in tests
        if test not in runnable and query_results.get(test.name) is None
    ]
    result_dfs = [
        create_literal_table(spark, skipped, "test_name string, failures bigint")
    ]
    for name, df in query_results.items():
        if df is not None:
            result_dfs.append(
                df.agg(F.lit(name).alias("test_name"), F.count("*").alias("failures"))
            )
    for table, df in tables.items():
        result_dfs += _count_failures(
            df, [test for test in runnable if test.table == table]
        )
    status = F.when(F.isnull("failures"), "skipped").when(F.col("failures") > 0, "fail")
    return union_all(result_dfs).withColumn("status", status.otherwise("pass"))


def _query_rows(sql: str, tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Return the query result, or None if a column is unresolved. Table names are CTEs scoped to this query."""
    inputs = {name: df for name, df in tables.items() if name in sql.lower()} or tables
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in inputs)
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    try:
        return next(iter(inputs.values())).sparkSession.sql(
            f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **inputs
        )
    except AnalysisException as error:
        if (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            return None
        raise


def _count_failures(df: DataFrame, tests: Sequence[DataTest]) -> list[DataFrame]:
    """Count failures per test. Row-level tests share a single scan with the first uniqueness test, if any."""
    row_level_aggs = {
        test.name: F.count_if(F.expr(test.fails_when))
        for test in tests
        if test.fails_when
    }
    totals = []
    for test in (test for test in tests if not test.fails_when):
        is_duplicate = F.count_if(F.expr(test.counted)) > 1
        aggs, row_level_aggs = {
            test.name: is_duplicate.cast("bigint"),
            **row_level_aggs,
        }, {}
        counts_by_key = df.groupBy(*test.columns).agg(
            *(count.alias(name) for name, count in aggs.items())
        )
        totals.append(counts_by_key.agg(*(total(name).alias(name) for name in aggs)))
    if row_level_aggs:
        totals.append(
            df.agg(*(count.alias(name) for name, count in row_level_aggs.items()))
        )
    return [
        wide_df.unpivot([], wide_df.columns, "test_name", "failures")
        for wide_df in totals
    ]
