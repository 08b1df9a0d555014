from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_local_session
from skyledger.sources.filesystem import Folder
from skyledger.sources.warehouse import Warehouse
from tests.builders import Stopped, write_tables
from tests.messy import generate_messy_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_local_session(8, conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def messy(spark, tmp_path_factory) -> str:
    """Return a directory of small input tables containing malformed and edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=[0, 10**6], ids=["rewritten", "amended"])
def either_upkeep(request, monkeypatch) -> None:
    """Run a test with both copy-on-write upserts, as in tiny tables, and merge-on-read, as in large ones."""
    monkeypatch.setattr("skyledger.sources.warehouse.AMENDED_SHARE", request.param)


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure just before or just after a table commit."""

    def inject_failure(
        table: str, writes_before: int = 0, recorded: bool = False
    ) -> None:
        original_create_text = Folder.create_text
        countdown = iter(range(writes_before, -1, -1))

        def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
            should_fail = (
                folder.uri.endswith(f"/{table}") and next(countdown, None) == 0
            )
            if recorded or not should_fail:
                original_create_text(folder, name, text)
            if should_fail:
                raise Stopped(table)

        monkeypatch.setattr(Folder, "create_text", create_text_or_fail)

    return inject_failure


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
