"""Intermediate layers between the inputs and the published tables, shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.keys import STATION_DAY_KEY
from skyledger.operators import backlog, daily, staging, stations
from skyledger.operators.elements import Element, collect_elements, column_names
from skyledger.operators.joins import (
    Lookup,
    join_lookup,
    filter_by_stations,
    filter_readings_by_stations,
    distinct_station_ids,
)
from skyledger.operators.sizing import estimate_task_count
from skyledger.session import run_concurrently
from skyledger.sources.filesystem import Folder
from skyledger.sources.inputs import SEED_TABLES, Data, Inputs
from skyledger.sources.layouts import load_layouts
from skyledger.sources.tables import (
    SCHEMAS,
    create_literal_table,
    read_csv_with_header,
    read_table,
    table_exists,
)
from skyledger.sources.text_files import parse_fixed_width
from skyledger.sources.warehouse import Warehouse
from skyledger.window import DEFAULT_WINDOW, DateWindow

# These sources are optional because no published table depends on country data.
_COUNTRY_SOURCES = ("countries", "raw_countries", "country_lines")


class Layers:
    """Lazily evaluated DataFrames for one set of inputs and one date window.

    A DataFrame passed by keyword, such as ``observations=...`` or ``element_config=...``, overrides
    that input. ``stations``, ``inventory`` and ``countries`` refer to the raw, string-typed form
    of the fixed-width files. Only the seed tables and the inventory are read before an action runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Data,
        window: DateWindow = DEFAULT_WINDOW,
        **overrides: DataFrame,
    ) -> None:
        self.spark = spark
        self.window = window
        self.inputs = Inputs.of(data)
        self._given = overrides
        self._stored = {
            name: Warehouse(spark, self.inputs.warehouse_dir).table(name)
            for name in self.inputs.stored
        }

    def using(self, **overrides: DataFrame) -> Layers:
        """Return a copy of these layers with the given inputs overridden."""
        return Layers(self.spark, self.inputs, self.window, **(self._given | overrides))

    def has(self, name: str) -> bool:
        """Return whether an input table exists."""
        if name in self._given:
            return True
        if name in self._stored:
            return self._stored[name].exists()
        return table_exists(self.spark, self.inputs.data_dir, name)

    def source(self, name: str) -> DataFrame:
        """Return the named input as a DataFrame."""
        if name in self._given:
            return self._given[name]
        for table_name in filter(
            self._stored.get, (name, f"raw_{name}", f"delivered_{name}")
        ):
            return self._stored[table_name].read()
        if name in SEED_TABLES and self.inputs.lists_dir:
            return read_csv_with_header(
                self.spark, f"{self.inputs.lists_dir}/{name}.csv", name
            )
        if name in SCHEMAS:
            return read_table(self.spark, self.inputs.data_dir, name)
        layout = load_layouts()[name]
        return parse_fixed_width(self.source(layout.lines_table), layout)

    @cached_property
    def target_list(self) -> DataFrame:
        """The manually maintained list of stations to publish, unmodified."""
        return self.source("target_stations")

    @cached_property
    def targets(self) -> DataFrame:
        """The deduplicated target stations, with their cities."""
        return stations.deduplicate_targets(self.target_list)

    @cached_property
    def elements(self) -> list[Element]:
        """The manually maintained element config, validated and sorted."""
        return collect_elements(self.source("element_config"))

    @cached_property
    def stations(self) -> DataFrame:
        """The typed station catalogue, including duplicates."""
        return staging.stage_stations(self.source("stations"))

    @cached_property
    def catalogue(self) -> DataFrame:
        """The deduplicated station catalogue."""
        return stations.deduplicate_stations(self.stations)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per target, with the station metadata columns used in the daily table."""
        return daily.station_headers(self.targets, self.catalogue)

    @cached_property
    def inventory(self) -> DataFrame:
        """The typed inventory."""
        return staging.stage_inventory(self.source("inventory"))

    @cached_property
    def countries(self) -> DataFrame:
        """Country codes and names, including duplicates."""
        return staging.stage_countries(self.source("countries"))

    @cached_property
    def expected(self) -> DataFrame:
        """The (station_id, element) pairs that targets are expected to report."""
        return stations.station_elements(
            self.inventory, self.target_list, self.elements, self.window
        )

    @cached_property
    def columns(self) -> list[Element]:
        """The elements that have columns in the daily table."""
        return daily.published_elements(self.expected, self.elements)

    @cached_property
    def history(self) -> DataFrame:
        """Typed readings for all dates, with ``landed_at`` where available."""
        if table := self._stored.get("typed_observations"):
            return table.read()
        return staging.cast_observations(self.source("observations"))

    @cached_property
    def landings(self) -> DataFrame:
        """The ``history`` rows within the date window."""
        if table := self._stored.get("typed_observations"):
            return table.read_window(self.window)
        return staging.stage_observations(self.source("observations"), self.window)

    @cached_property
    def staged(self) -> DataFrame:
        """Typed readings within the date window, without ``landed_at``."""
        return self.landings.drop("landed_at")

    @cached_property
    def reading_tasks(self) -> int:
        """The estimated task count for processing the readings. Rows are counted unparsed, which needs minimal I/O."""
        typed_table = self._stored.get("typed_observations")
        return estimate_task_count(
            typed_table.read_window(self.window)
            if typed_table
            else self.source("observations")
        )

    @cached_property
    def usable(self) -> DataFrame:
        """Unit-converted readings of configured elements that passed quality checks, for all stations."""
        return daily.convert_units(self.staged, self.elements)

    @cached_property
    def converted(self) -> DataFrame:
        """The ``usable`` readings, filtered to target stations."""
        return filter_readings_by_stations(self.usable, self.target_list)

    @cached_property
    def day_keys(self) -> DataFrame:
        """The published (station_id, obs_date) pairs. These don't depend on the inventory."""
        return self._days(self.elements, [])

    @cached_property
    def day_values(self) -> DataFrame:
        """The daily table without the station metadata columns."""
        return self._days(self.elements, self.columns)

    def day_values_of(self, *metrics: str) -> DataFrame:
        """Return the given daily metrics, reading only their elements. Days with none of them may be omitted."""
        selected_elements = [
            element for element in self.columns if element.column in metrics
        ]
        return daily.add_missing_metrics(
            self._days(selected_elements, selected_elements), *metrics
        )

    def history_of(self, *metrics: str) -> DataFrame:
        """Like :meth:`day_values_of`, but for all valid dates, ignoring the date window and the inventory."""
        selected_elements = [
            element for element in self.elements if element.column in metrics
        ]
        days = _pivot(
            self.history.filter("obs_date IS NOT NULL"),
            selected_elements,
            selected_elements,
        )
        return daily.add_missing_metrics(
            filter_by_stations(days, self.target_list), *metrics
        )

    def unnarrated(self, columns: Sequence[Element]) -> DataFrame:
        """Find days without a narrative for all stations, while rows are still partitioned by station and day."""
        return backlog.get_pending_days(
            self._days_of_any_station(self.elements, columns), self.narratives
        )

    @cached_property
    def pending_keys(self) -> DataFrame:
        """The ``day_keys`` without a narrative."""
        return filter_by_stations(self.unnarrated([]), self.target_list)

    @cached_property
    def daily(self) -> DataFrame:
        """The daily table."""
        if table := self._stored.get("daily_weather"):
            return table.read_window(self.window).select(
                *daily.DAY_HEADER_COLUMNS, *column_names(self.columns)
            )
        return self.daily_of(self.staged)

    def daily_of(self, staged: DataFrame) -> DataFrame:
        """Build daily rows from the given staged readings, using the configured targets and elements."""
        columns, headers = run_concurrently(
            self.spark, lambda: self.columns, lambda: self._measured_headers
        )
        return daily.join_station_headers(
            _pivot(staged, self.elements, columns), headers
        )

    @cached_property
    def narratives(self) -> DataFrame:
        """The existing narratives, or an empty DataFrame if the table does not exist yet."""
        if self.has("narratives"):
            return self.source("narratives").drop("call_id")
        return create_literal_table(self.spark, [], SCHEMAS["narratives"])

    @cached_property
    def calls(self) -> DataFrame:
        """The text model call log."""
        return self.source("narrative_calls")

    def views(self) -> dict[str, DataFrame]:
        """Return the non-materialized layers keyed by job name, without estimating sizes or reading data."""
        return {
            "stage_observations": self.staged,
            "stage_stations": self.stations,
            "stage_inventory": self.inventory,
            **(
                {"stage_countries": self.countries}
                if any(map(self.has, _COUNTRY_SOURCES))
                else {}
            ),
            "station_elements": self.expected,
            "convert_units": join_lookup(
                self.usable,
                distinct_station_ids(self.target_list),
                ["station_id"],
                "left_semi",
            ),
            "daily_pivot": self.day_values,
        }

    def recipe(self, warehouse: Warehouse) -> dict | None:
        """Return the config :meth:`from_recipe` needs to rebuild these layers, or None if any input is a DataFrame.

        The config omits the path of the warehouse that stores it, so that warehouse can be relocated.
        """
        table_names = [name for name in self.inputs.stored if name != "daily_weather"]
        paths = {
            name: getattr(self.inputs, name)
            for name in ("data_dir", "lists_dir", "warehouse_dir")
        }
        uris = {
            name: path and Folder(self.spark, path).uri for name, path in paths.items()
        }
        if uris["warehouse_dir"] == Folder(self.spark, warehouse.path).uri:
            del uris["warehouse_dir"]
        return (
            None
            if self._given
            else {"window": str(self.window), "inputs": uris | {"stored": table_names}}
        )

    @classmethod
    def from_recipe(cls, warehouse: Warehouse, build_config: dict) -> Layers:
        """Rebuild the layers of an earlier build, using its date window and the current contents of its inputs."""
        inputs = Inputs(**{"warehouse_dir": warehouse.path} | build_config["inputs"])
        return cls(warehouse.spark, inputs, DateWindow.parse(build_config["window"]))

    @cached_property
    def _measured_headers(self) -> Lookup:
        return Lookup(self.headers)

    def _days(
        self, elements: Sequence[Element], columns: Sequence[Element]
    ) -> DataFrame:
        days = self._days_of_any_station(elements, columns)
        return (
            days
            if "daily_weather" in self._stored
            else filter_by_stations(days, self.target_list)
        )

    def _days_of_any_station(
        self, elements: Sequence[Element], columns: Sequence[Element]
    ) -> DataFrame:
        if "daily_weather" in self._stored:
            return self.daily.select(*STATION_DAY_KEY, *column_names(columns))
        return _pivot(self.staged, elements, columns)


def _pivot(
    staged: DataFrame, elements: Sequence[Element], columns: Sequence[Element]
) -> DataFrame:
    return daily.pivot_days(daily.convert_units(staged, elements), columns)
