"""Input locations for jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

SEED_TABLES = ("target_stations", "element_config")
RAW_TABLES = ("raw_observations", "raw_stations", "raw_inventory", "raw_countries")
# Warehouse tables that can replace an input or a layer that would otherwise be recomputed.
REUSABLE_TABLES = (
    *RAW_TABLES,
    "delivered_observations",
    "typed_observations",
    "daily_weather",
    *SEED_TABLES,
    "narratives",
    "narrative_calls",
)


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, with optional overrides for individual tables.

    ``lists_dir`` holds ``target_stations.csv`` and ``element_config.csv``. The tables named in
    ``stored`` are read from ``warehouse_dir``. For example, including ``daily_weather`` lets a
    report on published daily data skip the raw observations entirely.
    """

    data_dir: str
    lists_dir: str | None = None
    warehouse_dir: str | None = None
    stored: Collection[str] = ()

    def __post_init__(self) -> None:
        if unknown_tables := set(self.stored) - set(REUSABLE_TABLES):
            raise ValueError(
                f"{sorted(unknown_tables)} cannot serve as input; choose from {REUSABLE_TABLES}"
            )
        if self.stored and not self.warehouse_dir:
            raise ValueError("stored tables need a warehouse_dir")

    @classmethod
    def of(cls, data: Data) -> Inputs:
        """Wrap a directory path in ``Inputs``, or return an existing instance unchanged."""
        return data if isinstance(data, cls) else cls(data)


# The input type accepted by every job. A string is the path to a directory of input tables.
Data = str | Inputs
