"""The date range that a run publishes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> DateWindow:
        """Parse a ``YYYY-MM-DD..YYYY-MM-DD`` string."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def contains(self, date_column: str = "obs_date") -> Column:
        """Return a predicate that is true when ``date_column`` is within the window."""
        return F.col(date_column).between(self.start, self.end)

    def days(self) -> Column:
        """Return an array column of every date in the window."""
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def months(self) -> Column:
        """Return an array column of the first day of each month that overlaps the window."""
        month_start = self.start.replace(day=1)
        return F.sequence(
            F.lit(month_start), F.lit(self.end), F.expr("INTERVAL 1 MONTH")
        )


DEFAULT_WINDOW = DateWindow(date(2022, 4, 1), date(2024, 3, 31))
