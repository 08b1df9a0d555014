"""The list of elements to publish. It determines the output schema, so query plans are built from its values."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each element adds two columns to the daily table, so longer lists are rejected.
MAX_ELEMENTS = 1000


class Element(NamedTuple):
    """A measurement type. Dividing a raw value by ``scale_divisor`` converts it to ``unit``."""

    name: str
    scale_divisor: int
    unit: str
    description: str

    @property
    def column(self) -> str:
        """The name of the element's value column in the daily table."""
        return self.name.lower()

    @property
    def trace_column(self) -> str:
        """The name of the element's trace column in the daily table."""
        return f"{self.column}_is_trace"


def collect_elements(element_list: DataFrame) -> list[Element]:
    """Collect the elements, sorted by name. Raise ValueError if the list would duplicate or corrupt readings."""
    selected = element_list.select("element", "scale_divisor", "unit", "description")
    elements = [Element(*row) for row in selected.take(MAX_ELEMENTS + 1)]
    if len(elements) > MAX_ELEMENTS:
        raise ValueError(f"the element list has more than {MAX_ELEMENTS} entries")
    name_counts = Counter(element.name for element in elements)
    for element in elements:
        if None in element:
            raise ValueError(f"element {element.name} has an empty field")
        if not re.fullmatch("[A-Z0-9]+", element.name):
            raise ValueError(
                f"element {element.name!r} is not upper-case letters and digits"
            )
        if name_counts[element.name] > 1:
            raise ValueError(f"element {element.name} is listed more than once")
        if element.scale_divisor < 1:
            raise ValueError(f"element {element.name} has a divisor below 1")
    return sorted(elements)


def column_names(elements: Sequence[Element]) -> list[str]:
    """Return the daily table's value and trace column names for ``elements``, in order."""
    return [
        name for element in elements for name in (element.column, element.trace_column)
    ]


def is_listed(elements: Sequence[Element]) -> Column:
    """Return a predicate for rows whose ``element`` exactly matches one of ``elements``. Supports filter pushdown."""
    return F.col("element").isin([element.name for element in elements])
