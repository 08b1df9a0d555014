"""Source file layouts. Adding or changing a layout only requires editing a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path


@dataclass(frozen=True)
class FixedWidthLayout:
    """Fixed-width fields defined by 1-based, inclusive [start, end] character positions."""

    files: str
    fields: Mapping[str, Sequence[int]]
    lines_table: str | None = None
    null_tokens: Sequence[str] = ()
    remote: str | None = None

    def __post_init__(self) -> None:
        for name, (start, end) in self.fields.items():
            if not 1 <= start <= end:
                raise ValueError(
                    f"field {name} cannot lie at positions {start} to {end}"
                )


@dataclass(frozen=True)
class CsvLayout:
    """Ordered fields of a headerless CSV file with one record per line.

    With ``escaped_breaks``, line feeds, carriage returns and percent signs in fields are encoded as
    ``%0A``, ``%0D`` and ``%25``, so any field value survives a round trip through the landed files.
    """

    files: str
    fields: Sequence[str]
    escaped_breaks: bool = False
    remote: str | None = None


Layout = FixedWidthLayout | CsvLayout
Layouts = Mapping[str, Layout]

_FORMATS = {"fixed_width": FixedWidthLayout, "csv": CsvLayout}


def load_layouts(path: str | None = None) -> dict[str, Layout]:
    """The layouts by raw table name, from a TOML file or else the packaged ``layouts.toml``."""
    source = Path(path) if path else resources.files(__package__) / "layouts.toml"
    layouts = {}
    for table, entry in tomllib.loads(source.read_text(encoding="utf-8")).items():
        file_format = entry.pop("format", None)
        if file_format not in _FORMATS:
            raise ValueError(f"the format of {table} must be one of {sorted(_FORMATS)}")
        layouts[table] = _FORMATS[file_format](**entry)
    return layouts
