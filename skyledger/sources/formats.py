"""File formats for exports and manually maintained seed tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# As in RFC 4180, a quote is escaped by doubling it and no other character is special.
CSV_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_WITH_HEADER_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
STRICT_CSV_READ_OPTIONS = {
    **_CSV_WITH_HEADER_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    # Use a sentinel that matches no real value, so only unquoted empty fields are null and "" stays empty.
    "nullValue": uuid4().hex,
}
# An explicit line separator stops the reader from normalizing carriage returns inside field values.
_LINE_FEED = {"lineSep": "\n"}

PARQUET = FileFormat("parquet")
LOSSLESS_CSV = FileFormat(
    "csv", _CSV_WITH_HEADER_OPTIONS | _LINE_FEED, STRICT_CSV_READ_OPTIONS | _LINE_FEED
)
