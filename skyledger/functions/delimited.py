"""Expressions for splitting and building CSV lines stored in a DataFrame column.

``from_csv`` pads or truncates a line with the wrong number of fields and does not report the
original field count. Splitting with this module preserves that count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import any_of

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields. Quotes are literal unless they enclose a whole field."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"^{_QUOTED}\z"), unquoted
    ).otherwise(field)


def join_fields(fields: Sequence[Column]) -> Column:
    """Join fields into a CSV line, writing both nulls and empty strings as empty fields.

    Few lines need quoting, so it is skipped unless a field contains a quote, comma, CR or LF.
    """
    values = [F.coalesce(field, F.lit("")) for field in fields]
    needs_quotes = any_of(map(F.concat(*values).contains, '",\r\n'))
    return F.when(needs_quotes, F.concat_ws(",", *map(_quote, values))).otherwise(
        F.concat_ws(",", *values)
    )


def _quote(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def escape_line_breaks(record: Column) -> Column:
    """Percent-encode line breaks and ``%`` so that a multiline record fits on one line."""
    for char, escaped in _ESCAPES.items():
        record = F.replace(record, F.lit(char), F.lit(escaped))
    return record


def unescape_line_breaks(line: Column) -> Column:
    """Restore a record encoded by :func:`escape_line_breaks`."""
    record = line
    for char, escaped in reversed(_ESCAPES.items()):
        record = F.replace(record, F.lit(escaped), F.lit(char))
    return F.when(line.contains("%"), record).otherwise(line)
