"""Expressions for strict JSON parsing and selective JSON serialization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object_array(text: Column, fields: Sequence[str]) -> Column:
    """Parse JSON into structs of string ``fields``, or null unless the text is exactly one array of objects.

    On its own, ``from_json`` accepts a single object as an array and ignores trailing content.
    To reject both, the text is wrapped in an outer array with a checksum as its second element.
    The checksum is parsed back at that position only if the text was exactly one array.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), text, F.lit(f',[{{"{fields[0]}":"'), checksum, F.lit('"}]]')
    )
    item_schema = ", ".join(f"`{field}` string" for field in fields)
    parsed = F.from_json(
        wrapped, f"array<array<struct<{item_schema}>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap(outer: Column) -> Column:
        items = F.get(outer, 0)
        sentinel = F.get(F.get(outer, 1), 0)
        return F.when(
            (sentinel[fields[0]] == checksum) & F.forall(items, F.isnotnull), items
        )

    return bind_once(parsed, unwrap)


def parse_value(text: Column) -> Column:
    """Parse JSON into a variant, or null unless the text is exactly one JSON value.

    Uses the same checksum validation as :func:`parse_object_array`.
    """
    checksum = F.xxhash64(text).cast("string")
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]'))
    )

    def unwrap(outer: Column) -> Column:
        return F.when(
            F.try_variant_get(outer, "$[1]", "string") == checksum,
            F.variant_get(outer, "$[0]", "variant"),
        )

    return bind_once(parsed, unwrap)


def json_members(*columns: Column | str) -> Column:
    """Serialize columns as comma-separated ``"name":value`` pairs, including nulls."""
    object_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return F.regexp_extract(object_json, r"(?s)^\{(.*)\}\z", 1)


def unquoted_json_members(*names: str) -> Column:
    """Serialize like :func:`json_members`, for booleans and finite numbers whose string form is already valid JSON."""
    members = (
        f"""'"{name}":' || coalesce(string(`{name}`), 'null')""" for name in names
    )
    return F.concat_ws(",", *map(F.expr, members))


def json_object(members: Sequence[Column]) -> Column:
    """Build a JSON object from :func:`json_members` fragments, skipping null fragments."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def json_array(json_values: Column) -> Column:
    """Build a JSON array from already serialized values."""
    return F.concat(F.lit("["), F.array_join(json_values, ","), F.lit("]"))
