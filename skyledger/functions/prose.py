"""Expressions for extracting numbers with units, words and dates from narrative text."""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import bind_once

_MINUS_SIGN = "−"
# A failed match is never retried inside the same run of digits, which keeps matching linear-time.
_NUMBER = (
    rf"(?=[-0-9{_MINUS_SIGN}])(?:[-{_MINUS_SIGN}]|\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)?"
)
_CLAUSE_END = r"[;!?\r\n]|[.,](?![0-9])|\b(?:and|but|whereas|while|with)\b"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_mentions(text: Column, units: Iterable[str]) -> Column:
    """Extract every number followed by one of ``units`` as (number, unit) structs, in order of appearance.

    The unit may follow directly or after one space. It is matched ignoring ASCII case and returned in lowercase.
    """

    def parse_mention(mention: Column) -> Column:
        number = F.regexp_extract(mention, _NUMBER, 0)
        unit = F.regexp_replace(mention, f"^{_NUMBER} ?", "")
        normalized_number = F.replace(number, F.lit(_MINUS_SIGN), F.lit("-"))
        return F.struct(
            normalized_number.cast("double").alias("number"),
            ascii_lower(unit).alias("unit"),
        )

    return F.transform(
        F.regexp_extract_all(text, _mention_pattern(units), 0), parse_mention
    )


def extract_clauses(text: Column, units: Iterable[str]) -> Column:
    """Extract the clause around each :func:`extract_mentions` match as lowercase (wording, words) structs.

    ``words`` holds the words on both sides of the mention, up to a clause boundary or an adjacent mention.
    ``wording`` replaces the mention with ``#`` and, if the clause has a preceding mention, also includes the
    words leading up to that one. Clause length is not limited.
    """

    def tokenize_clauses(segment: Column) -> Column:
        clauses = F.split(F.lower(segment), _CLAUSE_END)
        return F.transform(
            clauses, lambda clause: F.regexp_extract_all(clause, F.lit(r"\p{L}+"), 0)
        )

    def build_clauses(segments: Column) -> Column:
        def build_clause(next_segment: Column, index: Column) -> Column:
            words_before = F.element_at(segments[index], -1)
            words_after = next_segment[0]
            same_clause = (index > 0) & (F.size(segments[index]) == 1)
            prefix = F.when(
                same_clause,
                F.concat_ws(
                    " ", F.element_at(F.get(segments, index - 1), -1), F.lit("_")
                ),
            )
            wording = F.concat_ws(" ", prefix, words_before, F.lit("#"), words_after)
            return F.struct(
                wording.alias("wording"),
                F.array_union(words_before, words_after).alias("words"),
            )

        return F.transform(F.slice(segments, 2, F.size(segments)), build_clause)

    return bind_once(
        F.transform(F.split(text, _mention_pattern(units)), tokenize_clauses),
        build_clauses,
    )


def _mention_pattern(units: Iterable[str]) -> Column:
    sorted_units = sorted(set(units), key=lambda unit: (-len(unit), unit))
    unit_pattern = "|".join(map(re.escape, sorted_units)) if sorted_units else "(?!)"
    return F.lit(rf"(?i)({_NUMBER}) ?({unit_pattern})(?![a-z])")


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Return true if the text contains ``substring``, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(substring)}")


def extract_dates(text: Column) -> Column:
    """Extract all substrings of the form YYYY-MM-DD, including overlapping matches."""
    return F.regexp_extract_all(text, F.lit(f"(?=({_DATE}))"), 1)
