"""Safe parsing of raw strings: malformed values become null instead of failing the job.

Spark's casts are more lenient than the source format ('2022' as a date, '12d' and 'NaN' as
numbers), so values are validated against a regex before casting.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPACT_DATE = r"^(?!0000)[0-9]{8}\z"
_SEPARATED_DATE = (
    r"^(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SMALL_INTEGER = r"^-?[0-9]{1,9}\z"
_DECIMAL = r"^ *+[-+]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][-+]?[0-9]++)? *\z"


def blank_to_null(text: Column, blanks: str = " ") -> Column:
    """Trim the characters in ``blanks`` from both ends, returning null if the result is empty."""
    trimmed = F.trim(text) if blanks == " " else F.btrim(text, F.lit(blanks))
    return F.nullif(trimmed, F.lit(""))


def parse_date(text: Column) -> Column:
    """Parse YYYYMMDD, or year-month-day separated by '-' or '/' with an optional time of day.

    About 90% of dates are eight digits with a day of 28 or less, which is valid in any month. These
    take an arithmetic fast path that is several times faster than regex matching and casting.
    """
    is_compact = (F.octet_length(text) == 8) & text.between("10000101", "99991231")
    # Without the coalesce, Catalyst would push the arithmetic into the branch and repeat the cast.
    date_int = F.coalesce(F.when(is_compact, text.try_cast("int")), F.lit(0))
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    use_fast_path = (year >= 1000) & month.between(1, 12) & day.between(1, 28)
    return F.when(use_fast_path, F.make_date(year, month, day)).otherwise(
        _parse_any_date(text)
    )


def _parse_any_date(text: Column) -> Column:
    trimmed = F.trim(text)
    compact_as_iso = F.concat_ws(
        "-", trimmed.substr(1, 4), trimmed.substr(5, 2), trimmed.substr(7, 2)
    )
    separated_as_iso = F.translate(F.substring_index(trimmed, " ", 1), "/", "-")
    iso = F.when(trimmed.rlike(_COMPACT_DATE), compact_as_iso).when(
        trimmed.rlike(_SEPARATED_DATE), separated_as_iso
    )
    return iso.try_cast("date")


def date_range_prefilter(text: Column, start_date: date, end_date: date) -> Column:
    """Match every string that :func:`parse_date` parses into the inclusive range, with few false positives.

    The filter uses only string comparisons, so it is pushed down to the scan and skips other dates unparsed.
    Both separators sort before the digits, so a year's separated dates precede its compact ones.
    """
    lower_bound, upper_bound = (
        day.isoformat().replace("-", "") for day in (start_date, end_date)
    )
    separated_in_first_year = text.between(f"{lower_bound[:4]}-", f"{lower_bound[:4]}0")
    return (
        text.between(lower_bound, f"{upper_bound}~")
        | separated_in_first_year
        | text.startswith(" ")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse strict YYYY-MM-DD, the only date format used in keys sent to a text model."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_double(text: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a decimal number and round it half away from zero, returning null on 32-bit overflow.

    Rounding uses a decimal cast, since a double would turn 2.4999999999999999999 into
    2.5. The double is only used to guard that cast against extreme exponents.
    """
    magnitude = F.abs(parse_double(text))
    return (
        F.when(text.rlike(_SMALL_INTEGER), text.try_cast("int"))
        .when(magnitude < 0.25, 0)
        .when(magnitude < 1e10, text.try_cast("decimal(11,0)").try_cast("int"))
    )
