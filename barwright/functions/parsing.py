"""Parse raw text and unvalidated numbers into typed values.

Invalid input becomes null instead of raising, regardless of the session's ANSI mode.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN (which Spark orders above infinity)."""
    return when(F.abs(value) < float("inf"), value)


def matches_date_format(text: Column) -> Column:
    """Check whether ``text`` matches the ``yyyy-MM-dd`` format; it need not be a valid date."""
    return _full_match(text, _ISO_DATE)


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; return null if invalid."""
    return when(matches_date_format(text), text.try_cast("date"))


def date_literal(value: date | None) -> Column:
    """Build a date literal. Plain ``lit`` fails on years before 1000, which typos can produce."""
    return lit(value and value.isoformat()).cast("date")


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces; return null if invalid."""
    return when(
        _full_match(text, f" *{_DECIMAL} *"), finite_or_null(text.try_cast("double"))
    )


def parse_volume(text: Column) -> Column:
    """Parse a plain 64-bit integer, allowing surrounding spaces; return null if invalid."""
    return when(_full_match(text, f" *{_INTEGER} *"), text.try_cast("bigint"))


def type_match_conditions(text: Column) -> dict[str, Column]:
    """Map each CSV column type, narrowest first, to a check that ``text`` parses as that type."""
    integer = when(_full_match(text, _INTEGER), text.try_cast("bigint"))
    return {
        "int": coalesce(integer.between(-(2**31), 2**31 - 1), lit(False)),
        "bigint": integer.isNotNull(),
        "double": _full_match(text, f"{_DECIMAL}|NaN"),
        "date": parse_date(text).isNotNull(),
    }


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes.

    ``from_csv`` needs one schema for all rows, but the column count varies between price files.
    """
    field_pattern = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"
    fields = regexp_extract_all(concat(lit(","), line), lit(field_pattern))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & _full_match(field, _QUOTED_FIELD), inner
    ).otherwise(field)
