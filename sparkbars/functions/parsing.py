"""Strict parsers for hand-edited text. Spark's casts alone would accept '98d', 'NaN' or '2024-1-5 junk'."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbars.functions.numeric import truncate_to_long

NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_INSTANT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(NUMBER_PATTERN), _finite_or_null(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse a number as a long, truncating toward zero. Plain integers keep full precision; null on overflow."""
    long_value = F.coalesce(
        text.try_cast("long"), truncate_to_long(text.try_cast("double"))
    )
    return F.when(text.rlike(NUMBER_PATTERN), long_value)


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format; null otherwise."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp; null if invalid.

    Accepts yyyy-MM-dd, optionally followed by ' ' or 'T', HH:mm:ss, fractional seconds and 'Z' or an offset. Defaults
    to midnight and UTC regardless of the session time zone. Fractional seconds are truncated to microseconds.
    """
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.length(text) == len("yyyy-MM-dd"), "T00:00:00Z")
        .when(has_zone, "")
        .otherwise("Z")
    )
    return F.when(
        text.rlike(ISO_INSTANT_PATTERN),
        F.concat(text, suffix).try_cast("timestamp_ltz"),
    )


def parse_logged_date(text: Column) -> Column:
    """Parse a trade log date in yyyy-MM-dd or dd/MM/yyyy format, ignoring surrounding spaces; null if invalid."""
    return parse_iso_date(F.regexp_replace(F.trim(text), DAY_FIRST_PATTERN, "$3-$2-$1"))


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields. In a fully double-quoted field, commas are literal and "" is an escaped quote.

    Any other quote is treated as a literal character, so an unbalanced quote cannot consume the following fields.
    """
    quoted_pattern = r'"(?:[^"]++|"")*+"'

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{quoted_pattern}\z"), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({quoted_pattern}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_logged_profit(text: Column) -> Column:
    """Parse a trade log P&L value: 0 if blank (as on every buy), null if invalid."""
    return F.when(text.isNull() | (F.trim(text) == ""), 0.0).otherwise(
        parse_number(text)
    )


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)
