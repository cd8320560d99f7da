"""Strict parsers for numeric and timestamp strings. Invalid input returns null."""

from __future__ import annotations

# A decimal number: ASCII digits with optional sign, point, exponent and surrounding spaces.
DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"

# Components of an ISO 8601 timestamp.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]++)?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:?[0-9]{2})"


def matches(text: str, pattern: str) -> str:
    """Check whether ``text`` matches a Java regular expression."""
    return f"({text} RLIKE r'{pattern}')"


def number(text: str) -> str:
    """Parse a finite double. A plain cast would also accept ``NaN``, ``inf``, ``1f`` and hex."""
    value = f"try_cast({text} AS DOUBLE)"
    is_finite = f"abs({value}) < double('Infinity')"
    return (
        f"CASE WHEN {matches(text, DECIMAL_PATTERN)} AND {is_finite} THEN {value} END"
    )


def whole_number(text: str, sql_type: str = "BIGINT") -> str:
    """Parse an exact integer that fits ``sql_type``: ``7.0`` and ``0.7e1`` both give 7.

    A 64-bit integer has at most 19 significant digits. ``DECIMAL(38, 19)`` represents any in-range
    number of that precision from 0.1 upwards exactly, so no rounding occurs.
    """
    significant_digits = (
        f"trim(BOTH '0' FROM regexp_replace({text}, r'[eE].*|[^0-9]', ''))"
    )
    decimal_value = f"try_cast({text} AS DECIMAL(38, 19))"
    return f"""CASE
        WHEN {matches(text, INTEGER_PATTERN)} THEN try_cast({text} AS {sql_type})
        WHEN {text} IS NULL OR NOT {matches(text, DECIMAL_PATTERN)} THEN NULL
        WHEN {significant_digits} = '' THEN 0
        WHEN length({significant_digits}) > 19 OR abs(try_cast({text} AS DOUBLE)) < 1
            OR abs(try_cast({text} AS DOUBLE)) > 1e19 THEN NULL
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS {sql_type})
    END"""


def zoned_time(text: str, separators: str = "T") -> str:
    """Parse a zoned timestamp as a UTC ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    pattern = rf"\A{_DATE_PATTERN}[{separators}]{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"
    micros = f"unix_micros(try_cast({text} AS TIMESTAMP_LTZ))"
    return f"""CASE WHEN {matches(text, pattern)}
        THEN timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')
    END"""


def utc_time(text: str) -> str:
    """Parse an ISO date with an optional time and time zone. The time zone defaults to UTC."""
    ntz_pattern = rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN})?+\z"
    return f"""coalesce(
        {zoned_time(text, separators="T ")},
        CASE WHEN {matches(text, ntz_pattern)} THEN try_cast({text} AS TIMESTAMP_NTZ) END
    )"""


def elapsed_days(start: str, end: str) -> str:
    """Count the complete 24-hour periods from ``start`` to ``end``: 23:00 to 01:00 is 0."""
    return f"bigint(extract(DAY FROM {end} - {start}))"


def calendar_days(start: str, end: str) -> str:
    """Return the difference in calendar days from ``start`` to ``end``: 23:00 to 01:00 is 1."""
    return f"bigint(datediff({end}, {start}))"
