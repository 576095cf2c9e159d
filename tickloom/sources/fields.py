"""Strict parsers that convert feed text to typed values, returning null for malformed input.

Spark's casts alone are too lenient: they accept a date without a day, a timestamp with a time zone,
or a number with a type suffix. A regex therefore validates the format, and the cast the value.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: yyyy-M-d, yyyy-M-d H:m:s with fractional seconds, and decimal numbers.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d?:\d\d?:\d\d?\.\d{1,6}"
_INTEGER_PATTERN = r" *+[+-]?\d++ *+"
_PRICE_PATTERN = (
    r" *+[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?|(?i:nan|infinity|inf)) *+"
)


def parse_date(text: Column) -> Column:
    return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    return F.when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, returning null if it is malformed or out of range."""
    return F.when(_matches_pattern(text, _INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    # A signed NaN is the only accepted format that the cast cannot parse.
    return F.when(
        _matches_pattern(text, _PRICE_PATTERN),
        F.coalesce(text.try_cast("double"), F.lit(math.nan)),
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
