"""Strict string parsing and formatting.

Spark's casts accept padding, suffixes and partial dates. These parsers require the entire string
to match a pattern and return null otherwise.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, substring_index, trim, when

from bellgap.functions.prices import finite_or_null

TIMESTAMP_STRING_LENGTH = len("yyyy-MM-dd HH:mm:ss")

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++(?:\.0)?\z"


def parse_date(text: Column) -> Column:
    """Parse a date in exactly `yyyy-MM-dd` format, returning null if it is invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, fraction: Column | None = None) -> Column:
    """Parse exactly `yyyy-MM-dd HH:mm:ss`, appending any `.fraction`. Return null if invalid."""
    full_text = text if fraction is None else concat(text, fraction)
    return when(text.rlike(_TIMESTAMP_PATTERN), full_text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, avoiding `date_format`, which uses the session time zone."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a trailing `.0` from tools that store counts as floats."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
