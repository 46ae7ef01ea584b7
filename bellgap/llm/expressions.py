"""Shared string and array column expressions, implemented without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
    when,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_valid_text(text_col: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(col(text_col), lit("")))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would re-evaluate it per element inside a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array using an associative `combine` function.

    Each pass doubles the stride. This avoids the quadratic cost of appending to an array in a fold.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(values, lambda arr: aggregate(powers_of_two(size(arr)), arr, scan_step))


def powers_of_two(limit: Column) -> Column:
    """Return an array of the powers of two from 1 up to `limit`."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
