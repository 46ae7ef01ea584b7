"""First and last value aggregates that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql.functions import col, max_by, min_by, when


def first_value_by(
    value_col: str, order_col: str, where: Column | None = None
) -> Column:
    """Return the first value by `order_col` among rows matching `where` (default: non-null)."""
    return min_by(value_col, _conditional_order_key(value_col, order_col, where))


def last_value_by(
    value_col: str, order_col: str, where: Column | None = None
) -> Column:
    """Return the last value by `order_col` among rows matching `where` (default: non-null)."""
    return max_by(value_col, _conditional_order_key(value_col, order_col, where))


def _conditional_order_key(
    value_col: str, order_col: str, where: Column | None
) -> Column:
    # min_by and max_by ignore rows with a null ordering key.
    return when(col(value_col).isNotNull() if where is None else where, col(order_col))
