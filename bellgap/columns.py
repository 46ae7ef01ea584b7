"""Shared column lists, table schemas and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

DAY_KEY = ["ticker", "trade_date"]
BAR_KEY = ["ticker", "bar_time"]
PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]
ATTRIBUTE_COLUMNS = ["market_cap", "sector", "short_name"]
DAILY_METRIC_COLUMNS = [
    "gap_percent",
    "gap_target",
    "pre_close_price",
    "open_price",
    "close_price",
    "avg_volume_30",
]

# Output schemas of the daily job and the five-minute job.
DAILY_METRICS_SCHEMA = ", ".join(
    [
        "ticker string",
        "trade_date date",
        *(f"{name} double" for name in DAILY_METRIC_COLUMNS),
    ]
)
SERVED_BARS_SCHEMA = """ticker string, bar_time timestamp_ntz, open_price double,
    close_price double, volume bigint, market_cap bigint, sector string, short_name string,
    trade_date date"""


class SchemaError(ValueError):
    """Raised when an input column is missing or has an unsupported type."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a `SchemaError` listing any of `columns` that are missing from `df`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{table_name}: missing column {', '.join(missing)} (found: {', '.join(df.columns)})"
        )
