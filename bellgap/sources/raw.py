"""The raw input tables: one Parquet file or directory each, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from bellgap.columns import PRICE_COLUMNS, SchemaError, require_columns
from bellgap.sources.locations import Location

_BAR_VALUE_TYPES = {
    **dict.fromkeys(PRICE_COLUMNS, "double"),
    "volume": "bigint",
    "fetched_at": "timestamp_ntz",
}

# The columns that the jobs use. All times are UTC. Other columns may be present and are not read.
RAW_TABLES = {
    "equity_list": {
        "symbol": "string",
        "company_name": "string",
        "series": "string",
        "listed_on": "string",
        "face_value": "double",
        "security_code": "string",
    },
    "ticker_info": {
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "market_cap": "bigint",
        "sector": "string",
        "short_name": "string",
        "quote_time_utc": "string",
        "fetch_error": "string",
    },
    "daily_bars": {"ticker": "string", "trade_date": "date", **_BAR_VALUE_TYPES},
    "intraday_bars": {
        "ticker": "string",
        "bar_time_utc": "timestamp_ntz",
        **_BAR_VALUE_TYPES,
    },
    "bar_csv_lines": {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "trade_ticks": {
        "trade_id": "bigint",
        "ticker": "string",
        "traded_at": "timestamp_ntz",
        "price": "double",
        "quantity": "bigint",
        "received_at": "timestamp_ntz",
    },
    "corporate_actions": {
        "action_id": "bigint",
        "announced_at": "timestamp_ntz",
        "ticker": "string",
        "action_type": "string",
        "status": "string",
        "ex_date": "date",
        "shares_before": "bigint",
        "shares_after": "bigint",
        "cash_per_share": "double",
    },
}

# Stored types that the Parquet reader can losslessly promote to a declared type.
_TYPE_PROMOTIONS = {"int": "bigint", "float": "double", "timestamp": "timestamp_ntz"}


def raw_schema(table: str, *columns: str) -> str:
    """Return the DDL schema of a raw table, optionally limited to `columns`."""
    column_types = RAW_TABLES[table]
    return ", ".join(f"{name} {column_types[name]}" for name in columns or column_types)


def raw_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    """Return the expected location of a raw table."""
    return Location(spark, str(data_dir)) / f"{table}.parquet"


def read_raw(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read a raw table, optionally limited to `columns`, validating column names and types."""
    location = raw_location(spark, data_dir, table)
    if not location.exists():
        raise FileNotFoundError(f"table {table} not found at {location.uri}")
    expected_types = {
        name: RAW_TABLES[table][name] for name in columns or RAW_TABLES[table]
    }
    df = spark.read.parquet(location.uri)
    require_columns(df, expected_types, table)
    df = df.select(*expected_types)
    if dict(df.dtypes) == expected_types:
        return df
    mismatches = [
        f"{name} is {actual_type}, expected {expected_types[name]}"
        for name, actual_type in df.dtypes
        if expected_types[name] not in (actual_type, _TYPE_PROMOTIONS.get(actual_type))
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
    return (
        spark.read.schema(raw_schema(table, *columns))
        .parquet(location.uri)
        .select(*expected_types)
    )
