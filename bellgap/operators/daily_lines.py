"""Parse saved daily CSV files into typed rows, using each file's own header.

Spark's CSV reader applies one header to a whole directory, so the files, which hold one line per
session, are parsed here instead. Each is split in the task that reads it, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    ltrim,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    when,
)

from bellgap.columns import DAILY_METRIC_COLUMNS, DAY_KEY
from bellgap.functions.text import parse_date, parse_price
from bellgap.sources.csv_files import DAILY_LAYOUT

# A field is either double-quoted, with inner quotes doubled, or ends at a comma or line ending.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}(?![^,\r\n])|[^,\r\n]*+)"
_RECORD_PATTERN = rf"\G(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r\n|\r|\n|\z)"
_BYTE_ORDER_MARK = "\ufeff"


def parse_files(files: DataFrame) -> DataFrame:
    """Return one row per data record, with a rejection `reason` that is null for valid records.

    Header names must match exactly. Unknown columns are ignored and missing columns are null.
    Unparseable numbers also become null and never cause a rejection.
    """
    raw_records = regexp_extract_all(
        ltrim("content", lit(_BYTE_ORDER_MARK)), lit(_RECORD_PATTERN)
    )
    records = (
        files.withColumn("records", explode(array(raw_records)))
        .select(
            "file_path", "records", _split_fields(get("records", 0)).alias("headings")
        )
        .select(
            "file_path", "headings", posexplode("records").alias("place", "record_text")
        )
        .filter(col("place") > 0)
        .withColumn("fields", _split_fields(col("record_text")))
    )

    def get_field(name: str) -> Column:
        position = array_position("headings", DAILY_LAYOUT[name]).cast("int")
        return get("fields", position - 1)

    reason = (
        when(size("fields") != size("headings"), "field_count")
        .when(col("ticker").isNull(), "no_ticker")
        .when(col("trade_date").isNull(), "bad_date")
    )
    key_columns = {
        "ticker": nullif(get_field("ticker"), lit("")),
        "trade_date": parse_date(get_field("trade_date")),
    }
    return records.withColumns(key_columns).select(
        "file_path",
        (col("place") + 1).alias("record_no"),
        when(reason.isNotNull(), col("record_text")).alias("record_text"),
        reason.alias("reason"),
        *DAY_KEY,
        *(parse_price(get_field(name)).alias(name) for name in DAILY_METRIC_COLUMNS),
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the daily metrics of all valid records, including duplicates."""
    return parsed.filter(col("reason").isNull()).select(*DAY_KEY, *DAILY_METRIC_COLUMNS)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return invalid records with their source file, record number and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop(
        *DAY_KEY, *DAILY_METRIC_COLUMNS
    )


def deduplicate_daily_records(parsed: DataFrame) -> DataFrame:
    """Deduplicate on ticker and date, keeping the last row by file path and record number."""
    last_record = max_by(
        struct(*DAILY_METRIC_COLUMNS), struct("file_path", "record_no")
    )
    days = (
        parsed.filter(col("reason").isNull())
        .groupBy(*DAY_KEY)
        .agg(last_record.alias("record"))
    )
    return days.select(*DAY_KEY, "record.*")


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return when(is_quoted, unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"))
    return transform(fields, unquote)
