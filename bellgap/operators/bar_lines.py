"""Parse saved five-minute CSV files into typed bars, rejected lines and a file ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_csv,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substring,
    when,
)

from bellgap.columns import ATTRIBUTE_COLUMNS, BAR_KEY, PRICE_COLUMNS
from bellgap.functions.text import (
    TIMESTAMP_STRING_LENGTH,
    is_blank,
    parse_count,
    parse_price,
    parse_timestamp,
)
from bellgap.operators.skew import salted_join
from bellgap.sources.csv_files import (
    BAR_LAYOUT,
    BAR_RECORD_SCHEMA,
    BAR_RECORD_OPTIONS,
    csv_line,
)

LINE_KEY = ["file_path", "line_no"]
BAR_VALUE_COLUMNS = ["open_price", "close_price", "volume", *ATTRIBUTE_COLUMNS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and a rejection `reason`, which is null for valid bars.

    Unparseable numbers become null and never cause a rejection. Timestamps are already local;
    anything after the seconds is an unreliable time zone suffix and is ignored. `line_text` is
    retained only for lines that are not valid bars.
    """
    record = _evaluate_once(
        from_csv("line_text", BAR_RECORD_SCHEMA, BAR_RECORD_OPTIONS)
    )
    fields = lines.withColumn("record", record).select(
        *LINE_KEY, "line_text", "record.*"
    )
    return _cast_and_validate_fields(
        fields, parse_timestamp(substring("time_text", 1, TIMESTAMP_STRING_LENGTH))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records from the CSV reader, as `parse_lines` does for raw lines.

    Fractional seconds and quoted empty strings are preserved, so exported bars round-trip.
    `line_no` is only guaranteed to increase within a file; `renumber_lines` converts it to the
    record number.
    """
    seconds = substring("time_text", 1, TIMESTAMP_STRING_LENGTH)
    fraction = regexp_extract(
        "time_text", rf"^.{{{TIMESTAMP_STRING_LENGTH}}}(\.\d{{1,6}})", 1
    )
    text = coalesce("malformed", csv_line(*map(col, BAR_LAYOUT)))
    lines = records.withColumns(
        {"line_no": monotonically_increasing_id(), "line_text": text}
    )
    return _cast_and_validate_fields(lines, parse_timestamp(seconds, fraction))


def renumber_lines(parsed: DataFrame) -> DataFrame:
    """Shift the `line_no` from `parse_records` to start at 1 in every file."""
    file_offsets = parsed.groupBy("file_path").agg(F.min("line_no").alias("first_no"))
    return (
        salted_join(parsed, file_offsets, ["file_path"], "line_no")
        .withColumn("line_no", col("line_no") - col("first_no") + 1)
        .drop("first_no")
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return all valid bars, including duplicates, with their source file and line number."""
    bars = parsed.filter(col("reason").isNull())
    return bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "trade_date", *LINE_KEY)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that are not valid bars, excluding a header on a file's first line."""
    is_file_header = (col("reason") == "header") & (col("line_no") == 1)
    rejected = parsed.filter(col("reason").isNotNull() & ~is_file_header)
    return rejected.select(*LINE_KEY, "line_text", "reason")


def deduplicate_saved_bars(parsed: DataFrame) -> DataFrame:
    """Deduplicate on ticker and bar time, keeping the last row by file path and line number."""
    last_line = max_by(
        struct(*BAR_VALUE_COLUMNS, "trade_date", *LINE_KEY), struct(*LINE_KEY)
    )
    bars = accepted_lines(parsed).groupBy(*BAR_KEY).agg(last_line.alias("line"))
    return bars.select(*BAR_KEY, "line.*")


def build_file_ledger(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its line counts and the time range of its valid bars."""
    is_accepted = col("reason").isNull()
    bar_time = when(is_accepted, col("bar_time"))
    return parsed.groupBy("file_path").agg(
        count("*").alias("total_lines"),
        count_if(is_accepted).alias("accepted_lines"),
        count_if(~is_accepted).alias("other_lines"),
        F.min(bar_time).alias("first_bar_time"),
        F.max(bar_time).alias("last_bar_time"),
    )


def merge_ledgers(entries: DataFrame) -> DataFrame:
    """Aggregate ledger rows by file, for files whose lines span multiple batches."""
    return entries.groupBy("file_path").agg(
        *(
            F.sum(name).alias(name)
            for name in ["total_lines", "accepted_lines", "other_lines"]
        ),
        F.min("first_bar_time").alias("first_bar_time"),
        F.max("last_bar_time").alias("last_bar_time"),
    )


def merge_saved_and_downloaded_bars(
    saved: DataFrame, downloaded: DataFrame
) -> DataFrame:
    """Merge saved and downloaded bars, taking the entire downloaded row when a bar is in both."""
    value_columns = [*PRICE_COLUMNS, "volume"]

    def to_bar_structs(bars: DataFrame, origin: str) -> DataFrame:
        bar = struct("trade_date", *value_columns, lit(origin).alias("origin"))
        return bars.select(*BAR_KEY, bar.alias(origin))

    null_price = lit(None).cast("double")
    saved = saved.withColumns({"high_price": null_price, "low_price": null_price})
    joined = to_bar_structs(downloaded, "download").join(
        to_bar_structs(saved, "csv"), BAR_KEY, "full"
    )
    return joined.withColumn("bar", coalesce("download", "csv")).select(
        *BAR_KEY, "bar.*"
    )


def _cast_and_validate_fields(fields: DataFrame, bar_time: Column) -> DataFrame:
    ticker = col("ticker")
    time_text = col("time_text")
    reason = (
        when(is_blank(col("line_text")), "blank")
        .when(col("malformed").isNotNull(), "field_count")
        .when(
            (ticker == BAR_LAYOUT["ticker"]) & (time_text == BAR_LAYOUT["bar_time"]),
            "header",
        )
        .when(ticker.isNull() | (ticker == ""), "no_ticker")
        .when(col("bar_time").isNull(), "bad_time")
    )
    typed_columns = {
        "bar_time": _evaluate_once(bar_time),
        **{name: parse_price(col(name)) for name in ["open_price", "close_price"]},
        **{name: parse_count(col(name)) for name in ["volume", "market_cap"]},
    }
    return (
        fields.withColumnRenamed("bar_time", "time_text")
        .withColumns(typed_columns)
        .withColumns({"trade_date": col("bar_time").cast("date"), "reason": reason})
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .drop("time_text", "malformed")
    )


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters cannot re-evaluate it."""
    return explode(array(expr))
