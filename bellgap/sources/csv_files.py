"""Readers and writers for CSV exports and the CSV files exchanged between jobs."""

import csv
import io
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_csv,
    url_encode,
    when,
)

from bellgap.columns import SchemaError
from bellgap.session import get_shuffle_partitions
from bellgap.sources.locations import Location
from bellgap.sources.raw import raw_schema

# File layouts map column names to CSV header names, in file order.
DAILY_LAYOUT = {
    "ticker": "ticker",
    "trade_date": "Date",
    "gap_percent": "gap_percent",
    "gap_target": "gap_target",
    "pre_close_price": "pre_close_price",
    "open_price": "Open",
    "close_price": "Close",
    "avg_volume_30": "avg_volume_30",
}
BAR_LAYOUT = {
    "ticker": "Ticker",
    "bar_time": "Date",
    "open_price": "Open",
    "close_price": "Close",
    "volume": "Volume",
    "market_cap": "Market Cap",
    "sector": "Sector",
    "short_name": "Company Short Name",
}
REPORT_LAYOUT = {
    "ticker": "ticker",
    "trade_date": "Date",
    "final_outcome": "final_outcome",
    "gap_percent": "gap_percent",
    "gap_target": "gap_target",
    "pre_close_price": "pre_close_price",
    "open_price": "Open",
    "close_price": "Close",
    "avg_volume_30": "avg_volume_30",
    "bar_time_text": "5minsTickerTime",
    "bar_open": "5minsOpen",
    "bar_close": "5minsClose",
    "bar_volume": "Volume",
    "market_cap": "Market Cap",
    "sector": "Sector",
    "short_name": "Company Short Name",
    "bar_time": "timestamp",
}

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_OPTIONS = {**_DIALECT_OPTIONS, "header": "true"}
_OUTPUT_OPTIONS = {**_HEADER_OPTIONS, "lineSep": "\n", "emptyValue": ""}
_RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

# Read five-minute bar fields as strings, so only a wrong field count makes a record malformed.
BAR_RECORD_SCHEMA = ", ".join(f"{name} string" for name in [*BAR_LAYOUT, "malformed"])
BAR_RECORD_OPTIONS = {
    **_DIALECT_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}

# A Unicode noncharacter that stands in for a quoted empty string so it is not read as null.
_EMPTY_STRING_SENTINEL = "\ufffe"

_MAX_NAME_LENGTH = 200

# Spark part file names contain the task number, the write's UUID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-[0-9a-f-]{36}[-.]c(\d+).*")
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def write_equity_list(equities: DataFrame, folder: Location) -> None:
    """Overwrite the saved equity list."""
    equities.write.mode("overwrite").options(**_OUTPUT_OPTIONS).csv(folder.uri)


def read_equity_list(folder: Location) -> DataFrame:
    """Read a list saved by `write_equity_list`, preserving string values exactly."""
    reader = folder.spark.read.schema(raw_schema("equity_list"))
    return reader.options(**_OUTPUT_OPTIONS, multiLine=True).csv(folder.uri)


def read_symbols(source: Location) -> DataFrame:
    """Read the `symbol` column of any CSV list as strings. The header is case-insensitive."""
    if not source.exists():
        raise FileNotFoundError(f"equity list not found at {source.uri}")
    equities = source.spark.read.options(**_HEADER_OPTIONS, multiLine=True).csv(
        source.uri
    )
    symbol_col = next(
        (name for name in equities.columns if name.lower() == "symbol"), None
    )
    if symbol_col is None:
        raise SchemaError(f"equity list at {source.uri}: missing column symbol")
    return equities.select(col(symbol_col).alias("symbol"))


def write_per_ticker(
    df: DataFrame, folder: Location, layout: Mapping[str, str], sort_col: str
) -> None:
    """Write one sorted `<ticker>.csv` per ticker, leaving other tickers' files unchanged."""
    header = lit(",".join(layout.values())).alias("header")
    lines = df.select(
        "ticker", header, csv_line(*_format_columns(df, layout)).alias("line"), sort_col
    )
    publish_per_ticker(lines, folder, sort_col)


def publish_per_ticker(lines: DataFrame, folder: Location, sort_col: str) -> None:
    """Write one file per `ticker`, containing its `header` and its sorted `line` values.

    Executors publish the files directly, so driver work does not grow with the number of tickers.
    Each file is written under a hidden temporary name and then renamed, so failed or duplicate
    task attempts are safe.
    """
    folder.make_folder()
    uri = folder.qualified_uri()

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, str]]:
        for batch in batches:
            offsets = [0, *pc.run_end_encode(batch["name"]).run_ends.to_pylist()]
            chunks = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["line"]), "\n"
            )
            first_rows = batch.take(offsets[:-1]).to_pydict()
            yield from zip(first_rows["name"], first_rows["header"], chunks.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for (name, header), chunks in groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[:2]
        ):
            temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as file:
                file.write(f"{header}\n".encode())
                for *_, text in chunks:
                    file.write(f"{text}\n".encode())
            fs.move(temp_path, f"{root}/{name}.csv")
        return iter(())

    (
        lines.repartition(get_shuffle_partitions(folder.spark), "ticker")
        .sortWithinPartitions("ticker", sort_col)
        .select(_file_name(col("ticker")).alias("name"), "header", "line")
        .mapInArrow(write_partition, "name string")
        .write.format("noop")
        .save(mode="append")
    )


def csv_line(*fields: Column) -> Column:
    """Format the fields as a CSV record. Nulls become empty fields; empty strings are quoted."""
    return to_csv(struct(*fields), {**_DIALECT_OPTIONS, "lineSep": "\n"})


def write_sorted_file(
    df: DataFrame,
    folder: Location,
    sort_cols: Sequence[str],
    layout: Mapping[str, str] | None = None,
) -> None:
    """Overwrite `folder` with a single sorted CSV file. `df` should be materialized.

    Tasks sort, format and write their range partitions in parallel. The part files are then
    concatenated under one header and deleted. The `_SUCCESS` marker is written last.
    """
    layout = layout or {name: name for name in df.columns}
    (
        df.orderBy(*sort_cols)
        .select(*_format_columns(df, layout))
        .write.mode("overwrite")
        .options(**_OUTPUT_OPTIONS, **_NO_SUCCESS_MARKER_OPTIONS)
        .csv(folder.uri, header=False, compression="none")
    )
    parts = [
        folder / name
        for name in sorted(folder.names("part-*.csv"), key=_part_file_sort_key)
    ]
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(layout.values())
    (folder / f"part-00000-{uuid.uuid4()}-c000.csv").join_parts(
        header.getvalue().encode(), parts
    )
    (folder / "_SUCCESS").write_bytes(b"")


def read_bar_records(folder: Location, *, as_stream: bool = False) -> DataFrame:
    """Recursively read five-minute bar files as `file_path` plus the `BAR_RECORD_SCHEMA` columns.

    Quoted fields may contain line breaks, so files are not splittable and each is read by a single
    task. Blank lines are skipped.
    """
    source = folder.spark.readStream if as_stream else folder.spark.read
    reader = source.schema(BAR_RECORD_SCHEMA).options(
        **BAR_RECORD_OPTIONS, **_RECURSIVE_CSV_OPTIONS
    )
    return reader.csv(
        folder.uri, multiLine=True, emptyValue=_EMPTY_STRING_SENTINEL
    ).select(
        col("_metadata.file_path").alias("file_path"),
        *(
            replace(name, lit(_EMPTY_STRING_SENTINEL)).alias(name)
            for name in BAR_LAYOUT
        ),
        "malformed",
    )


def read_files(folder: Location) -> DataFrame:
    """Recursively read CSV files as `file_path` and `content`. Each must fit in a task's memory."""
    if not folder.exists():
        raise FileNotFoundError(f"no CSV folder at {folder.uri}")
    files = folder.spark.read.options(**_RECURSIVE_CSV_OPTIONS).text(
        folder.uri, wholetext=True
    )
    return files.select(col("_metadata.file_path"), col("value").alias("content"))


def _format_columns(df: DataFrame, layout: Mapping[str, str]) -> list[Column]:
    """Alias columns to their headers and format timestamps as `yyyy-MM-dd HH:mm:ss[.fraction]`."""
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp_ntz"}
    return [
        (col(name).cast("string") if name in timestamp_cols else col(name)).alias(
            header
        )
        for name, header in layout.items()
    ]


def _part_file_sort_key(name: str) -> tuple[int, ...]:
    """Return a numeric sort key, since names sort incorrectly once numbers exceed their padding."""
    return tuple(map(int, _PART_FILE_PATTERN.fullmatch(name).groups()))


def _file_name(ticker: Column) -> Column:
    """Encode a ticker as a valid, unique file name. Readers skip names starting with `_` or `.`."""
    name = url_encode(ticker)
    for pattern, replacement in {
        "^_": "%5F",
        r"^\.": "%2E",
        r"\*": "%2A",
        "%": "~",
    }.items():
        name = regexp_replace(name, pattern, replacement)
    is_safe = ticker.rlike(rf"\A[A-Za-z0-9][\w.-]{{0,{_MAX_NAME_LENGTH}}}\z")
    within_max_length = length(name) <= _MAX_NAME_LENGTH
    return (
        when(is_safe, ticker).when(within_max_length, name).otherwise(sha2(ticker, 256))
    )
