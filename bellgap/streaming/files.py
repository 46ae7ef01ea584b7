"""Streaming ingestion of five-minute bar CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from bellgap.columns import BAR_KEY
from bellgap.operators import bar_lines
from bellgap.sources import csv_files
from bellgap.sources.locations import Location
from bellgap.sources.raw import raw_schema
from bellgap.sources.store import StoredTable, month_partition, single_partition
from bellgap.streaming.feed import FeedJob


class LineIngest(FeedJob):
    """Appends incoming lines to the bars or quarantine table, and maintains a per-file ledger."""

    source = "bar_csv_lines"

    def __init__(self, folder: Location) -> None:
        super().__init__(folder)
        bars_schema = """ticker string, bar_time timestamp_ntz, open_price double, close_price double,
            volume bigint, market_cap bigint, sector string, short_name string, trade_date date,
            file_path string, line_no bigint"""
        quarantine_schema = f"{raw_schema(self.source)}, reason string"
        ledger_schema = """file_path string, total_lines bigint, accepted_lines bigint, other_lines bigint,
            first_bar_time timestamp_ntz, last_bar_time timestamp_ntz"""
        self.bars = StoredTable(
            folder / "bars", bars_schema, month_partition(), BAR_KEY, spread=8
        )
        self.quarantine = StoredTable(
            folder / "quarantine",
            quarantine_schema,
            single_partition(),
            bar_lines.LINE_KEY,
        )
        self.ledger = StoredTable(
            folder / "ledger", ledger_schema, single_partition(), ["file_path"]
        )

    def delivery_of(self, history: DataFrame, num_deliveries: int) -> Column:
        """Assign deliveries by file path hash, so files arrive whole and in arbitrary order."""
        return pmod(xxhash64("file_path"), lit(num_deliveries))

    def condense(self, batch: DataFrame) -> DataFrame:
        return bar_lines.parse_lines(batch)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.bars.append(bar_lines.accepted_lines(batch), batch_id)
        self.quarantine.append(batch.filter(col("reason").isNotNull()), batch_id)
        self.ledger.append(bar_lines.build_file_ledger(batch), batch_id)

    def result(self) -> DataFrame:
        return bar_lines.merge_ledgers(self.ledger.read())


class FileIngest(LineIngest):
    """A `LineIngest` that reads CSV files directly and assigns line numbers per micro-batch."""

    def read_inbox(self, inbox: Location) -> DataFrame:
        return csv_files.read_bar_records(inbox, as_stream=True)

    def condense(self, batch: DataFrame) -> DataFrame:
        return bar_lines.parse_records(batch)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(bar_lines.renumber_lines(batch), batch_id)
