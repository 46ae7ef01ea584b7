"""Sync the daily table, the five-minute table and the report with a symbol list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from bellgap.columns import BAR_KEY, DAILY_METRICS_SCHEMA, DAY_KEY, SERVED_BARS_SCHEMA
from bellgap.operators import fetches, universe
from bellgap.plans.inputs import Inputs, recent_metrics
from bellgap.plans.report.jobs import build_report, save_report
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources.locations import Location, job_folder, materialize
from bellgap.sources.parquet import write_table
from bellgap.sources.store import StoredTable, ticker_partition, single_partition


class ListedTables:
    """Daily metrics and five-minute bars for the tickers in a list, partitioned by ticker.

    `tickers` holds the sync state of every ticker that may have rows: whether it was listed in the
    last completed update, and the `settings` with which its rows were fully computed.
    """

    def __init__(self, folder: Location) -> None:
        state_schema = "ticker string, was_listed boolean, settings string"
        self.tickers = StoredTable(
            folder / "tickers", state_schema, single_partition(), ["ticker"]
        )
        self.daily = StoredTable(
            folder / "daily", DAILY_METRICS_SCHEMA, ticker_partition(), DAY_KEY
        )
        self.bars = StoredTable(
            folder / "bars", SERVED_BARS_SCHEMA, ticker_partition(), BAR_KEY
        )

    def update(
        self, inputs: Inputs, listed_tickers: DataFrame, months: int
    ) -> DataFrame:
        """Sync with a list and return `change_kind` and `removed_rows` for each old or new ticker.

        A ticker's `settings` are cleared before its rows are modified, so after an interruption,
        syncing with any list still produces the same rows as a fresh run.
        """
        daily, intraday, lookups = map(
            inputs.raw, ["daily_bars", "intraday_bars", "ticker_info"]
        )
        settings = lit(f"months={months} target_fraction={inputs.rule.target_fraction}")
        incoming = listed_tickers.select("ticker", lit(True).alias("is_listed"))
        is_current = col("is_listed") & col("settings").eqNullSafe(settings)
        sync_state = materialize(
            self.tickers.read().join(incoming, "ticker", "full").fillna(False)
        )
        stale_tickers = sync_state.filter(~is_current).select("ticker")
        tickers_to_load = sync_state.filter(col("is_listed") & ~is_current).select(
            "ticker"
        )
        changes = materialize(self._changes(sync_state))
        if stale_tickers.isEmpty():
            return changes

        valid_settings = when(is_current, settings)
        self.tickers.overwrite(sync_state.withColumn("settings", valid_settings))
        metrics = recent_metrics(daily, tickers_to_load, inputs.rule, months)
        self.daily.replace_keys(stale_tickers, metrics)
        bars = fetches.get_latest_intraday_bars(
            universe.filter_listed(intraday, tickers_to_load)
        )
        ticker_attrs = materialize(
            universe.with_latest_lookup(tickers_to_load, lookups)
        )
        self.bars.replace_keys(
            stale_tickers, universe.bars_with_attributes(bars, ticker_attrs)
        )
        synced_columns = {"was_listed": lit(True), "settings": settings}
        self.tickers.overwrite(
            sync_state.filter("is_listed").withColumns(synced_columns)
        )
        return changes

    def _changes(self, sync_state: DataFrame) -> DataFrame:
        dropped = sync_state.filter(~col("is_listed")).select("ticker")
        partitions = self.daily.parts_of(dropped)
        daily, bars = (
            table.read(partitions).select("ticker") for table in (self.daily, self.bars)
        )
        removed_counts = _count_rows_per_ticker(daily.union(bars), "removed_rows").join(
            dropped, "ticker"
        )
        change_kind = when(~col("was_listed"), "added").when(col("is_listed"), "kept")
        return sync_state.join(removed_counts, "ticker", "left").select(
            "ticker",
            change_kind.otherwise("dropped").alias("change_kind"),
            "removed_rows",
        )


def saved_list_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    list_csv: str | None = None,
    months: int = HISTORY_MONTHS,
    rule: GapRule = STANDARD_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync the daily table, the five-minute table and the report with a saved symbol list.

    A rerun with the same `output_dir` only computes rows for added tickers and deletes those of
    dropped ones. Changing `months` or the target fraction triggers a full recompute. Returns the
    change type and the resulting row count per table for each ticker in the old or new list.
    """
    inputs = Inputs(spark, data_dir, rule)
    listed_tickers = inputs.listed_tickers(list_csv)
    folder = job_folder(spark, output_dir, "saved_list_sync")
    tables = ListedTables(folder)
    summary = tables.update(inputs, listed_tickers, months)
    daily = tables.daily.read()
    bars = tables.bars.read()
    report = save_report(build_report(daily, bars, rule), folder)

    tables_to_count = {"daily_rows": daily, "bar_rows": bars, "report_rows": report}
    for count_col, df in tables_to_count.items():
        summary = summary.join(_count_rows_per_ticker(df, count_col), "ticker", "left")
    summary = summary.select(
        "ticker", "change_kind", *tables_to_count, "removed_rows"
    ).fillna(0)
    return write_table(summary, folder / "changes")


def _count_rows_per_ticker(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("ticker").agg(count("*").alias(count_col))
