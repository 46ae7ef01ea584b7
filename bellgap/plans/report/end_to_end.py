"""End-to-end pipelines from raw downloads to the report file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from bellgap.columns import DAILY_METRICS_SCHEMA
from bellgap.operators import bar_lines, daily_lines, universe
from bellgap.plans.downloads import jobs as downloads
from bellgap.plans.downloads.backfill import backfill_bars, open_backfill_table
from bellgap.plans.downloads.skipped import log_skipped
from bellgap.plans.inputs import Inputs, recent_metrics
from bellgap.plans.report.jobs import build_report, save_report
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources import csv_files
from bellgap.sources.journal import ProgressTracker
from bellgap.sources.locations import Location, job_folder, materialize
from bellgap.sources.parquet import read_table, write_table


def gap_fill_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the list, daily, five-minute and report stages, each using stored upstream output.

    `list_csv` is the path of a saved list to use instead of the equity list. Each `output_dir` is
    tied to one set of downloads and lists. Reusing it resumes the run: completed stages are
    skipped unless they depend on an argument that has changed.
    """
    inputs = Inputs(spark, data_dir)
    if list_csv is None:
        equities = inputs.raw("equity_list")
    else:
        equities = csv_files.read_symbols(Location(spark, str(list_csv)))
    raw_daily, raw_bars, ticker_info = map(
        inputs.raw, ["daily_bars", "intraday_bars", "ticker_info"]
    )
    job_dir = job_folder(spark, output_dir, "gap_fill_end_to_end")
    progress = ProgressTracker(job_dir)
    list_settings = f"list={list_csv}"

    list_path = job_dir / "equity_list"
    progress.run(
        "list", lambda: csv_files.write_equity_list(equities, list_path), list_settings
    )
    listed = universe.listed_tickers(csv_files.read_equity_list(list_path))

    def write_metrics() -> None:
        stored_metrics = write_table(
            recent_metrics(raw_daily, listed, rule, months), metrics_path
        )
        log_skipped(
            universe.tickers_without_bars(listed, stored_metrics), job_dir / "daily"
        )

    metrics_path = job_dir / "daily" / "metrics"
    history_settings = f"{list_settings} months={months}"
    progress.run(
        "daily",
        write_metrics,
        f"{history_settings} target_fraction={rule.target_fraction}",
    )
    metrics = read_table(metrics_path, StructType.fromDDL(DAILY_METRICS_SCHEMA))

    def write_bars() -> None:
        backfill_bars(
            listed, raw_bars, ticker_info, job_dir / "intraday", settings=list_settings
        )

    progress.run("intraday", write_bars, list_settings)
    report = build_report(
        metrics, open_backfill_table(job_dir / "intraday").read(), rule
    )
    progress.run(
        "report", lambda: save_report(report, job_dir), f"{history_settings} {rule!r}"
    )
    return read_table(job_dir / "report", report.schema)


def gap_fill_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_csv: str | None = None,
    bars_csv: str | None = None,
    start_date: date = date.min,
    end_date: date = date.max,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    rule: GapRule = STANDARD_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the main report from per-ticker CSV files of daily metrics and five-minute bars.

    If either CSV directory is omitted, the daily or five-minute job first generates it from
    `data_dir`. The five-minute export covers all dates unless `start_date` or `end_date`
    (exclusive) is set. Invalid records go to the `rejected_days` and `rejected_bars` tables.
    """
    job_dir = job_folder(spark, output_dir, "gap_fill_report_from_csv")
    common_kwargs = {"list_csv": list_csv, "output_dir": job_dir.uri}
    if daily_csv is None:
        downloads.daily_gap_metrics(
            spark, data_dir, rule=rule, months=months, **common_kwargs
        )
        daily_csv = (job_dir / "daily_gap_metrics" / "csv").uri
    if bars_csv is None:
        downloads.intraday_bars_export(
            spark, data_dir, start_date=start_date, end_date=end_date, **common_kwargs
        )
        bars_csv = (job_dir / "intraday_bars_export" / "csv").uri

    days = materialize(
        daily_lines.parse_files(csv_files.read_files(Location(spark, daily_csv)))
    )
    records = csv_files.read_bar_records(Location(spark, bars_csv))
    bars = materialize(bar_lines.parse_records(records))
    write_table(daily_lines.get_rejected_records(days), job_dir / "rejected_days")
    rejected = bars.filter(col("reason") != "header").select(
        "file_path", "line_text", "reason"
    )
    write_table(rejected, job_dir / "rejected_bars")
    report = build_report(
        daily_lines.deduplicate_daily_records(days),
        bar_lines.deduplicate_saved_bars(bars),
        rule,
    )
    return save_report(report, job_dir)
