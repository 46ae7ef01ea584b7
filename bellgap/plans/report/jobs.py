"""Jobs that report whether stocks that gapped down reached their fill target in the morning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bellgap.columns import BAR_KEY, DAY_KEY
from bellgap.functions.clock import is_before_time, is_in_local_date_range
from bellgap.operators import bar_lines, fetches, gaps, outcomes, ranks
from bellgap.plans.inputs import Inputs, recent_metrics
from bellgap.settings import HISTORY_MONTHS, STANDARD_RULE, GapRule
from bellgap.sources import csv_files
from bellgap.sources.locations import Location, job_folder, materialize
from bellgap.sources.parquet import write_by_date, write_table

REPORT_ORDER = ["trade_date", "ticker"]


def gap_fill_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and save the main report from daily metrics and the saved five-minute files.

    Each gap-down day is represented by one bar: the first to close above the target if the morning
    had both winning and losing bars (`Win`), or the closest to it if every bar lost (`lose`).
    """
    report = _build_report_from_saved_bars(
        Inputs(spark, data_dir, rule), months, list_csv
    )
    return save_report(report, job_folder(spark, output_dir, "gap_fill_report"))


def gap_report_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    months: int = HISTORY_MONTHS,
    list_csv: str | None = None,
    rows: int = 20,
) -> DataFrame:
    """Return the main report's first `rows` days per outcome, with each outcome's row count."""
    output_columns = [*DAY_KEY, "gap_target", "bar_time", "bar_close"]
    report = _build_report_from_saved_bars(
        Inputs(spark, data_dir, rule), months, list_csv
    )
    report = materialize(report.select("final_outcome", *output_columns))
    preview = ranks.top_n_per_group(
        report, "final_outcome", REPORT_ORDER, rows, "outcome_rows"
    )
    return preview.select("final_outcome", "place", *output_columns, "outcome_rows")


def gap_bar_outcomes(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Label every morning bar of every gap-down day `win` or `lose` against the day's target."""
    inputs = Inputs(spark, data_dir, rule)
    return outcomes.bar_outcomes(inputs.gap_days(), inputs.morning_fetches())


def gap_day_outcomes(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Label each gap-down day by its morning bars: mixed (`Win`), all `win` or all `lose`."""
    inputs = Inputs(spark, data_dir, rule)
    return outcomes.day_outcomes(inputs.gap_days(), inputs.morning_fetches())


def first_target_hit(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the first winning morning bar of every gap-down day, even if all its bars won."""
    inputs = Inputs(spark, data_dir, rule)
    hits = outcomes.first_winning_bars(inputs.gap_days(), inputs.morning_fetches())
    job_dir = job_folder(spark, output_dir, "first_target_hit")
    hits = write_table(hits, job_dir / "report")
    csv_files.write_sorted_file(hits, job_dir / "csv", REPORT_ORDER)
    return hits


def two_sided_gap_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report both gap-up and gap-down days, including days with only winning bars as wins."""
    inputs = Inputs(spark, data_dir, rule)
    report = outcomes.two_sided_rows(inputs.all_days(), inputs.morning_fetches(), rule)
    job_dir = job_folder(spark, output_dir, "two_sided_gap_report")
    return write_by_date(report, job_dir / "report", ["ticker"])


def unreported_gap_days(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """List gap-down days excluded from the main report and why, as exclusions bias its win rate."""
    inputs = Inputs(spark, data_dir, rule)
    return outcomes.unreported_days(inputs.gap_days(), inputs.intraday_fetches(), rule)


def ticker_day_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    ticker: str = "ZORVEXAQ.NS",
    trade_date: date = date(2024, 11, 14),
    rule: GapRule = STANDARD_RULE,
) -> DataFrame:
    """Return all bars of one ticker-day with its gap and target, to spot-check a report row."""
    inputs = Inputs(spark, data_dir, rule)
    is_ticker = col("ticker") == ticker
    on_date = is_in_local_date_range(
        col("bar_time_utc"), trade_date, trade_date + timedelta(days=1)
    )
    bars = fetches.localize_fetches(
        inputs.raw("intraday_bars").filter(is_ticker & on_date)
    )
    on_or_before_date = col("trade_date") <= trade_date
    history = fetches.get_latest_daily_bars(
        inputs.raw("daily_bars").filter(is_ticker & on_or_before_date)
    )
    return outcomes.join_latest_bars(
        gaps.with_gap(history, rule), bars, "right"
    ).select(
        *BAR_KEY,
        *outcomes.REPORT_BAR_COLUMNS,
        is_before_time(col("bar_time"), rule.cutoff).alias("before_cutoff"),
        "gap_percent",
        "gap_target",
    )


def build_report(
    metrics: DataFrame, bars: DataFrame, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Build the report rows from daily metrics and five-minute bars with company attributes."""
    gap_days = gaps.filter_gap_downs(metrics, rule)
    morning_bars = outcomes.morning_bars(bars, rule)
    return outcomes.report_rows(gap_days, morning_bars, rule)


def save_report(report: DataFrame, job_dir: Location) -> DataFrame:
    """Write the report to a table and export it as a CSV file sorted by date and ticker."""
    stored = write_table(report, job_dir / "report")
    csv_files.write_sorted_file(
        stored, job_dir / "csv", REPORT_ORDER, csv_files.REPORT_LAYOUT
    )
    return stored


def _build_report_from_saved_bars(
    inputs: Inputs, months: int, list_csv: str | None
) -> DataFrame:
    raw_daily = inputs.raw("daily_bars")
    listed = inputs.listed_tickers(list_csv)
    metrics = recent_metrics(raw_daily, listed, inputs.rule, months)
    return build_report(
        metrics, bar_lines.deduplicate_saved_bars(inputs.parsed_lines()), inputs.rule
    )
