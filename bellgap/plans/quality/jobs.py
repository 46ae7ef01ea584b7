"""Data quality checks for the report's inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size, when, zeroifnull

from bellgap.columns import BAR_KEY
from bellgap.operators import bar_lines, fetches, gaps, outcomes, quality
from bellgap.plans.inputs import Inputs
from bellgap.settings import STANDARD_RULE, GapRule
from bellgap.sources.journal import report_metrics
from bellgap.sources.locations import job_folder
from bellgap.sources.parquet import write_table


def bar_validation(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate daily and five-minute bars, writing clean tables and quarantining invalid bars.

    The clean tables are the `status=clean` partitions of `daily` and `intraday`, so each bar is
    validated and written in one pass. Returns one row per rule violation of each quarantined bar.
    """
    inputs = Inputs(spark, data_dir)
    bars_by_kind = {
        "daily": fetches.get_latest_daily_bars(inputs.raw("daily_bars")),
        "intraday": fetches.get_latest_intraday_bars(inputs.raw("intraday_bars")),
    }
    job_dir = job_folder(spark, output_dir, "bar_validation")
    status = when(size("broken_rules") == 0, "clean").otherwise("broken")
    invalid_by_kind = {}
    for kind, bars in bars_by_kind.items():
        validated = quality.with_rule_violations(bars.drop("raw_rows")).withColumn(
            "status", status
        )
        stored_bars = write_table(validated, job_dir / kind, partition_by=["status"])
        invalid_bars = stored_bars.filter(col("status") == "broken").drop("status")
        invalid_by_kind[kind] = invalid_bars.withColumn("bar_kind", lit(kind))

    daily = invalid_by_kind["daily"].withColumn(
        "bar_time", col("trade_date").cast("timestamp_ntz")
    )
    quarantine = write_table(
        daily.unionByName(invalid_by_kind["intraday"]), job_dir / "quarantine"
    )
    return quarantine.select(
        "bar_kind", *BAR_KEY, explode("broken_rules").alias("rule_name")
    )


def bar_csv_quarantine(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid five-minute CSV lines with their source location and rejection reason."""
    rejected = bar_lines.get_rejected_lines(Inputs(spark, data_dir).parsed_lines())
    return write_table(
        rejected, job_folder(spark, output_dir, "bar_csv_quarantine") / "quarantine"
    )


def volume_null_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List the daily bars whose relative volume cannot be computed, with the cause."""
    problems = quality.find_volume_problems(Inputs(spark, data_dir).all_days())
    return write_table(
        problems, job_folder(spark, output_dir, "volume_null_report") / "problems"
    )


def stage_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    output_dir: str | None = None,
) -> DataFrame:
    """Count each ticker's rows at every report stage, to show where rows are dropped."""
    inputs = Inputs(spark, data_dir)
    days = gaps.with_gap(fetches.get_latest_daily_bars(inputs.raw("daily_bars")), rule)
    bars = fetches.get_latest_intraday_bars(inputs.raw("intraday_bars"))
    job_dir = job_folder(spark, output_dir, "stage_row_counts")
    counts = write_table(quality.stage_counts(days, bars, rule), job_dir / "counts")
    totals = counts.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )
    report_metrics(job_dir, totals.first().asDict())
    return counts


def intraday_coverage(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Measure bar coverage for each gap-down morning, so that missing bars can be refetched."""
    inputs = Inputs(spark, data_dir, rule)
    morning_bars = outcomes.morning_bars(inputs.intraday_bars(), rule)
    return quality.morning_coverage(inputs.gap_days(), morning_bars, rule)


def intraday_refetch_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: GapRule = STANDARD_RULE,
    max_days_apart: int = 7,
) -> DataFrame:
    """Group incomplete gap-down mornings into date ranges, to refetch them in few requests.

    Each provider request covers one ticker and one date range with an exclusive end, so successive
    incomplete mornings within `max_days_apart` days of each other are merged into one row.
    """
    return quality.refetch_ranges(
        intraday_coverage(spark, data_dir, rule=rule), max_days_apart, rule
    )


def stale_previous_close(
    spark: SparkSession, data_dir: str, *, rule: GapRule = STANDARD_RULE
) -> DataFrame:
    """Find gaps whose previous close is stale due to a trading suspension or a missing download."""
    inputs = Inputs(spark, data_dir, rule)
    return quality.find_stale_gaps(
        inputs.all_days(), inputs.raw("daily_bars", "trade_date"), rule
    )


def daily_intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's five-minute bars with its daily bar, since the report relies on both."""
    inputs = Inputs(spark, data_dir)
    daily_bars = fetches.get_latest_daily_bars(inputs.raw("daily_bars"))
    return quality.reconcile_with_daily(inputs.intraday_bars(), daily_bars)
