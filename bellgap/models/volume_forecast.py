"""Forecast each ticker's next-day trading volume."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log

from bellgap.columns import DAY_KEY
from bellgap.functions.prices import clip
from bellgap.models.fitting import (
    SCORE_DECIMALS,
    TEST_START_DATE,
    build_feature_vector,
    fit_with_prior,
    train_test_split_by_date,
)
from bellgap.operators.gaps import ticker_window
from bellgap.plans.inputs import Inputs
from bellgap.sources.journal import report_metrics
from bellgap.sources.locations import job_folder

# Features (log ratios and gap percentages) are clipped to this magnitude.
_MAX_FEATURE_VALUE = 8.0


def next_day_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: date = TEST_START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast daily volume from prior bars only, improving on a 30-bar moving average baseline.

    A single regression covers all tickers, since it predicts the log ratio of volume to baseline.
    It is trained on the days before `test_from`; model and baseline test errors are reported.
    """
    volume = col("volume")
    baseline = col("baseline_volume")
    features = _build_features()
    examples_df = (
        Inputs(spark, data_dir)
        .all_days()
        .withColumn("baseline_volume", F.lag("avg_volume_30").over(ticker_window()))
        .select(*DAY_KEY, volume, baseline, build_feature_vector(features))
        .filter((volume > 0) & (baseline > 0))
        .withColumn("label", log(volume) - log(baseline))
    )
    train_df, test_df = train_test_split_by_date(examples_df, test_from)

    estimator = LinearRegression(regParam=0.001, solver="normal")
    model = fit_with_prior(estimator, train_df, len(features), [-1.0, 1.0])
    predicted_volume = baseline * exp(F.round("prediction", SCORE_DECIMALS))
    scored_df = model.transform(test_df).select(
        *DAY_KEY, volume, baseline, predicted_volume.alias("predicted_volume")
    )

    metrics_df = scored_df.agg(
        avg(F.abs(log(col("predicted_volume") / volume))).alias("model_error"),
        avg(F.abs(log(baseline / volume))).alias("baseline_error"),
    )
    job_dir = job_folder(spark, output_dir, "next_day_volume_forecast")
    report_metrics(job_dir, metrics_df.first().asDict())
    return scored_df


def _build_features() -> dict[str, Column]:
    """Build lagged volume-to-baseline and gap features. Gaps cause short-lived volume spikes."""
    window = ticker_window()
    log_volume = log("volume")
    volume_features = {
        **{
            f"volume_{lag}_back": F.lag(log_volume, lag).over(window)
            for lag in (1, 2, 3)
        },
        "last_week": avg(log_volume).over(window.rowsBetween(-5, -1)),
        "all_before": avg(log_volume).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    features = {
        **{
            name: value - log("baseline_volume")
            for name, value in volume_features.items()
        },
        **{
            f"gap_{lag}_back": F.lag(F.abs("gap_percent"), lag).over(window)
            for lag in (1, 2)
        },
    }
    return {
        name: clip(value, -_MAX_FEATURE_VALUE, _MAX_FEATURE_VALUE)
        for name, value in features.items()
    }
