"""Tests for the ML jobs: holdout accuracy, no look-ahead bias, and deterministic output."""

import random
from datetime import date, time

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, greatest, lit, pmod, when, xxhash64

from bellgap import models
from bellgap.models.fitting import TEST_START_DATE
from bellgap.operators.fetches import with_local_time
from bellgap.settings import UTC_OFFSET
from bellgap.sources.journal import read_metrics
from bellgap.sources.raw import read_raw
from tests.comparison import assert_same_rows, query_views
from tests.markets import DAY, DAY_BEFORE, make_bar, daily, make_gap_day, local_datetime
from tests.unruly_market import generate_fuzz_tables

SHAPES_SQL = """
    SELECT ticker, trade_date, list(share ORDER BY mark)
    FROM (
        SELECT ticker, trade_date, mark,
            coalesce(arg_max(bar_close, bar_time) FILTER (bar_time < mark), open_price) AS price,
            least(2, greatest(-1, (price - open_price) / (pre_close_price - open_price))) AS share
        FROM (
            SELECT *, unnest(generate_series(
                trade_date + TIME '09:30', trade_date + TIME '12:30', INTERVAL 30 MINUTE
            )) AS mark
            FROM gap_mornings WHERE bar_close > 0
        )
        GROUP BY ticker, trade_date, mark, open_price, pre_close_price
    )
    GROUP BY ALL"""


def columns(rows, *names):
    return (np.array([row[name] for row in rows]) for name in names)


def test_classifier_meets_holdout_auc_threshold(spark, large_dir, out):
    rows = models.gap_fill_classifier(spark, large_dir, output_dir=out.uri).collect()

    holdout_sql = f"""SELECT ticker, trade_date, was_hit FROM scored_days
        WHERE observed AND trade_date >= '{TEST_START_DATE}'"""
    assert_same_rows([row[:3] for row in rows], query_views(holdout_sql, large_dir))
    was_hit, probability = columns(rows, "was_hit", "hit_probability")
    auc = (np.sign(probability[was_hit, None] - probability[~was_hit]).mean() + 1) / 2
    assert auc >= 0.78 and 0 <= probability.min() <= probability.max() <= 1
    metrics = read_metrics(out / "gap_fill_classifier")
    assert metrics == {"area_under_roc": pytest.approx(auc, abs=1e-3)}
    assert (out / "gap_fill_classifier" / "model").exists()


def test_recovery_forecast_beats_the_training_median(spark, large_dir, out):
    rows = models.gap_recovery_regression(
        spark, large_dir, output_dir=out.uri
    ).collect()

    fill_fraction_sql = """SELECT ticker, trade_date,
            least(1, greatest(0, (max(bar_close) - open_price) / (pre_close_price - open_price)))
        FROM gap_mornings WHERE bar_close IS NOT NULL
        GROUP BY ticker, trade_date, open_price, pre_close_price"""
    days = query_views(fill_fraction_sql, large_dir)
    assert_same_rows(
        [row[:3] for row in rows], [day for day in days if day[1] >= TEST_START_DATE]
    )
    train_median = np.median(
        [fraction for _, day, fraction in days if day < TEST_START_DATE]
    )
    actual, predicted = columns(rows, "recovered_share", "predicted_share")
    model_mae = np.abs(predicted - actual).mean()
    baseline_mae = np.abs(train_median - actual).mean()
    assert (
        model_mae <= 0.8 * baseline_mae and 0 <= predicted.min() <= predicted.max() <= 1
    )
    assert read_metrics(out / "gap_recovery_regression") == pytest.approx(
        {"model_error": model_mae, "baseline_error": baseline_mae}, abs=1e-3
    )


def test_volume_forecast_beats_the_trailing_mean(spark, large_dir, out):
    rows = models.next_day_volume_forecast(
        spark, large_dir, output_dir=out.uri
    ).collect()

    holdout_sql = f"""SELECT ticker, trade_date, volume, avg(volume) OVER (
            PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
        ) AS baseline
        FROM daily QUALIFY volume > 0 AND baseline > 0 AND trade_date >= '{TEST_START_DATE}'"""
    assert_same_rows([row[:4] for row in rows], query_views(holdout_sql, large_dir))
    volume, *forecasts = columns(rows, "volume", "predicted_volume", "baseline_volume")
    model_error, baseline_error = (
        np.abs(np.log(forecast / volume)).mean() for forecast in forecasts
    )
    assert model_error <= 0.85 * baseline_error
    assert read_metrics(out / "next_day_volume_forecast") == pytest.approx(
        {"model_error": model_error, "baseline_error": baseline_error}
    )


def perturb_future_data(
    tables: dict[str, list[dict]], day: date, cutoff_time: time
) -> dict:
    """Return the tables with all values not yet known at local `cutoff_time` on `day` perturbed."""
    cutoff_utc = local_datetime(str(cutoff_time), day) - UTC_OFFSET
    overrides = {
        "high_price": 500.0,
        "low_price": 1.0,
        "close_price": 400.0,
        "volume": 77,
    }

    def perturb_daily_bar(row: dict) -> dict:
        if row["trade_date"] < day:
            return row
        has_opened = row["trade_date"] == day and cutoff_time > time.min
        return row | overrides | ({} if has_opened else {"open_price": 3.0})

    return {
        "daily_bars": list(map(perturb_daily_bar, tables["daily_bars"])),
        "intraday_bars": [
            row | overrides if row["bar_time_utc"] >= cutoff_utc else row
            for row in tables["intraday_bars"]
        ],
        "ticker_info": [
            row | {"market_cap": 12345} if row["fetched_at"].date() >= day else row
            for row in tables["ticker_info"]
        ],
    }


@pytest.mark.parametrize(
    ("job", "clock"),
    [
        (models.gap_fill_classifier, time(9, 30)),
        (models.gap_recovery_regression, time(9, 30)),
        (models.next_day_volume_forecast, time.min),
    ],
)
def test_forecasts_have_no_look_ahead_bias(spark, market, unruly_dir, job, clock):
    day = date(2024, 11, 14)
    perturbed_dir = market(
        **perturb_future_data(generate_fuzz_tables(seed=1), day, clock)
    )

    def get_forecasts(data_dir):
        rows = job(spark, data_dir, test_from=day).collect()
        assert np.isfinite([row[-1] for row in rows]).all()
        return {row.ticker: row[-1] for row in rows if row.trade_date == day}

    original = get_forecasts(unruly_dir)
    assert original and original.items() <= get_forecasts(perturbed_dir).items()


@pytest.mark.parametrize(
    ("data", "unexplained"), [("large_dir", 0.3), ("unruly_dir", 1.0)]
)
def test_mornings_are_assigned_to_nearest_saved_centroid(
    spark, request, out, data, unexplained
):
    data_dir = request.getfixturevalue(data)
    rows = models.morning_shape_clusters(spark, data_dir, output_dir=out.uri).collect()

    assert_same_rows([row[:3] for row in rows], query_views(SHAPES_SQL, data_dir))
    centroids_df = spark.read.parquet((out / "morning_shape_clusters" / "centres").uri)
    [centroids] = columns(centroids_df.orderBy("cluster_no").collect(), "centre")
    assert len(centroids) == 4 and (np.diff(centroids[:, -1]) >= 0).all()
    shapes, labels, assigned_centroids = columns(rows, "shape", "cluster_no", "centre")
    sq_distances = np.square(shapes[:, None] - centroids).sum(axis=2)
    assert (assigned_centroids == centroids[labels]).all() and (
        labels == sq_distances.argmin(axis=1)
    ).all()
    assert (
        sq_distances.min(axis=1).sum()
        <= unexplained * np.square(shapes - shapes.mean(axis=0)).sum()
    )
    assert sorted(models.morning_shape_clusters(spark, data_dir).collect()) == sorted(
        rows
    )


def test_cluster_count_does_not_exceed_distinct_shapes(spark, market):
    closes = {"A.NS": 100.0, "B.NS": 100.0, "C.NS": 80.0}
    data_dir = market(
        daily_bars=[row for ticker in closes for row in make_gap_day(ticker)],
        intraday_bars=[
            make_bar(ticker, "09:30", close) for ticker, close in closes.items()
        ],
    )
    fill_shape = [0.0] + [1.0] * 6
    decline_shape = [0.0] + [-1.0] * 6
    assert_same_rows(
        models.morning_shape_clusters(spark, data_dir).select(
            "ticker", "cluster_no", "centre"
        ),
        [("A.NS", 1, fill_shape), ("B.NS", 1, fill_shape), ("C.NS", 0, decline_shape)],
    )


@pytest.mark.parametrize("data", ["large_dir", "unruly_dir"])
def test_similar_mornings_match_brute_force_knn(spark, request, data):
    data_dir = request.getfixturevalue(data)
    days = query_views(SHAPES_SQL, data_dir)
    dates, shapes = columns(days, 1, 2)
    expected = []
    for ticker, day, shape in days:
        distances = np.sort(np.linalg.norm(shapes[dates < day] - shape, axis=1))[
            :5
        ].tolist()
        expected += [(ticker, day, *match) for match in enumerate(distances, start=1)]

    neighbours_df = models.similar_gap_mornings(spark, data_dir)

    assert_same_rows(
        neighbours_df.select("ticker", "trade_date", "place", "distance"), expected
    )


def test_detector_distinguishes_bad_ticks_from_real_jumps_and_volatility(spark, market):
    # Synthetic random walks from an open of 95. At 10:55 one has a permanent level shift, and one
    # has a bad tick: a close above its target of 99, with a matching high.
    rng, daily_bars, bars = random.Random(0), [], []
    volatilities = {
        "MISPRINT.NS": 0.001,
        "JUMP.NS": 0.001,
        "CALM.NS": 0.001,
        "LIVELY.NS": 0.01,
    }
    for ticker, volatility in volatilities.items():
        price = 95.0
        for minute in range(555, 930, 5):
            local_time = f"{minute // 60:02d}:{minute % 60:02d}"
            event = ticker if local_time == "10:55" else None
            bar_open = price
            price = price * (1.05 if event == "JUMP.NS" else rng.gauss(1, volatility))
            bar_close = 100.5 if event == "MISPRINT.NS" else price
            high_low = {
                "high_price": max(bar_open, bar_close),
                "low_price": min(bar_open, bar_close),
            }
            bars.append(
                make_bar(ticker, local_time, bar_close, open_price=bar_open, **high_low)
            )
        wide_range = {"high_price": 150.0, "low_price": 50.0}
        daily_bars += [
            daily(ticker, DAY_BEFORE),
            daily(ticker, DAY, 95.0, price, **wide_range),
        ]

    scores_df = models.bad_bar_detector(
        spark, market(daily_bars=daily_bars, intraday_bars=bars)
    )

    assert scores_df.count() == len(bars)
    assert_same_rows(
        scores_df.filter("is_suspect").select("ticker", "bar_time", "false_win"),
        [("MISPRINT.NS", local_datetime("10:55"), True)],
    )


def test_detector_scores_every_positive_close_in_fuzzed_data(spark, unruly_dir):
    rows = models.bad_bar_detector(spark, unruly_dir).collect()
    closes_sql = (
        "SELECT ticker, bar_time, close_price FROM intraday WHERE close_price > 0"
    )
    assert_same_rows([row[:3] for row in rows], query_views(closes_sql, unruly_dir))
    assert all(0 <= row.score < np.inf for row in rows)


def test_detector_flags_most_injected_bad_ticks(spark, large_dir, tmp_path):
    # Inject bad ticks: raise one close in a thousand by 2 or 4 percent, with a matching high.
    bucket = pmod(xxhash64("ticker", "bar_time_utc"), lit(2000))
    factor = when(bucket == 0, 1.02).when(bucket == 1, 1.04).otherwise(1.0)
    bars_df = read_raw(spark, large_dir, "intraday_bars").withColumn("factor", factor)
    bars_df = bars_df.withColumn("close_price", col("close_price") * factor).withColumn(
        "high_price", greatest("high_price", when(factor > 1, col("close_price")))
    )
    bars_df.write.parquet(f"{tmp_path}/intraday_bars.parquet")
    read_raw(spark, large_dir, "daily_bars").write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )

    factors_df = (
        with_local_time(bars_df).select("ticker", "bar_time", "factor").distinct()
    )
    scores_df = models.bad_bar_detector(spark, str(tmp_path)).join(
        factors_df, ["ticker", "bar_time"]
    )
    flag_rates = dict(
        scores_df.groupBy("factor").agg(avg(col("is_suspect").cast("int"))).collect()
    )
    assert (
        flag_rates[1.02] > 0.85 and flag_rates[1.04] > 0.95 and flag_rates[1.0] < 0.001
    )
