"""Tests for write, overwrite, skip and resume behaviour of the list, daily and intraday jobs."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellgap import plans
from bellgap.columns import SchemaError
from bellgap.sources.journal import Journal, read_metrics
from tests.comparison import assert_same_rows
from tests.markets import (
    BAR_HEADER,
    DAY,
    DAY_BEFORE,
    make_bar,
    daily,
    make_gap_day,
    make_daily_history,
    make_equity_list,
    local_datetime,
    lookup,
    october,
)
from tests.outputs import read_csv_records, stopped_at

DAILY_HEADER = (
    "ticker,Date,gap_percent,gap_target,pre_close_price,Open,Close,avg_volume_30"
)


def test_equity_list_export_overwrites_previous_output(spark, market, tmp_path):
    plans.equity_list_export(
        spark, market(equity_list=make_equity_list("OLD")), output_dir=tmp_path
    )
    data_dir = market(equity_list=make_equity_list("007", "007", " A,B ", None))
    exported_df = plans.equity_list_export(spark, data_dir, output_dir=tmp_path)

    assert_same_rows(
        exported_df.select("symbol"), [("007",), ("007",), (" A,B ",), (None,)]
    )
    [[header, *_]] = read_csv_records(tmp_path)
    assert header == exported_df.columns


def test_universe_reads_symbols_as_strings_and_reports_count(
    spark, empty_dir, tmp_path, out
):
    csv_path = tmp_path / "list.csv"
    csv_path.write_text("NAME,SYMBOL\na,007\nb,007\nc,1e3\nd,\ne, \nf,A.NS\n")

    universe_df = plans.ticker_universe(
        spark, empty_dir, list_csv=str(csv_path), output_dir=out.uri
    )

    assert_same_rows(
        universe_df,
        [("007.NS", "007", 2), ("1e3.NS", "1e3", 1), ("A.NS.NS", "A.NS", 1)],
    )
    assert read_metrics(out / "ticker_universe") == {"tickers": 3}


def test_universe_raises_on_missing_file_or_column(spark, empty_dir, tmp_path):
    csv_path = tmp_path / "list.csv"
    with pytest.raises(FileNotFoundError, match="list.csv"):
        plans.ticker_universe(spark, empty_dir, list_csv=str(csv_path))
    csv_path.write_text("NAME\nAlpha\n")
    with pytest.raises(SchemaError, match="missing column symbol"):
        plans.ticker_universe(spark, empty_dir, list_csv=str(csv_path))


@pytest.mark.parametrize("job", [plans.daily_gap_metrics, plans.intraday_bars_export])
def test_download_jobs_require_symbol_column(spark, market, job):
    data_dir = market()
    pq.write_table(pa.table({"name": ["Alpha"]}), f"{data_dir}/equity_list.parquet")
    with pytest.raises(SchemaError, match="missing column symbol"):
        job(spark, data_dir)


def test_daily_job_excludes_bars_older_than_three_months(spark, market):
    bars = [
        daily("A.NS", date(2024, 2, 28), close=50.0, volume=9000),
        daily("A.NS", date(2024, 2, 29), volume=10),
        daily("A.NS", date(2024, 4, 2), 95.0, volume=30),
        daily("UNLISTED.NS", date(2024, 5, 31)),
    ]
    metrics_df = plans.daily_gap_metrics(
        spark, market(equity_list=make_equity_list("A"), daily_bars=bars)
    )
    assert_same_rows(
        metrics_df.select("trade_date", "gap_percent", "gap_target", "avg_volume_30"),
        [(date(2024, 2, 29), None, None, 10.0), (date(2024, 4, 2), -5.0, 99.0, 20.0)],
    )


def test_daily_job_overwrites_files_only_for_tickers_with_bars(spark, market, tmp_path):
    symbols = make_equity_list("A", "B/&%")
    old_bars = make_daily_history("A.NS", close=[1.0, 2.0, 3.0]) + make_daily_history(
        "B/&%.NS", close=[7.0]
    )
    for bars in [old_bars, make_gap_day("A.NS")[::-1]]:
        data_dir = market(equity_list=symbols, daily_bars=bars)
        plans.daily_gap_metrics(spark, data_dir, output_dir=tmp_path)

    job_dir = tmp_path / "daily_gap_metrics"
    assert [
        list(map(",".join, records)) for records in read_csv_records(job_dir / "csv")
    ] == [
        [
            DAILY_HEADER,
            "A.NS,2024-12-26,,,,100.0,100.0,1000.0",
            "A.NS,2024-12-27,-5.0,99.0,100.0,95.0,100.0,1000.0",
        ],
        [DAILY_HEADER, "B/&%.NS,2024-10-01,,,,100.0,7.0,1000.0"],
    ]
    assert_same_rows(
        spark.read.parquet(str(job_dir / "skipped_tickers")), [("B/&%.NS", "no_bars")]
    )


def test_intraday_export_writes_date_range_and_logs_skipped_tickers(
    spark, market, tmp_path
):
    data_dir = market(
        equity_list=make_equity_list("A", "A", "FAILED", "LATER"),
        intraday_bars=[
            make_bar("A.NS", "23:59:59", 2.0, DAY_BEFORE),
            make_bar("A.NS", "00:00", 1.0, DAY_BEFORE),
            make_bar("A.NS", "00:00", 3.0),
            make_bar("FAILED.NS", "09:15", 4.0, DAY_BEFORE),
            make_bar("LATER.NS", "09:15", 5.0),
        ],
        ticker_info=[
            lookup("A.NS", datetime(2024, 1, 1), fetch_error="timed out"),
            lookup("A.NS", market_cap=9, sector="IT"),
            lookup("FAILED.NS", datetime(2024, 1, 1), sector="IT"),
            lookup("FAILED.NS", fetch_error="timed out"),
        ],
    )
    plans.intraday_bars_export(
        spark, data_dir, start_date=DAY_BEFORE, end_date=DAY, output_dir=tmp_path
    )

    job_dir = tmp_path / "intraday_bars_export"
    [records] = read_csv_records(job_dir / "csv")
    assert list(map(",".join, records)) == [
        BAR_HEADER,
        "A.NS,2024-12-26 00:00:00,1.0,1.0,10,9,IT,",
        "A.NS,2024-12-26 23:59:59,2.0,2.0,10,9,IT,",
    ]
    assert_same_rows(
        spark.read.parquet(str(job_dir / "skipped_tickers")),
        [("FAILED.NS", "lookup_failed", "timed out"), ("LATER.NS", "no_bars", None)],
    )


def write_four_day_market(market, close: float) -> str:
    bars = [make_bar("A.NS", "09:15", close, october(day)) for day in range(1, 5)]
    return market(equity_list=make_equity_list("A"), intraday_bars=bars)


def closes_by_date(bars_df) -> list[float]:
    return [row.close_price for row in bars_df.orderBy("trade_date").collect()]


def test_backfill_reprocesses_only_interrupted_range(spark, market, tmp_path):
    data_dir = write_four_day_market(market, 1.0)
    with stopped_at(Journal, "update", call=2):
        plans.intraday_bars_backfill(
            spark, data_dir, days_per_range=2, output_dir=tmp_path
        )

    bars_df = plans.intraday_bars_backfill(
        spark, write_four_day_market(market, 2.0), output_dir=tmp_path
    )
    assert closes_by_date(bars_df) == [1.0, 1.0, 2.0, 2.0]


def test_backfill_overwrites_only_requested_dates(spark, market, tmp_path):
    data_dir = write_four_day_market(market, 1.0)
    plans.intraday_bars_backfill(spark, data_dir, days_per_range=3, output_dir=tmp_path)

    data_dir = write_four_day_market(market, 2.0)
    redo_dates = [october(1), october(3)]
    bars_df = plans.intraday_bars_backfill(
        spark, data_dir, redo=redo_dates, output_dir=tmp_path
    )
    assert closes_by_date(bars_df) == [2.0, 1.0, 2.0, 1.0]


def test_backfill_clears_reprocessed_dates_without_bars(spark, market, tmp_path):
    plans.intraday_bars_backfill(
        spark, write_four_day_market(market, 1.0), output_dir=tmp_path
    )

    # One date is no longer in the source, and on the other the only ticker's lookup now fails.
    data_dir = market(
        equity_list=make_equity_list("A"),
        intraday_bars=[make_bar("A.NS", "09:15", 2.0, october(2))],
        ticker_info=[lookup("A.NS", fetch_error="timed out")],
    )
    redo_dates = [october(2), october(3)]
    bars_df = plans.intraday_bars_backfill(
        spark, data_dir, redo=redo_dates, output_dir=tmp_path
    )
    assert_same_rows(bars_df.select("trade_date"), [(october(1),), (october(4),)])


@pytest.mark.parametrize(
    "job",
    [
        plans.daily_gap_metrics,
        plans.daily_metrics_refresh,
        plans.gap_fill_end_to_end,
        plans.intraday_bars_backfill,
        plans.intraday_bars_export,
    ],
)
def test_job_processes_only_tickers_in_list_csv(spark, market, tmp_path, job):
    (tmp_path / "list.csv").write_text("NAME,SYMBOL\nfirst,A\nsecond,C\n")
    data_dir = market(
        equity_list=make_equity_list("A", "B"),
        daily_bars=[row for symbol in "ABC" for row in make_gap_day(f"{symbol}.NS")],
        intraday_bars=[make_bar(f"{symbol}.NS", "09:15", 96.0) for symbol in "ABC"],
    )
    rows = job(spark, data_dir, list_csv=str(tmp_path / "list.csv")).collect()
    assert {row.ticker for row in rows} == {"A.NS", "C.NS"}


def test_daily_ingest_maps_columns_by_each_file_header(spark, tmp_path, out):
    # Synthetic files with some intentionally malformed records.
    files = {
        "usual": f"\ufeff{DAILY_HEADER}\r\nA.NS,{DAY},-5.0,99,1e2,95,nan,7\r\nA,2024-02-30,,,,,,",
        "other": 'Close,Note,Date,ticker\nx,,,\n3,5" disk,2024-12-27," B,""\r\n "\n4,,2024-12-26\n',
        "lower": "ticker,date\nC.NS,2024-12-27\n",
        "empty": "",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_bytes(content.encode())

    assert_same_rows(
        plans.daily_csv_ingest(spark, str(tmp_path), output_dir=out.uri),
        [
            ("A.NS", DAY, -5.0, 99.0, 100.0, 95.0, None, 7.0),
            (' B,"\r\n ', DAY, None, None, None, None, 3.0, None),
        ],
    )
    rejected_rows = spark.read.parquet(
        (out / "daily_csv_ingest" / "rejected").uri
    ).collect()
    assert sorted(
        (row.file_path[-9:-4], row.record_no, row.reason) for row in rejected_rows
    ) == [
        ("lower", 2, "bad_date"),
        ("other", 2, "no_ticker"),
        ("other", 4, "field_count"),
        ("usual", 3, "bad_date"),
    ]


def test_bar_ingest_reads_directory_and_quarantines_malformed_lines(
    spark, empty_dir, tmp_path
):
    # Synthetic files, intentionally malformed.
    runs = {
        "1": ["A.NS,2024-12-27 09:15:00+00:00,1,2,3,4,IT,Old", "", "A.NS,2024-12-27"],
        "2": [
            "A.NS,2024-02-30 09:15:00,,,,,,",
            'A.NS,2024-12-27 09:15:00,nan,5,"1,200",4.0,,"N, ""L"""',
        ],
    }
    for run, lines in runs.items():
        (tmp_path / "runs" / run).mkdir(parents=True)
        (tmp_path / "runs" / run / "A.NS.csv").write_text(
            "\n".join([BAR_HEADER, *lines])
        )

    bars_df = plans.bar_csv_ingest(
        spark, empty_dir, csv_dir=f"{tmp_path}/runs", output_dir=tmp_path
    )

    assert_same_rows(
        bars_df.drop("file_path"),
        [("A.NS", local_datetime("09:15"), None, 5.0, None, 4, None, 'N, "L"', DAY, 3)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "bar_csv_ingest" / "rejected"))
    assert_same_rows(
        rejected_df.select("line_no", "reason"), [(3, "field_count"), (2, "bad_time")]
    )
