"""Tests for streaming jobs: late data, corrections, file sources and mid-batch crash recovery."""

from datetime import datetime
from itertools import count

import pytest

from bellgap import streaming
from bellgap.sources.locations import materialize
from bellgap.sources.store import StoredTable
from bellgap.streaming.files import FileIngest, LineIngest
from bellgap.streaming.trades import LiveBars
from tests.comparison import assert_matches_definition, assert_same_rows, query_views
from tests.markets import (
    BAR_HEADER,
    DAY,
    make_bar,
    daily,
    make_gap_day,
    local_datetime,
    october,
    make_trade,
    write_rows,
)
from tests.outputs import SimulatedCrash, stopped_at

LATER = datetime(2025, 1, 2)


@pytest.fixture
def feed(spark, market, tmp_path):
    """Write rows to the inbox and run a job to process them. `A.NS` has a target of 99 on `DAY`."""
    data_dir = market(daily_bars=make_gap_day("A.NS"))
    file_ids = count()

    def write_and_run(job, table, *rows):
        write_rows(tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, rows)
        return job(spark, data_dir, inbox_dir=f"{tmp_path}/inbox", output_dir=tmp_path)

    return write_and_run


@pytest.fixture
def stop_and_resume(spark, unruly_dir, tmp_path):
    """Crash a job after its third table commit but before checkpointing, then restart it."""
    original_replace_parts = StoredTable.replace_parts
    commit_counter = count(1)

    def commit_then_crash(*args, **kwargs):
        original_replace_parts(*args, **kwargs)
        if next(commit_counter) == 3:
            raise SimulatedCrash("stopped on purpose")

    def run(job):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="on purpose"
        ):
            patch.setattr(StoredTable, "replace_parts", commit_then_crash)
            job(spark, unruly_dir, deliveries=8, output_dir=tmp_path)
        return job(spark, unruly_dir, deliveries=8, output_dir=tmp_path)

    return run


@pytest.fixture
def part_searches(monkeypatch):
    """Record the columns of each DataFrame scanned only to find its target partitions."""
    original_parts_of = StoredTable.parts_of
    scanned_columns = []

    def spy_parts_of(table, df):
        scanned_columns.append(df.columns)
        return original_parts_of(table, df)

    monkeypatch.setattr(StoredTable, "parts_of", spy_parts_of)
    return scanned_columns


def test_every_line_is_ingested_or_quarantined_after_restart(
    stop_and_resume, unruly_dir, out
):
    ingest_log = stop_and_resume(streaming.stream_bar_csv_ingest)

    assert_matches_definition(ingest_log, streaming.stream_bar_csv_ingest, unruly_dir)
    job = LineIngest(out / "stream_bar_csv_ingest")
    for table, null_check in [(job.bars, "NULL"), (job.quarantine, "NOT NULL")]:
        expected_sql = (
            f"SELECT file_path, line_no FROM checked_lines WHERE reason IS {null_check}"
        )
        actual = table.read().select("file_path", "line_no")
        assert_same_rows(actual, query_views(expected_sql, unruly_dir))


def test_bar_aggregates_across_batches_within_allowed_lateness(feed, out):
    job = streaming.stream_bars_from_ticks
    first = make_trade(2, "A.NS", "09:17", 11.0, received="09:20")
    feed(job, "trade_ticks", first)
    just_in_time = make_trade(1, "A.NS", "09:15", 10.0, 5, received="09:30")
    too_late = make_trade(3, "A.NS", "09:19", 99.0, received="09:30:00.000001")

    bars = feed(job, "trade_ticks", first, just_in_time, too_late)

    assert_same_rows(
        bars, [("A.NS", local_datetime("09:15"), 10.0, 11.0, 10.0, 11.0, 6, 2)]
    )
    late_trades = LiveBars(out / "stream_bars_from_ticks").late_trades.read()
    assert_same_rows(late_trades.select("trade_id"), [(3,)])


def test_on_time_trade_is_counted_when_file_arrives_out_of_order(feed):
    job = streaming.stream_bars_from_ticks
    early = make_trade(1, "A.NS", "09:16", 10.0)
    for row in [
        make_trade(2, "A.NS", "10:00", 11.0),
        make_trade(3, "A.NS", "15:00", 12.0),
        early,
        early,
    ]:
        bars = feed(job, "trade_ticks", row)
    expected = [
        (local_datetime(bar_time), 1) for bar_time in ["09:15", "10:00", "15:00"]
    ]
    assert_same_rows(bars.select("bar_time", "trades"), expected)


def test_bar_update_avoids_extra_materialization_and_scans(
    feed, part_searches, monkeypatch
):
    job = streaming.stream_bars_from_ticks
    first = make_trade(1, "A.NS", "09:15", 10.0)
    first_hour_files = set(feed(job, "trade_ticks", first).inputFiles())
    part_searches.clear()
    materialized_ids = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        materialized_ids.extend(row.trade_id for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr("bellgap.streaming.trades.materialize", spy_materialize)
    late = make_trade(2, "A.NS", "09:16", 11.0, received="11:00")
    bars = feed(job, "trade_ticks", first, late, make_trade(3, "A.NS", "11:00", 12.0))

    assert materialized_ids == [2] and len(part_searches) == 1
    assert first_hour_files < set(bars.inputFiles())


def test_live_bars_handle_null_keys_duplicates_and_empty_batches(feed, out):
    # Synthetic trades with intentional null keys and conflicting IDs.
    job = streaming.stream_bars_from_ticks
    without_id = make_trade(None, "B.NS", "09:15", 10.0)
    null_ts = [
        {**make_trade(1, "A.NS", "09:15", 10.0), "traded_at": None},
        {**make_trade(2, "A.NS", "09:15", 10.0), "received_at": None},
    ]
    assert feed(job, "trade_ticks", null_ts[0]).isEmpty()
    same_id = [
        make_trade(3, "A.NS", "09:15", 10.0),
        make_trade(3, "A.NS", "09:16", 11.0),
    ]
    feed(
        job,
        "trade_ticks",
        *null_ts,
        *same_id * 2,
        without_id,
        make_trade(4, None, "09:15", 10.0),
    )
    feed(job, "trade_ticks")
    feed(
        job,
        "trade_ticks",
        make_trade(1, "A.NS", "09:17", 50.0),
        make_trade(3, "A.NS", "09:17", 50.0),
    )

    bars = feed(job, "trade_ticks", without_id, without_id)

    assert_same_rows(
        bars.select("ticker", "high_price", "trades"),
        [("A.NS", 11.0, 2), ("B.NS", 10.0, 2), (None, 10.0, 1)],
    )
    assert LiveBars(out / "stream_bars_from_ticks").late_trades.read().isEmpty()


@pytest.mark.parametrize("change", [2, 3])
def test_crash_between_table_commits_does_not_duplicate_trades(feed, out, change):
    job = streaming.stream_bars_from_ticks
    first = make_trade(1, "A.NS", "09:15", 10.0)
    feed(job, "trade_ticks", first)
    late = make_trade(2, "A.NS", "09:16", 11.0, received="11:00")
    with stopped_at(StoredTable, "replace_parts", call=change):
        feed(job, "trade_ticks", first, late, make_trade(3, "A.NS", "09:17", 12.0))

    assert_same_rows(
        feed(job, "trade_ticks").select("close_price", "trades"), [(12.0, 2)]
    )
    live_bars = LiveBars(out / "stream_bars_from_ticks")
    assert_same_rows(live_bars.late_trades.read().select("trade_id"), [(2,)])
    assert_same_rows(live_bars.seen.read().select("trade_id"), [(1,), (2,), (3,)])


def test_running_query_updates_table_as_files_arrive(tmp_path, out):
    (tmp_path / "inbox").mkdir()
    job = LiveBars(out / "job")
    query = job.start(job.read_inbox(out / "inbox"), processingTime="100 milliseconds")
    try:
        for i in [1, 2]:
            staging_file = tmp_path / f"{i}.parquet"
            write_rows(
                staging_file, "trade_ticks", [make_trade(i, "A.NS", "09:15", 10.0)]
            )
            staging_file.rename(tmp_path / "inbox" / staging_file.name)
            # The first call may return after an inbox listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(job.result().select("trades"), [(i,)])
    finally:
        query.stop()


def test_earlier_trades_update_then_retract_signal(feed, tmp_path):
    def get_opens_after(*trade_args):
        signals = feed(
            streaming.stream_opening_gap_scan, "trade_ticks", make_trade(*trade_args)
        )
        return [row.open_price for row in signals.collect()]

    assert get_opens_after(1, "A.NS", "09:20", 95.0) == [95.0]
    assert get_opens_after(2, "A.NS", "09:17", 96.0) == [96.0]
    assert get_opens_after(3, "A.NS", "09:16", 0.0) == [96.0]
    assert get_opens_after(4, "A.NS", "09:15", 100.0) == []
    assert not (tmp_path / "stream_opening_gap_scan" / "checkpoint" / "state").exists()


def test_late_trades_split_then_remove_feed_outage(feed):
    trade_ids = count()

    def get_outages_after(*trade_times):
        trades = (make_trade(next(trade_ids), "A.NS", ts, 1.0) for ts in trade_times)
        rows = feed(streaming.stream_feed_silences, "trade_ticks", *trades).collect()
        return sorted(
            f"{row.silent_from:%H:%M}-{row.silent_until:%H:%M}" for row in rows
        )

    assert get_outages_after("10:00", "11:30") == ["10:00-11:30"]
    assert get_outages_after("10:45") == ["10:00-10:45", "10:45-11:30"]
    assert get_outages_after("10:30", "11:00") == []


def test_correction_changes_win_to_loss(feed):
    job = streaming.stream_gap_day_outcomes
    labels = feed(
        job,
        "intraday_bars",
        make_bar("A.NS", "09:15", 98.0),
        make_bar("A.NS", "09:20", 99.5),
    )
    assert_same_rows(labels, [("A.NS", DAY, 1, 1, "Win")])

    feed(job, "intraday_bars", make_bar("A.NS", "09:20", 98.5, fetched=LATER))
    labels = feed(job, "intraday_bars", make_bar("A.NS", "09:20", 99.5))
    assert_same_rows(labels, [("A.NS", DAY, 0, 2, "lose")])


def test_alert_is_not_retracted_or_duplicated(feed):
    job = streaming.stream_target_hit_alerts
    assert feed(job, "intraday_bars", make_bar("A.NS", "09:15", 99.0)).isEmpty()
    feed(job, "intraday_bars", make_bar("A.NS", "09:30", 99.5))

    updates = [
        make_bar("A.NS", "09:30", 90.0, fetched=LATER),
        make_bar("A.NS", "09:20", 99.9, fetched=LATER),
    ]
    alerts = feed(job, "intraday_bars", *updates)
    assert_same_rows(
        alerts.select("bar_time", "bar_close"), [(local_datetime("09:30"), 99.5)]
    )


def test_late_bar_recomputes_metrics_in_later_months(feed):
    job = streaming.stream_daily_gap_metrics
    feed(
        job,
        "daily_bars",
        daily("A.NS", october(1), volume=10),
        daily("A.NS", DAY, volume=30),
    )

    metrics = feed(job, "daily_bars", daily("A.NS", october(2), close=125.0, volume=80))

    last_day = metrics.filter(metrics.trade_date == DAY)
    assert_same_rows(last_day.select("gap_percent", "avg_volume_30"), [(-20.0, 40.0)])


def test_correction_reads_and_rewrites_only_adjacent_partitions_for_ticker(
    feed, monkeypatch
):
    # Twenty tickers trade on every day from October to March.
    job = streaming.stream_daily_gap_metrics
    bars = (daily(f"{i}.NS", october(day)) for i in range(20) for day in range(1, 183))
    files_before = set(feed(job, "daily_bars", *bars).inputFiles())
    original_read = StoredTable.read
    scanned_files = set()

    def spy_read(table, parts=None):
        df = original_read(table, parts)
        scanned_files.update(df.inputFiles() if parts is not None else [])
        return df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    metrics = feed(job, "daily_bars", daily("7.NS", DAY, volume=4000, fetched=LATER))

    def get_partition_months(files: set[str]) -> list[str]:
        return sorted(file.split("part=")[1][:7] for file in files)

    assert get_partition_months(files_before - set(metrics.inputFiles())) == [
        "2024-12",
        "2025-01",
    ]
    assert get_partition_months(files_before & scanned_files) == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]
    assert dict(metrics.groupBy("avg_volume_30").count().collect()) == {
        1100: 30,
        1000: 3610,
    }


def test_recomputed_months_are_not_rescanned_to_find_partitions(feed, part_searches):
    metrics = feed(
        streaming.stream_daily_gap_metrics, "daily_bars", *make_gap_day("A.NS")
    )

    assert part_searches == [["ticker", "month", "day_bits"]]
    assert_same_rows(metrics.select("gap_percent"), [(None,), (-5.0,)])


def test_daily_metrics_handle_null_keys_duplicates_and_empty_batches(feed):
    # Synthetic bars with intentional null keys.
    job = streaming.stream_daily_gap_metrics
    null_key_bars = [daily(None, DAY), daily("B.NS", None)]
    assert feed(job, "daily_bars", null_key_bars[0]).isEmpty()
    feed(job, "daily_bars", *make_gap_day("A.NS") * 2, *null_key_bars)
    feed(job, "daily_bars")
    feed(job, "daily_bars", null_key_bars[1])

    metrics = feed(
        job, "daily_bars", *make_gap_day("A.NS"), daily("C.NS", DAY, fetched=None)
    )

    assert_same_rows(
        metrics.select("ticker", "gap_percent", "avg_volume_30"),
        [("A.NS", None, 1000.0), ("A.NS", -5.0, 1000.0), ("C.NS", None, None)],
    )


def test_incoming_csv_files_are_ingested_exactly_once(spark, empty_dir, tmp_path, out):
    # Synthetic files with one intentionally truncated line.
    inbox = tmp_path / "inbox"
    line = "A.NS,2024-12-27 09:15:00+00:00,1,2,3,4,IT,Alpha"
    inbox.mkdir()
    for name, lines in {
        "first": [BAR_HEADER, line, line[:30]],
        "second": [line, line],
    }.items():
        (inbox / f"{name}.csv").write_text("\n".join(lines))
        ingest_log = streaming.stream_bar_csv_ingest(
            spark, empty_dir, inbox_dir=str(inbox), output_dir=tmp_path
        )

    assert_same_rows(
        ingest_log.select("total_lines", "accepted_lines"), [(3, 1), (2, 2)]
    )
    quarantine = FileIngest(out / "stream_bar_csv_ingest").quarantine.read()
    assert_same_rows(
        quarantine.select("line_no", "reason"), [(1, "header"), (3, "field_count")]
    )
