"""Tests for stored tables: batch ordering, idempotency, crash recovery and minimal rewrites."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from bellgap import plans
from bellgap.columns import SchemaError
from bellgap.plans.inputs import Inputs
from bellgap.plans.stores.jobs import NEW_SINCE
from bellgap.plans.stores.list_sync import ListedTables
from bellgap.plans.stores.tables import (
    AttributeTable,
    DailyBarTable,
    DailyMetricsTable,
    IntradayDayTable,
    OutcomeTable,
)
from bellgap.sources import store
from bellgap.sources.journal import Journal
from bellgap.sources.raw import read_raw
from bellgap.sources.store import StoredTable, single_partition
from tests.comparison import assert_matches_definition, assert_same_rows
from tests.markets import (
    DAY,
    DAY_BEFORE,
    make_bar,
    daily,
    make_raw_df,
    make_gap_day,
    local_datetime,
    lookup,
)
from tests.outputs import data_files, stopped_at

LATER = datetime(2025, 1, 2)


@pytest.mark.parametrize(
    ("table_class", "source", "job"),
    [
        (DailyBarTable, "daily_bars", plans.daily_bars_upsert),
        (IntradayDayTable, "intraday_bars", plans.intraday_days_replace),
        (AttributeTable, "ticker_info", plans.ticker_attributes_upsert),
    ],
)
def test_load_is_idempotent_and_order_independent(
    spark, unruly_dir, out, table_class, source, job
):
    df = read_raw(spark, unruly_dir, source)
    table = table_class(out)
    for batch_id in [1, 0, 1]:
        table.load(df.filter(pmod(xxhash64(*df.columns), lit(2)) == batch_id))
    assert_matches_definition(table.read(), job, unruly_dir)


def test_new_download_replaces_day_atomically(spark, out):
    table = IntradayDayTable(out)
    initial = [
        make_bar("A.NS", "09:15", 1.0),
        make_bar("A.NS", "09:20", 1.0),
        make_bar("B.NS", "09:20", 1.0),
    ]
    table.load(make_raw_df(spark, "intraday_bars", initial))
    rows_before = table.read().collect()
    updates = make_raw_df(
        spark, "intraday_bars", [make_bar("A.NS", "09:15", 2.0, fetched=LATER)]
    )

    with stopped_at(Journal, "write"):
        table.load(updates)
    assert_same_rows(table.read(), rows_before)
    assert len(table.unused_folders()) == 1

    table.load(updates)
    assert_same_rows(
        table.read().select("ticker", "bar_time", "close_price"),
        [
            ("A.NS", local_datetime("09:15"), 2.0),
            ("B.NS", local_datetime("09:20"), 1.0),
        ],
    )


def test_replacing_days_drops_duplicates_and_null_keys(spark, out):
    # Synthetic downloads with intentional null keys and conflicting prices.
    null_key_bars = [
        make_bar(None, "09:15", 1.0),
        make_bar("A.NS", "09:15", 1.0, bar_time_utc=None),
        make_bar("B.NS", "09:15", 1.0, fetched=None),
    ]
    closes = {
        "09:15": [1.0, 1.0, 2.0],
        "09:20": [None, float("nan")],
        "09:25": [0.0, -0.0],
    }
    bars = [
        make_bar("A.NS", bar_time, close)
        for bar_time in closes
        for close in closes[bar_time]
    ]
    table = IntradayDayTable(out)
    for batch in [null_key_bars + bars, [], bars]:
        table.load(make_raw_df(spark, "intraday_bars", batch))

    expected = [("09:15", 1.0), ("09:15", 2.0), ("09:20", None), ("09:25", 0.0)]
    assert_same_rows(
        table.read().select("ticker", "bar_time", "close_price"),
        [("A.NS", local_datetime(bar_time), close) for bar_time, close in expected],
    )


def test_large_download_is_deduplicated_per_bar(spark, out):
    bar_times = [f"09:15:00.{i:06d}" for i in range(1000)]
    table = IntradayDayTable(out)
    table.load(
        make_raw_df(
            spark,
            "intraday_bars",
            [make_bar("A.NS", bar_time, 1.0) for bar_time in bar_times],
        )
    )

    updates = [
        make_bar("A.NS", bar_time, 2.0, fetched=LATER) for bar_time in bar_times[1:]
    ]
    table.load(make_raw_df(spark, "intraday_bars", updates * 2))

    expected = [(local_datetime(bar_time), 2.0) for bar_time in bar_times[1:]]
    assert_same_rows(table.read().select("bar_time", "close_price"), expected)


def test_merge_rewrites_only_affected_month_partitions(spark, out):
    table = DailyBarTable(out)
    table.load(
        make_raw_df(
            spark, "daily_bars", [daily("A.NS", date(2024, 11, 5)), daily("A.NS", DAY)]
        )
    )
    november_files = table.read(["2024-11-01"]).inputFiles()

    table.load(
        make_raw_df(
            spark, "daily_bars", [daily("A.NS", DAY, close=None, fetched=LATER)]
        )
    )

    assert november_files and table.read(["2024-11-01"]).inputFiles() == november_files
    assert_same_rows(table.read(["2024-12-01"]).select("close_price"), [(None,)])


def test_failed_lookup_preserves_existing_attributes(spark, out):
    table = AttributeTable(out)
    table.load(make_raw_df(spark, "ticker_info", [lookup("A.NS", sector="IT")]))
    table.load(
        make_raw_df(
            spark, "ticker_info", [lookup("A.NS", LATER, fetch_error="timed out")]
        )
    )
    assert_same_rows(
        table.read().select("sector", "checked_at", "last_error"),
        [("IT", LATER, "timed out")],
    )


def test_append_is_idempotent_per_batch_even_after_compaction(spark, out):
    table = StoredTable(out, "id bigint", single_partition(), ["id"])
    for batch_id in [0, 1, 1]:
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    table.compact()
    table.append(spark.range(5), batch_id=1)

    assert_same_rows(table.read(), [(0,), (1,)])
    assert len(table.read().inputFiles()) == 1


def test_retention_deletes_replaced_folders_only_from_current_run(spark, tmp_path, out):
    StoredTable(out, "id bigint", single_partition(), ["id"]).overwrite(spark.range(1))
    previous_run_files = data_files(tmp_path)
    table = StoredTable(out, "id bigint", single_partition(), ["id"])
    for row_count in range(2, 9):
        table.overwrite(spark.range(row_count))

    assert table.read().count() == 8
    assert len(data_files(tmp_path) - previous_run_files) == 1 + store.RETENTION_COMMITS
    assert previous_run_files < data_files(tmp_path)


def test_append_triggers_compaction_at_folder_limit(spark, out, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_PER_PART", 3)
    table = StoredTable(out, "id bigint", single_partition(), ["id"])
    for batch_id in range(5):
        table.append(spark.range(1), batch_id)
    assert (table.read().count(), len(table.read().inputFiles())) == (5, 2)


@pytest.fixture
def sync(spark, market, tmp_path):
    """Sync the tables to a symbol list. A, B and C each have two daily bars and one losing day."""

    def run_sync(symbols: str, close: float = 96.0, header: str = "SYMBOL"):
        data_dir = market(
            daily_bars=[
                row for symbol in "ABC" for row in make_gap_day(f"{symbol}.NS")
            ],
            intraday_bars=[
                make_bar(f"{symbol}.NS", "09:15", close) for symbol in "ABC"
            ],
        )
        (list_csv := tmp_path / "list.txt").write_text("\n".join([header, *symbols]))
        return plans.saved_list_sync(
            spark, data_dir, list_csv=list_csv, output_dir=tmp_path
        )

    return run_sync


def test_sync_computes_added_tickers_and_deletes_dropped_ones(sync, out):
    sync("AB")
    assert_same_rows(
        sync("BCD", close=97.0),
        [
            ("A.NS", "dropped", 0, 0, 0, 3),
            ("B.NS", "kept", 2, 1, 1, 0),
            ("C.NS", "added", 2, 1, 1, 0),
            ("D.NS", "added", 0, 0, 0, 0),
        ],
    )
    bars = ListedTables(out / "saved_list_sync").bars
    assert dict(bars.read().select("ticker", "close_price").collect()) == {
        "B.NS": 96,
        "C.NS": 97,
    }

    files_before = bars.read().inputFiles()
    sync("BCD")
    with pytest.raises(SchemaError, match="missing column symbol"):
        sync("A", header="NAME")
    assert bars.read().inputFiles() == files_before


def test_sync_recovers_from_crash_with_different_list(sync):
    sync("AB")
    with stopped_at(StoredTable, "replace_keys", call=2):
        sync("BC")
    assert_same_rows(
        sync("AB").drop("change_kind", "removed_rows"),
        [("A.NS", 2, 1, 1), ("B.NS", 2, 1, 1), ("C.NS", 0, 0, 0)],
    )


def test_daily_metrics_refresh_is_idempotent(spark, unruly_dir, out):
    plans.daily_metrics_refresh(spark, unruly_dir, output_dir=out.uri)
    inputs = Inputs(spark, unruly_dir)
    table = DailyMetricsTable(out / "daily_metrics_refresh")
    table.refresh(
        inputs.raw("daily_bars"), inputs.listed_tickers(), NEW_SINCE, run_no=2
    )
    assert_matches_definition(table.read(), plans.daily_metrics_refresh, unruly_dir)


def test_incremental_outcomes_match_full_run_and_are_idempotent(spark, unruly_dir, out):
    expected = (
        plans.gap_day_outcomes(spark, unruly_dir).drop("distinct_outcomes").collect()
    )
    plans.gap_outcomes_incremental(spark, unruly_dir, output_dir=out.uri)
    inputs = Inputs(spark, unruly_dir)
    table = OutcomeTable(out / "gap_outcomes_incremental")
    assert_same_rows(table.read(), expected)

    table.refresh(inputs.raw("daily_bars"), inputs.raw("intraday_bars"), NEW_SINCE)
    assert_same_rows(table.read(), expected)


def test_corrected_close_recomputes_only_next_day(spark, out):
    daily_bars = make_gap_day("A.NS") + make_gap_day("B.NS")
    bars = make_raw_df(
        spark,
        "intraday_bars",
        [make_bar("A.NS", "09:15", 98.0), make_bar("B.NS", "09:15", 98.0)],
    )
    table = OutcomeTable(out)
    table.build(make_raw_df(spark, "daily_bars", daily_bars), bars)

    corrected = [*daily_bars, daily("A.NS", DAY_BEFORE, close=95.0, fetched=LATER)]
    # Omit the B.NS bar so that recomputing its day would delete its outcome.
    table.refresh(
        make_raw_df(spark, "daily_bars", corrected),
        bars.filter("ticker = 'A.NS'"),
        LATER,
    )

    assert_same_rows(table.read(), [("B.NS", DAY, 0, 1, "lose")])


def test_archive_has_one_sorted_file_per_date_after_a_rerun(
    spark, market, unruly_dir, tmp_path
):
    stale_dir = market(intraday_bars=[make_bar("A.NS", "09:15", 1.0, date(2020, 1, 1))])
    plans.bar_archive_compaction(spark, stale_dir, output_dir=tmp_path)
    archive = plans.bar_archive_compaction(spark, unruly_dir, output_dir=tmp_path)

    assert_matches_definition(archive, plans.bar_archive_compaction, unruly_dir)
    files = data_files(tmp_path)
    assert len(files) == archive.select("trade_date").distinct().count()
    for path in files:
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [(row["ticker"].encode(), row["bar_time"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_reverting_to_previous_sector_creates_new_version(spark, market):
    fetch_times = [
        datetime(2024, 12, day, hour) for day in (1, 2, 3) for hour in (8, 20)
    ]
    sectors = ["IT", "IT", "IT", None, None, "IT"]
    lookups = [
        lookup("A.NS", ts, sector=sector) for ts, sector in zip(fetch_times, sectors)
    ]
    versions = plans.ticker_attribute_history(spark, market(ticker_info=lookups * 2))
    assert_same_rows(
        versions.drop("ticker", "short_name"),
        [
            (1, "IT", fetch_times[0], fetch_times[3], 3),
            (2, None, fetch_times[3], fetch_times[5], 2),
            (3, "IT", fetch_times[5], None, 1),
        ],
    )
