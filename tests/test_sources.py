"""Tests for raw table reads, CSV I/O and the shared folder for intermediate tables."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellgap.columns import SchemaError
from bellgap.operators import bar_lines
from bellgap.sources import csv_files
from bellgap.sources.journal import Journal
from bellgap.sources.locations import (
    SHARED_FOLDER_SETTING,
    Location,
    materialize,
    release_materialized,
    shared_folder,
)
from bellgap.sources.raw import read_raw
from tests.comparison import assert_same_rows
from tests.outputs import read_csv_records


def test_read_raw_upcasts_narrow_types_and_rejects_incompatible_types(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="table daily_bars"):
        read_raw(spark, tmp_path, "daily_bars")

    columns = {"volume": pa.array([7], pa.int32()), "close_price": ["1.5"]}
    pq.write_table(pa.table(columns), tmp_path / "daily_bars.parquet")
    volumes = read_raw(spark, tmp_path, "daily_bars", "volume")
    assert (volumes.dtypes, volumes.collect()) == ([("volume", "bigint")], [(7,)])
    with pytest.raises(SchemaError, match="close_price is string, expected double"):
        read_raw(spark, tmp_path, "daily_bars", "close_price")


def test_write_sorted_file_merges_partitions_in_order(spark, tmp_path, out):
    csv_files.write_sorted_file(spark.range(300_000).repartition(5), out, ["id"])

    [[header, *records]] = read_csv_records(tmp_path)
    assert header == ["id"] and [int(value) for [value] in records] == list(
        range(300_000)
    )


def test_write_sorted_file_uses_multiple_tasks(spark, out):
    sc, job_group = spark.sparkContext, "sorted file"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        csv_files.write_sorted_file(spark.range(300_000).repartition(5), out, ["id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    write_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup(job_group)))
    assert tracker.getStageInfo(max(write_job.stageIds)).numTasks > 1


def test_write_sorted_file_overwrites_output_and_removes_part_files(
    spark, tmp_path, out
):
    notes = [(3, None), (1, 'a "b",\né'), (2, " c "), (4, "")]
    df = spark.createDataFrame(notes, "id long, note string")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        for cond, records in [
            ("true", '1,"a ""b"",\né"\n2, c \n3,\n4,\n'),
            ("false", ""),
        ]:
            csv_files.write_sorted_file(
                df.filter(cond), out, ["id"], {"id": "Id", "note": "A, B"}
            )
            success_marker, csv_file = sorted(tmp_path.glob("[!.]*"))
            assert success_marker.name == "_SUCCESS"
            assert csv_file.read_bytes() == f'Id,"A, B"\n{records}'.encode()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")


def test_writes_one_non_hidden_file_per_ticker(spark, tmp_path, out):
    tickers = ["_hidden", ".hidden", "a/b*", "a~2Fb*", "long" * 100]
    small_df = spark.createDataFrame(
        [(ticker, -1) for ticker in tickers], "ticker string, id long"
    )
    df = spark.range(50_000).selectExpr("'HOT.NS' AS ticker", "id").union(small_df)
    csv_files.write_per_ticker(df, out / "a b", {"id": "Number"}, "id")

    header, *ids = (tmp_path / "a b" / "HOT.NS.csv").read_text().split()
    assert header == "Number" and list(map(int, ids)) == list(range(50_000))
    assert csv_files.read_files(out).count() == len(list(tmp_path.glob("*/*"))) == 6


def test_records_are_numbered_per_file_regardless_of_file_size(spark, tmp_path, out):
    for name in ["first", "second"]:
        records = (f'A.NS,,,,{i},,"two\nlines",{name}\n' for i in range(1, 2001))
        (tmp_path / f"{name}.csv").write_text("".join(records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        parsed = bar_lines.parse_records(csv_files.read_bar_records(out))
        lines = (
            bar_lines.renumber_lines(parsed)
            .select("line_no", "volume", "sector")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(lines, [(i, i, "two\nlines") for i in range(1, 2001)] * 2)


def test_second_writer_cannot_overwrite_journal_entry(out):
    journal = Journal(out)
    journal.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.read() == {"writer": "first"}


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_release_materialized_deletes_only_intermediate_tables(spark, out):
    spark.range(3).write.parquet((out / "own").uri)
    dfs = [materialize(spark.range(3)), spark.read.parquet((out / "own").uri)]
    release_materialized(*dfs)
    assert [Location(spark, df.inputFiles()[0]).exists() for df in dfs] == [False, True]


def test_shared_folder_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=sc))
