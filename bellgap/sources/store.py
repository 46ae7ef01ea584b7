"""Incrementally updated Parquet tables that stay readable during writes.

Overwriting Parquet in place is not crash-safe. Each commit therefore writes the affected partitions
to a new folder, and only then records the table's current folders in a journal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from bellgap.sources.journal import Journal
from bellgap.sources.locations import Location, ManagedFolder
from bellgap.sources.parquet import rebalance_for_write, empty_table

# Number of ticker hash buckets. A table must keep the bucket count it was created with.
TICKER_BUCKETS = 8

# Replaced folders are retained for this many further commits, for readers of older snapshots.
RETENTION_COMMITS = 2

# A partition is compacted once appends have fragmented it into more folders than this.
MAX_FOLDERS_PER_PART = 16


def date_partition() -> Column:
    """Partition by trading date, for tables with many rows per ticker-day."""
    return col("trade_date")


def month_partition() -> Column:
    """Partition by month, for tables with one row per ticker-day."""
    return trunc("trade_date", "month")


def ticker_partition(parts: int = TICKER_BUCKETS) -> Column:
    """Partition by ticker hash, for tables in which an update affects all rows of a ticker."""
    return pmod(xxhash64("ticker"), lit(parts))


def single_partition() -> Column:
    """Use a single partition, for append-only tables. Writes still run in parallel."""
    return lit("all")


class StoredTable:
    """A single-writer table with atomic commits.

    A write with a `batch_id` is skipped if that batch or a later one has been committed, which
    makes the table an exactly-once streaming sink. Folders that this instance has written and
    replaced are deleted; `unused_folders` lists those orphaned by earlier runs.

    Args:
        location: The table's root folder.
        schema: The table schema, as a DDL string.
        part: The partition expression. Only partition values are collected to the driver, so their
            number must be bounded by the calendar or a constant. A partition can have any size.
        order: The sort order within each file.
        spread: The maximum number of tasks that write a partition that is not yet oversized.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        part: Column,
        order: Sequence[str],
        spread: int = 1,
    ) -> None:
        self._data = location / "data"
        self._versions = Journal(location / "versions")
        self._schema = StructType.fromDDL(schema)
        self._part = part.cast("string").alias("part")
        self._order = order
        self._spread = spread
        self._written: dict[str, ManagedFolder] = {}
        self._replaced_in: dict[str, int] = {}

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions, valid for the next few commits."""
        paths = [
            (self._data / folder).uri
            for part, folders in self._folders_by_part().items()
            if parts is None or part in parts
            for folder in folders
        ]
        spark = self._data.spark
        if not paths:
            return empty_table(spark, self._schema)
        reader = spark.read.schema(self._schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)

    def parts(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self._folders_by_part())

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [row.part for row in rows.select(self._part).distinct().collect()]

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting occasionally to limit the number of files."""
        self.replace_parts([], rows, batch_id)
        self.compact(MAX_FOLDERS_PER_PART)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.replace_parts(self.parts(), rows)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
        parts: list[str] | None = None,
    ) -> list[str]:
        """Merge `rows` into the table and return the affected partitions. `merge_fn` receives the
        union of their existing and new rows, and its result replaces those partitions.

        Pass `parts` if all partitions of `rows` are already known, to avoid an extra scan.
        """
        parts = self.parts_of(rows) if parts is None else parts
        if parts:
            self.replace_parts(
                parts, merge_fn(self.read(parts).unionByName(rows)), batch_id
            )
        return parts

    def replace_keys(
        self,
        keys: DataFrame,
        rows: DataFrame,
        batch_id: int | None = None,
        parts: Sequence[str] | None = None,
    ) -> None:
        """Replace all rows matching `keys` with `rows`; keys with no replacement are deleted.

        Existing rows are looked up in `parts`, which defaults to the partitions of `keys`.
        """
        parts = self.parts_of(keys) if parts is None else parts
        unmatched = self.read(parts).join(keys.distinct(), keys.columns, "left_anti")
        self.replace_parts(
            parts, unmatched.unionByName(rows.select(*unmatched.columns)), batch_id
        )

    def replace_parts(
        self, parts: Sequence[str], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Drop the given partitions and insert `rows` in one atomic commit."""
        version, manifest = self._versions.read_numbered()
        last_batch_id = manifest.get("last_batch", -1)
        if batch_id is not None and batch_id <= last_batch_id:
            return
        commit_dir = ManagedFolder(self._data)
        rows = rows.select(*self._schema.names, self._part)
        rebalanced = rebalance_for_write(rows, "part", self._order, self._spread)
        rebalanced.write.mode("append").partitionBy("part").parquet(
            commit_dir.location.uri
        )

        active_paths = manifest.get("parts", {})
        replaced_paths = [path for part in parts for path in active_paths.pop(part, [])]
        for name in commit_dir.location.names("part=*"):
            active_paths.setdefault(name.removeprefix("part="), []).append(
                f"{commit_dir.name}/{name}"
            )
            self._written[f"{commit_dir.name}/{name}"] = commit_dir
        last_batch_id = last_batch_id if batch_id is None else batch_id
        self._versions.write(
            version + 1, {"parts": active_paths, "last_batch": last_batch_id}
        )
        self._replaced_in |= {
            path: version for path in replaced_paths if path in self._written
        }
        self._retire(replaced_up_to=version - RETENTION_COMMITS)

    def compact(self, max_folders: int = 1) -> None:
        """Compact the partitions that span more than `max_folders` folders."""
        folders = self._folders_by_part()
        fragmented_parts = [
            part for part in folders if len(folders[part]) > max_folders
        ]
        if fragmented_parts:
            self.replace_parts(fragmented_parts, self.read(fragmented_parts))

    def unused_folders(self) -> list[str]:
        """List folders of replaced partitions and aborted writes, for a retention job to delete."""
        active_paths = {
            path for folders in self._folders_by_part().values() for path in folders
        }
        return [
            (self._data / commit_dir / name).uri
            for commit_dir in self._data.names("*")
            for name in (self._data / commit_dir).names("{part=*,_temporary}")
            if f"{commit_dir}/{name}" not in active_paths
        ]

    def _retire(self, replaced_up_to: int) -> None:
        for path in [
            path
            for path, version in self._replaced_in.items()
            if version <= replaced_up_to
        ]:
            del self._replaced_in[path]
            commit_dir = self._written.pop(path)
            is_last_part = commit_dir not in self._written.values()
            commit_dir.remove(
                "" if is_last_part else path.removeprefix(f"{commit_dir.name}/")
            )

    def _folders_by_part(self) -> dict[str, list[str]]:
        return self._versions.read().get("parts", {})
