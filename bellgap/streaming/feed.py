"""Base class for streaming jobs: a checkpointed query that writes micro-batches to stored tables."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from bellgap.sources.deliveries import DELIVERIES, delivery_index, land_deliveries
from bellgap.sources.locations import Location
from bellgap.sources.raw import raw_schema, read_raw


class FeedJob(ABC):
    """Incrementally updates stored tables from a stream of raw rows.

    On restart, Spark retries the unfinished micro-batch with the same batch ID, and each table
    skips IDs it has already committed. Together these give exactly-once processing.

    Attributes:
        source: The name of the raw source table.
        arrival: The source column that holds each row's arrival time.
    """

    source: str
    arrival: str = "fetched_at"

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a prepared micro-batch to what `store` needs. Only the result is cached."""
        return batch

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one reduced micro-batch, which is never empty, to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all rows processed so far."""

    def read_inbox(self, inbox: Location) -> DataFrame:
        """Recursively read the Parquet files under `inbox` as a stream."""
        reader = inbox.spark.readStream.schema(raw_schema(self.source))
        return reader.option("recursiveFileLookup", True).parquet(inbox.uri)

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query on any stream of `source` rows, with the given trigger options."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Cache the rows for reuse across several writes. Lost blocks are recomputed.
            cached_batch = self.condense(batch).persist()
            try:
                if cached_batch.count():
                    self.store(cached_batch, batch_id)
            finally:
                cached_batch.unpersist()

        return (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", (self.folder / "checkpoint").uri)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def delivery_of(self, history: DataFrame, num_deliveries: int) -> Column:
        """Return the index of the delivery in which each historical row is replayed."""
        return delivery_index(history, self.arrival, num_deliveries)

    def replay(self, history: DataFrame, num_deliveries: int = DELIVERIES) -> None:
        """Replay a historical table, restarting from the checkpoint for each delivery."""
        inbox = self.folder / "inbox"
        if inbox.exists():
            self.catch_up(self.read_inbox(inbox))
        delivery_id = self.delivery_of(history, num_deliveries)
        for _ in land_deliveries(history, delivery_id, self.folder, inbox):
            self.catch_up(self.read_inbox(inbox))

    def run(
        self, data_dir: str, inbox_dir: str | None, num_deliveries: int
    ) -> DataFrame:
        """Process new files in `inbox_dir` if given; otherwise replay the table in `data_dir`."""
        if inbox_dir is None:
            self.replay(
                read_raw(self.folder.spark, data_dir, self.source), num_deliveries
            )
        else:
            self.catch_up(self.read_inbox(Location(self.folder.spark, inbox_dir)))
        return self.result()
