"""Streaming file source over a table's landing folder, with helpers for running queries on it."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatwise.session import shuffle_partitions
from seatwise.sources.files import Files
from seatwise.sources.schemas import SCHEMAS, to_ddl
from seatwise.sources.scratch import new_scratch_folder
from seatwise.sources.tables import read_table, table_path

# Defaults that the session can override: keep state off-heap in RocksDB, checkpoint only each
# batch's changes, and disable row count tracking, which costs a lookup on every write.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Every partition commits state in every micro-batch, so a small replay should use few partitions.
_REPLAY_BYTES_PER_TASK = 8 << 20
_MIN_REPLAY_TASKS = 3


@dataclass(frozen=True)
class Feed:
    """A streaming source of Parquet files for ``table`` that land in the ``inbox`` folder."""

    spark: SparkSession
    table: str
    inbox: str
    # Caps the size of a micro-batch, regardless of the backlog.
    files_per_batch: int = 1000
    # Trigger interval, e.g. "1 hour". By default a query processes the available data and stops.
    poll_every: str | None = None
    # Number of shuffle and state partitions; defaults to the session setting.
    # For a stateful query, the number is fixed permanently by its first run.
    partitions: int | None = None

    @classmethod
    def replaying(
        cls,
        spark: SparkSession,
        folder: str,
        table: str,
        arrival: str,
        min_batches: int = 3,
    ) -> "Feed":
        """Create a feed that backfills from an archive in ``folder`` in at least ``min_batches``.

        An archive with enough files is streamed in place. One with fewer files than batches is
        first copied to evenly sized files, range-partitioned by the ``arrival`` column.
        """
        archive_df = read_table(spark, folder, table)
        path = table_path(folder, table)
        num_tasks = max(
            ceil(Files(spark).size(path) / _REPLAY_BYTES_PER_TASK), _MIN_REPLAY_TASKS
        )
        feed = cls(
            spark, table, path, partitions=min(num_tasks, shuffle_partitions(spark))
        )
        if len(feed.files()) < min_batches:
            feed = replace(feed, inbox=new_scratch_folder(spark, f"{table}-inbox"))
            indexed_df = archive_df.withColumn("_row", F.monotonically_increasing_id())
            repartitioned_df = indexed_df.repartitionByRange(
                min_batches * feed.partitions, arrival, "_row"
            )
            repartitioned_df.drop("_row").write.parquet(feed.inbox)
        files_per_batch = max(len(feed.files()) // min_batches, 1)
        return replace(feed, files_per_batch=min(files_per_batch, feed.files_per_batch))

    def files(self) -> list[str]:
        """Return the sorted paths of the files that have landed so far."""
        inbox_df = self.spark.read.schema(to_ddl(SCHEMAS[self.table])).parquet(
            self.inbox
        )
        return sorted(map(unquote, inbox_df.inputFiles()))

    def read(self) -> DataFrame:
        """Read the feed as a streaming DataFrame with the table's declared schema."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[self.table]))
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(self.inbox)

    def start(
        self, writer: DataStreamWriter, target: str, checkpoint_name: str
    ) -> StreamingQuery:
        """Start a streaming query on this feed, checkpointing alongside its output in ``target``."""
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{target}/_checkpoints/{checkpoint_name}"
        )
        conf = self.spark.conf
        settings = {
            key: conf.get(key, None) or value
            for key, value in _STATE_STORE_CONF.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _temporary_conf(self.spark, settings):
            return writer.trigger(**trigger).start()

    def for_each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], object],
        target: str,
        checkpoint_name: str,
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to ``process_batch``."""
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: process_batch(batch_df)
        )
        return self.start(writer, target, checkpoint_name)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query started in the block keeps its own copy."""
    originals = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def await_all_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
