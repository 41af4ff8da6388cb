"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.portions import get_chunk_count
from shoptrail.plans.skew import shuffle_partitions
from shoptrail.sources.folders import file_stream_reader, hadoop_path, list_names
from shoptrail.sources.schema import ACTION_SCHEMA
from shoptrail.sources.versioned import VersionedTable

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint under ``folder``.

    Batch n reads the tables as of version n - 1 and writes version n. When Spark replays a batch
    after a restart, committed writes are skipped and the rest are deterministic, so no row is lost or
    duplicated. Restart the job with the same folder to resume.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def watch(
        self,
        input_folder: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``input_folder``, with at most ``max_files`` per batch."""
        return self.start(self._open(input_folder, max_files), interval)

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``1 minute``). If None, process the available data and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self._prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far. Safe to read while the stream is running."""

    @abstractmethod
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with a micro-batch of the prepared stream."""

    def _open(self, input_folder: str, max_files: int | None) -> DataFrame:
        return (
            file_stream_reader(self.spark, max_files)
            .schema(ACTION_SCHEMA)
            .parquet(input_folder)
        )

    def _prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations. After an aggregation, a batch contains only the updated groups."""
        return source

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(batch, batch_id)

    def _table(
        self, name: str, schema: str, keys: Sequence[str] = (), range_by: str = "0"
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, range_by
        )


class AggregatingStreamJob(StreamJob, ABC):
    """A streaming job that keeps running aggregates in Spark's state store."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query. State can outgrow the heap, so use RocksDB unless the session configures a provider."""
        spark = source.sparkSession
        with _override_setting(
            spark,
            _STATE_STORE_SETTING,
            spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE),
        ):
            return super().start(source, interval)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # State is committed as the batch is consumed, so fully materialize it once, even if every write is skipped.
        batch.persist()
        try:
            if batch.count():
                self._apply(batch, batch_id)
        finally:
            batch.unpersist()


class PerSessionStreamJob(AggregatingStreamJob, ABC):
    """A streaming job with per-session state, which grows with traffic volume as well as with time."""

    def watch(
        self,
        input_folder: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Start with at least one state partition per backlog chunk, since Spark fixes the count on the first run."""
        if list_names(self.spark, f"{self.folder}/progress/commits"):
            return super().watch(input_folder, interval, max_files)
        num_partitions = max(
            shuffle_partitions(self.spark), self._waiting_portions(input_folder)
        )
        with _override_setting(self.spark, _PARTITIONS_SETTING, str(num_partitions)):
            return super().watch(input_folder, interval, max_files)

    def _waiting_portions(self, input_folder: str) -> int:
        file_system, pattern = hadoop_path(self.spark, input_folder)
        if not file_system.globStatus(pattern):
            return 0
        return get_chunk_count(
            self.spark.read.schema(ACTION_SCHEMA).parquet(
                input_folder, recursiveFileLookup=True
            )
        )


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. A query copies the config at startup, so other queries are unaffected."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)
