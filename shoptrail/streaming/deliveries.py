"""Streaming upserts from a feed with duplicate, corrected and out-of-order actions."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.deliveries import ActionStore
from shoptrail.sources.folders import file_stream_reader
from shoptrail.sources.schema import DELIVERY_SCHEMA
from shoptrail.streaming.job import StreamJob


class DeliveryUpsertStream(StreamJob):
    """Maintain the latest version of each delivered action.

    A row is replaced only by a later delivery, so applying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = ActionStore(spark, f"{folder}/actions")

    def result(self) -> DataFrame:
        return self.store.read().drop("outcome")

    def _open(self, input_folder: str, max_files: int | None) -> DataFrame:
        return (
            file_stream_reader(self.spark, max_files)
            .schema(DELIVERY_SCHEMA)
            .parquet(input_folder)
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self.store.merge(batch)
