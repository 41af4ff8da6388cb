"""Helpers for reading corpus tables, normalizing input documents and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.plans.lineage import stage

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and null-filled ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Stage ``df`` in shared storage and immediately clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return stage(df, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each write completes.

    Spark otherwise keeps shuffle files until its next garbage collection, so a multi-step job can
    leave one copy of the corpus per step on the executors' disks.
    """
    conf = spark.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
