"""Readers that load the shop's Parquet tables from a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources import schema


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored action log: ``seq`` and the 13 log fields."""
    return spark.read.schema(schema.ACTION_SCHEMA).parquet(
        f"{data_dir}/visit_actions.parquet"
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new, resent and corrected actions that have not yet been merged into the stored log."""
    return spark.read.schema(schema.DELIVERY_SCHEMA).parquet(
        f"{data_dir}/action_deliveries.parquet"
    )


def read_target_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page paths that analysts track, stored as comma-separated page IDs."""
    return spark.read.schema(schema.TARGET_PATH_SCHEMA).parquet(
        f"{data_dir}/target_paths.parquet"
    )


def read_watched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analysts' category watchlists, keeping IDs as the raw strings they entered."""
    return spark.read.schema(schema.WATCHED_CATEGORY_SCHEMA).parquet(
        f"{data_dir}/watched_categories.parquet"
    )
