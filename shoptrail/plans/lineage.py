"""Materialise intermediate results in storage that survives executor loss."""

from pyspark.sql import DataFrame

from shoptrail.sources.folders import new_work_folder, shared_folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Suitable for aggregates and iteration state."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back.

    This is slower to write than a checkpoint but much faster to count and read, so it suits large
    DataFrames that are reused. It also gives Spark accurate size statistics, which iterative
    self-joins need: a checkpoint keeps the size estimate, whose number of digits then
    multiplies with every iteration until query planning stalls.
    """
    spark = df.sparkSession
    path = path or new_work_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
