"""Date-partitioned tables that support recomputing individual partitions."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.operators.categories import DEFAULT_TOP_N
from shoptrail.operators.estimates import daily_user_sketches
from shoptrail.operators.trends import daily_top_categories
from shoptrail.plans.lineage import checkpoint
from shoptrail.sources.folders import (
    is_complete,
    list_names,
    mark_complete,
    table_writer,
    touch,
)
from shoptrail.sources.sinks import write_table

_RECOMPUTED_MARKER = "_recomputed"


def write_daily_top_categories(
    actions: DataFrame,
    folder: str,
    dates: Sequence[date] | None = None,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the top categories for the given dates (default: all) and return the full stored table."""
    return _write_daily_table(
        actions, lambda df: daily_top_categories(df, n), folder, dates
    )


def write_daily_user_sketches(
    actions: DataFrame, folder: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write the user sketches for the given dates (default: all) and return the full stored table."""
    return _write_daily_table(actions, daily_user_sketches, folder, dates)


def read_daily_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a daily table, raising if it is incomplete or an interrupted overwrite left a partition missing."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete table")
    if missing := set(list_names(spark, f"{folder}/{_RECOMPUTED_MARKER}")) - set(
        list_names(spark, folder)
    ):
        raise FileNotFoundError(
            f"{folder} lacks {', '.join(sorted(missing))}, which must be recomputed"
        )
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def _write_daily_table(
    actions: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    dates: Sequence[date] | None,
) -> DataFrame:
    if dates is None:
        result_df = transform(actions)
        table_writer(result_df.hint("rebalance", "report_date"), folder).partitionBy(
            "report_date"
        ).save()
    else:
        days = [day.isoformat() for day in dates]
        result_df = checkpoint(transform(actions.filter(col("action_date").isin(days))))
        _overwrite_date_partitions(result_df, folder, days)
    return read_daily_table(result_df.sparkSession, folder, result_df.schema)


def _overwrite_date_partitions(df: DataFrame, folder: str, days: Sequence[str]) -> None:
    """Overwrite date partitions. Spark swaps in staged files at commit; marker files detect an interrupted swap."""
    spark = df.sparkSession
    writer = table_writer(df, folder)
    if not list_names(spark, folder):
        mark_complete(spark, folder)
    for partition in {f"report_date={day}" for day in days}.intersection(
        list_names(spark, folder)
    ):
        touch(spark, f"{folder}/{_RECOMPUTED_MARKER}/{partition}")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("report_date").save()
    non_empty_days = {
        day
        for (day,) in df.select(col("report_date").cast("string")).distinct().collect()
    }
    for day in set(days) - non_empty_days:
        write_table(df.drop("report_date").limit(0), f"{folder}/report_date={day}")
