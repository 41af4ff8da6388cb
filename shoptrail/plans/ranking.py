"""Ranking functions that avoid sorting an entire large group in one task.

``order_by`` is always a list of expressions sorted ascending, so negate a count to sort it
descending. The ordering must have no ties. Ranks start at 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, posexplode, row_number, struct

from shoptrail.plans.lineage import checkpoint
from shoptrail.plans.sequences import Sequences, collect_in_order

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_overall(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows with their rank as the first column. Each task emits only its local top ``n``."""
    _validate_top_n(n)
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(collect_in_order(struct("*"), struct(*order_by)).alias("leaders"))
    )
    return top_rows.select(posexplode("leaders")).select(
        (col("pos") + 1).alias(rank_col), "col.*"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank.

    Spark limits each group to ``n`` rows per task before the shuffle, so a huge group costs no more
    than a small one. This window group limit only applies to small ``n``; otherwise groups are ranked in slices.
    """
    _validate_top_n(n)
    if n < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = rank_all(df, keys, order_by, rank_col)
    return ranked.filter(col(rank_col) <= n)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add each row's rank within its group, or its global rank if ``keys`` is empty."""
    sort_keys = {f"_sort_{index}": column for index, column in enumerate(order_by)}
    groups = Sequences.of(checkpoint(df.withColumns(sort_keys)), keys, list(sort_keys))
    return (
        groups.with_position(rank_col)
        .rows.withColumn(rank_col, col(rank_col).cast("int"))
        .drop(*sort_keys)
    )


def _validate_top_n(n: int) -> None:
    if n < 1:
        raise ValueError(f"a list must have at least one entry, not {n}")
