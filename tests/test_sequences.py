"""Tests that sliced windows match standard window functions and split skewed groups evenly."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_micros,
    when,
)

from shoptrail.plans.sequences import (
    SLICE,
    Sequences,
    running_last,
    running_max,
    running_sum,
)
from shoptrail.plans.skew import find_heavy_groups
from tests.compare import assert_rows, collect_sorted_rows
from tests.conftest import settings

pytestmark = pytest.mark.usefixtures("as_if_huge")


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows share one key and timestamp, and another third have a null key."""
    id_col = col("id")
    return spark.range(num_rows, numPartitions=3).select(
        "id",
        when(id_col % 3 == 0, "hot")
        .when(id_col % 3 == 1, (id_col % 40).cast("string"))
        .alias("key"),
        timestamp_micros(
            when(id_col % 3 == 0, 5).otherwise(pmod(F.hash(id_col), lit(50)))
        ).alias("time"),
        when(id_col % 37 == 0, F.hash(id_col)).alias("rare"),
    )


@pytest.mark.parametrize(("size", "keys"), [(60, ["key"]), (3000, ["key"]), (3000, [])])
def test_sliced_windows_match_standard_windows(spark, size, keys):
    df = create_skewed_df(spark, size)
    sequences = Sequences.of(df, keys, ["time", "id"])
    assert sequences.heavy
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    sparse_col = col("rare")

    actual = (
        sequences.with_next(next_id="id")
        .with_earlier(
            total=running_sum(sparse_col),
            most=running_max(sparse_col),
            last=running_last(sparse_col),
        )
        .with_upcoming("upcoming", "id", 3)
    )
    expected = df.select(
        "*",
        lead("id").over(window),
        coalesce(F.sum(sparse_col).over(preceding_window), lit(0)),
        F.max(sparse_col).over(preceding_window),
        last(sparse_col, ignorenulls=True).over(preceding_window),
        array(*(lead("id", offset).over(window) for offset in (1, 2, 3))),
    )
    assert_rows(actual.rows, collect_sorted_rows(expected))

    actual = (
        sequences.with_previous(previous_id="id")
        .with_position("position")
        .with_next(next_id="id")
    )
    expected = df.select(
        "*", lag("id").over(window), row_number().over(window), lead("id").over(window)
    )
    assert_rows(actual.rows, collect_sorted_rows(expected))


def test_skewed_group_with_single_timestamp_is_split_evenly(spark):
    sliced_df = Sequences.of(
        create_skewed_df(spark, 90_000), ["key"], ["time", "id"]
    ).sliced
    max_slice_size = (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 90_000 / 20


def test_uniform_groups_are_not_flagged_as_skewed(spark):
    assert (
        find_heavy_groups(
            spark.range(50_000).withColumn("key", col("id") % 5000), ["key"], ["id"]
        )
        == []
    )


@pytest.mark.parametrize("order", [[], ["id"]])
def test_finds_all_skewed_keys_in_exploded_view_at_cluster_scale(spark, order):
    def explode_keys(df):
        return df.withColumn(
            "key", explode(sequence(col("id") % 20 * 11, col("id") % 20 * 11 + 10))
        )

    with settings(spark, {"spark.sql.shuffle.partitions": 20_000}):
        skewed_groups = find_heavy_groups(
            spark.range(250_000), ["key"], order, explode_keys
        )
    assert len(skewed_groups) == 220
    assert 7 * 20_000 < sum(group.slices for group in skewed_groups) <= 8 * 20_000


def test_with_next_handles_invalid_utf8_keys(spark):
    invalid_utf8_key = concat(
        lit(b"\xff\xfe").cast("string"), (col("id") % 2).cast("string")
    )
    pairs = Sequences.of(
        spark.range(2000).withColumn("key", invalid_utf8_key), ["key"], ["id"]
    ).with_next(next_id="id")
    assert pairs.heavy
    assert pairs.rows.filter(col("next_id") == col("id") + 2).count() == 1998
