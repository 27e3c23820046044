"""Tests for the skew-handling operators that spread hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from starcast.operators.matrix import join_history_blocks
from starcast.operators.ratings import business_rating_vectors
from starcast.operators.skew import lookup, numbered, running_totals, top_k
from tests.compare import assert_same_rows
from tests.helpers import get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share key 0."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "id % 7 AS value"
    )


@pytest.mark.parametrize("key", ["key", "string(key)", "struct(key)"])
def test_lookup_against_aggregate_uses_skew_join(skewed, configured, key):
    df = skewed.withColumn("key", expr(key))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(settings):
        joined_df = lookup(df, df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_k_applies_limit_before_shuffle_unless_groups_are_small(skewed):
    early_limit_df, late_limit_df = (
        top_k(skewed, ["key"], ["value", "id"], 3, small_groups)
        for small_groups in (False, True)
    )
    assert "Partial" in get_physical_plan(
        early_limit_df
    ) and "WindowGroupLimit" not in get_physical_plan(late_limit_df)
    assert_same_rows(early_limit_df, late_limit_df)


def test_row_numbers_are_consecutive_across_partitions(skewed, configured):
    with configured(NO_COALESCE_CONF):
        numbered_df, count = numbered(skewed, "place", [desc("id")])
    assert count == 30_000 and len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("place != 29999 - id").isEmpty()


def test_running_totals_match_window_sum_when_group_spans_partitions(
    skewed, configured
):
    totals = {
        "n": lit(1),
        "sum": col("value"),
        "rare": when(col("id") > 25_000, col("value")),
    }
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {name: zeroifnull(F.sum(value).over(window)) for name, value in totals.items()}
    )
    with configured(NO_COALESCE_CONF):
        assert_same_rows(running_totals(skewed, ["key"], ["id"], totals), expected)


def test_long_history_join_is_spread_across_tasks(spark, configured):
    cells = spark.range(600).selectExpr("0L AS user", "id AS item", "600L AS history")
    with configured(NO_COALESCE_CONF):
        partition_sizes = (
            join_history_blocks(cells, cells, 16)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_sizes) == 600 * 600
    assert max(row["count"] for row in partition_sizes) < 600 * 600 / 3


def test_most_rated_business_is_exported_in_full_blocks(skewed, configured):
    ratings = skewed.selectExpr(
        "id AS seq",
        "string(id) AS user_id",
        "string(key) AS business_id",
        "double(value) AS stars",
    )
    with configured(NO_COALESCE_CONF):
        blocks = (
            business_rating_vectors(ratings)
            .filter("business_id = '0'")
            .orderBy("block_no")
            .collect()
        )
    assert [len(block.user_ids) for block in blocks] == [1000] * 10 + [20]
    raters = [user for block in blocks for user in block.user_ids]
    assert raters == sorted(
        str(n) for n in range(30_000) if n % 3 == 0 or n % 1000 == 0
    )
    assert [stars for block in blocks for stars in block.stars] == [
        int(user) % 7 for user in raters
    ]
