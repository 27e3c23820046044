"""Lists exported in blocks stay bounded under key skew, and the blocks concatenate to the full lists."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, sequence

from starcast.operators import comparisons, ratings, served, skew
from starcast.operators.matrix import RatingMatrix
from starcast.sources.scratch import materialize
from tests.helpers import create_numbered_df

BLOCK_SIZE = 64


@pytest.fixture(scope="module")
def hot(spark):
    """Skewed ratings: two businesses share 500 raters, and one user rated 700 more businesses."""
    shared_ratings = [
        (f"u{n}", business, 1.0 + n % 5)
        for n in range(500)
        for business in ("hot", "hotter")
    ]
    return create_numbered_df(
        spark,
        [
            *shared_ratings,
            *[("u0", f"b{n}", 1.0 + n % 5) for n in range(700)],
            ("alone", "far", 2.0),
        ],
    )


def assert_blocks_match_groups(blocks_df, grouped_df):
    key_cols = blocks_df.columns[: blocks_df.columns.index("block_no")]
    *array_cols, count_col = blocks_df.columns[len(key_cols) + 1 :]
    blocks_by_key = defaultdict(list)
    for block in blocks_df.orderBy("block_no").collect():
        blocks_by_key[block[: len(key_cols)]].append(block)
    assert max(map(len, blocks_by_key.values())) > 5
    for row in grouped_df.collect():
        blocks = blocks_by_key.pop(row[: len(key_cols)], [])
        assert [(block.block_no, block[count_col]) for block in blocks] == [
            (n, row[count_col]) for n in range(len(blocks))
        ]
        for name in array_cols:
            expected = [
                row[name][start : start + BLOCK_SIZE]
                for start in range(0, row[count_col], BLOCK_SIZE)
            ]
            assert [block[name] for block in blocks] == expected
    assert not blocks_by_key


def test_user_history_blocks(hot):
    assert_blocks_match_groups(
        ratings.user_history_blocks(hot, BLOCK_SIZE), ratings.user_histories(hot)
    )


def test_user_prediction_blocks(hot):
    scores = hot.selectExpr(
        "'p' AS predictor", "user_id", "business_id", "stars AS score"
    )
    assert_blocks_match_groups(
        served.user_prediction_blocks(scores, BLOCK_SIZE),
        served.user_prediction_maps(scores),
    )


def test_common_rater_blocks(spark, hot):
    requests = create_numbered_df(
        spark, [("u0", "hot", None), ("u1", "hotter", None), ("u1", "far", None)]
    )
    inputs = RatingMatrix.build(hot), requests
    assert_blocks_match_groups(
        comparisons.common_rater_blocks(*inputs, BLOCK_SIZE),
        comparisons.common_raters(*inputs),
    )


@pytest.fixture
def slice_sizes(monkeypatch, configured):
    """Record the row count of each slice of a large list that is sorted in its own task.

    Partition coalescing is disabled because Spark would merge slices this small.
    """
    sizes = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        if label == "sliced":
            sizes.extend(
                size for _, size in materialized_df.groupBy("_slice").count().collect()
            )
        return materialized_df

    monkeypatch.setattr(skew, "materialize", materialize_spy)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield sizes


def create_shuffled_ids_df(spark, count):
    """Return the integers below ``count`` in shuffled order, as ``n`` and as a zero-padded ``name`` that sorts the same."""
    return spark.range(count).selectExpr(
        "id AS seq", f"id * 7919 % {count} AS n", "lpad(string(n), 7, '0') AS name"
    )


def equals_index_sequence(col_name, count):
    return col(col_name).cast("array<int>") == sequence(lit(0), lit(count - 1))


def test_large_user_history_is_sorted_across_tasks(spark, slice_sizes):
    ratings_df = create_shuffled_ids_df(spark, 10**6).selectExpr(
        "seq", "'u' AS user_id", "name AS business_id", "1D + n % 2 AS stars"
    )
    result_df = ratings.user_histories(ratings_df).withColumn(
        "business_ids", equals_index_sequence("business_ids", 10**6)
    )
    assert result_df.collect() == [("u", True, 10**6, [1.0, 2.0], 1.5)]
    assert sum(slice_sizes) == 10**6 > 4 * max(slice_sizes)


def test_large_score_list_stays_aligned_with_business_ids(spark, slice_sizes):
    columns = (
        "'p' AS predictor",
        "'u' AS user_id",
        "name AS business_id",
        "double(n) AS score",
    )
    result_df = served.user_prediction_maps(
        create_shuffled_ids_df(spark, 10**5).selectExpr(*columns)
    )
    checks = (equals_index_sequence(name, 10**5) for name in ("business_ids", "scores"))
    assert result_df.select(*checks, "n_scores").collect() == [(True, True, 10**5)]
    assert sum(slice_sizes) == 10**5 > 4 * max(slice_sizes)


def test_skewed_pair_is_sorted_across_tasks_once_for_both_directions(
    spark, slice_sizes
):
    columns = (
        "seq",
        "name AS user_id",
        "explode(array('a', 'b')) AS business_id",
        "3D AS stars",
    )
    matrix = RatingMatrix.build(
        create_shuffled_ids_df(spark, 10**5).selectExpr(*columns)
    )
    result_df = comparisons.common_raters(
        matrix,
        create_numbered_df(spark, [("0000001", "a", None), ("0000002", "b", None)]),
    )
    result_df = result_df.withColumn(
        "user_ids", equals_index_sequence("user_ids", 10**5)
    )
    assert sorted(result_df.collect()) == [
        ("a", "b", True, 10**5),
        ("b", "a", True, 10**5),
    ]
    assert sum(slice_sizes) == 10**5 > 4 * max(slice_sizes)
