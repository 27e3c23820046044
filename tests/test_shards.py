"""Test that business-pair operators match their reference SQL without shuffling one row per co-rating."""

import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from starcast.operators import comparisons, neighborhood, similarity
from starcast.operators.matrix import MatrixLimits, RatingMatrix
from starcast.plans import neighborhood_sql as sql
from starcast.schemas import TABLE_SCHEMAS
from starcast.sources.tables import read_table, table_path
from starcast.streaming.runner import read_parquet_stream
from tests import odd_rows
from tests.compare import assert_same_rows, run_sql
from tests.helpers import create_numbered_df

LIMITS = MatrixLimits(
    history_block=32, shard_pairs=50_000, popular_business=30, stored_co_ratings=1000
)

# The tables have about 6,000 ratings, 60,000 candidates and 300,000 co-ratings.
MAX_SHUFFLE_SIZE = 45_000


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Write a dataset of 60 users with 100 ratings each, including one for a shared popular business."""
    rng = random.Random(2)
    users = [f"u{n}" for n in range(60)]

    def generate_rows(n_per_user):
        businesses_by_user = {
            user: [
                "popular",
                *(f"b{n}" for n in rng.sample(range(2000), n_per_user - 1)),
            ]
            for user in users
        }
        return [
            (user, business, rng.choice([1.0, 2.0, 3.25, 4.5, 5.0]))
            for user in users
            for business in businesses_by_user[user]
        ]

    events = [
        *generate_rows(3),
        ("stranger", "popular", 4.0),
        ("u1", "opening", 2.0),
        ("u1", "new too", 3.0),
    ]
    events = [
        (
            *row,
            None,
            datetime(2024, 3, 4, tzinfo=UTC) + timedelta(days=rng.randrange(14)),
        )
        for row in events
    ]
    data_dir = odd_rows.write_empty_tables(small_dir, tmp_path_factory.mktemp("wide"))
    for name, rows in {
        "ratings": generate_rows(100),
        "requests": generate_rows(11),
        "rating_events": events,
    }.items():
        pq.write_table(
            create_numbered_df(spark, rows, TABLE_SCHEMAS[name]).toArrow(),
            table_path(data_dir, name),
        )
    return data_dir


@pytest.fixture(scope="module")
def matrix(spark, folder):
    return RatingMatrix.build(read_table(spark, folder, "ratings"), LIMITS)


@pytest.fixture
def check(folder, shuffled_rows, configured):
    def run(query, expected_sql):
        with configured(
            {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), shuffled_rows() as counts:
            result = query().toArrow()
        assert len(result)
        assert_same_rows(result, run_sql(expected_sql, folder))
        assert 0 < max(counts) < MAX_SHUFFLE_SIZE

    return run


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        pytest.param(
            neighborhood.predict_item_cf, sql.ITEM_CF_PREDICTIONS, id="predictions"
        ),
        pytest.param(neighborhood.top_neighbors, sql.TOP_NEIGHBORS, id="neighbours"),
        pytest.param(
            neighborhood.named_candidates, sql.CANDIDATE_NEIGHBORS, id="candidates"
        ),
    ],
)
def test_neighborhood_operators_match_sql_within_shuffle_limit(
    spark, folder, matrix, check, operator, expected
):
    check(lambda: operator(matrix, read_table(spark, folder, "requests")), expected)


def test_moment_aggregations_match_sql_within_shuffle_limit(matrix, check):
    check(lambda: similarity.co_rating_moments(matrix), sql.CO_RATING_MOMENTS)
    check(lambda: similarity.similar_businesses(matrix), sql.SIMILAR_BUSINESSES)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        pytest.param(comparisons.item_similarity, sql.ITEM_SIMILARITY, id="weights"),
        pytest.param(comparisons.requested_co_ratings, sql.CO_RATINGS, id="co-ratings"),
        pytest.param(comparisons.common_raters, sql.COMMON_RATERS, id="raters"),
        pytest.param(
            comparisons.common_rater_blocks, sql.COMMON_RATER_BLOCKS, id="blocks"
        ),
    ],
)
def test_comparisons_match_sql_within_shuffle_limit(
    spark, folder, matrix, check, operator, expected
):
    check(lambda: operator(matrix, read_table(spark, folder, "requests")), expected)


@pytest.fixture
def feed(spark, folder):
    return read_parquet_stream(
        spark, table_path(folder, "rating_events"), TABLE_SCHEMAS["rating_events"]
    )
