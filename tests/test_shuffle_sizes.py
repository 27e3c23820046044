"""Test that business-pair operators keep the bytes shuffled and written to disk per pair low."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast.operators import comparisons, neighborhood
from starcast.operators.matrix import MatrixLimits, RatingMatrix
from starcast.operators.shards import NeighborEncoding, as_neighbors
from starcast.sources.tables import create_local_dataframe
from tests.helpers import create_numbered_df

# As in a large matrix, a shard rarely receives the same user history twice, so compression cannot mask shuffle size.
MANY_SHARDS = MatrixLimits(shard_pairs=2000)


def generate_ratings(spark, n_users, n_businesses, n_per_user, seed=1):
    """Generate random ratings with 64-character IDs that do not depend on the seed."""
    id_rng = random.Random(0)
    rng = random.Random(seed)
    users, businesses = (
        [id_rng.randbytes(32).hex() for _ in range(count)]
        for count in (n_users, n_businesses)
    )
    rows = [
        (user, business, float(rng.randint(1, 5)))
        for user in users
        for business in rng.sample(businesses, n_per_user)
    ]
    return create_numbered_df(spark, rng.sample(rows, len(rows)))


@pytest.fixture(scope="module")
def sparse(spark):
    """Return a matrix and requests with about 100,000 candidates, few of which have a common rater."""
    matrix = RatingMatrix.build(generate_ratings(spark, 150, 5000, 100), MANY_SHARDS)
    return matrix, generate_ratings(spark, 150, 5000, 7, seed=2)


@pytest.fixture
def shuffled_bytes(shuffled_rows, configured):
    def run(action):
        with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}), shuffled_rows(
            "bytes"
        ) as sizes:
            action()
        return sizes

    return run


def test_candidates_without_common_raters_are_shuffled_without_ids(
    sparse, shuffled_bytes
):
    assert (
        max(shuffled_bytes(lambda: comparisons.common_rater_blocks(*sparse).toArrow()))
        < 2_500_000
    )


def test_co_ratings_are_shuffled_without_deviations(sparse, shuffled_bytes):
    variants = {"distinct": ("distinct", 50), "rater": ("rater", 50)}
    assert (
        max(
            shuffled_bytes(
                lambda: neighborhood.predict_variants(*sparse, variants).toArrow()
            )
        )
        < 1_500_000
    )


@pytest.mark.parametrize("n_values", [0, 127, 128])
@pytest.mark.parametrize("top_code", [2**31 - 1, 2**31])
def test_neighbor_encoding_round_trip_is_lossless(spark, n_values, top_code):
    rows = [(0, top_code - n, n / 7 - 3) for n in range(n_values)]
    cells = create_local_dataframe(spark, rows, "user long, item long, stars double")
    encoding = NeighborEncoding.of(cells)
    neighbors = as_neighbors(cells)
    decoded_df = encoding.unpack(encoding.pack(neighbors))
    assert (decoded_df.dtypes, decoded_df.collect()) == (neighbors.dtypes, rows)


def test_matrix_build_limits_id_shuffles(spark, shuffled_bytes):
    ratings = generate_ratings(spark, 5000, 5000, 8)
    assert sum(shuffled_bytes(lambda: RatingMatrix.build(ratings))) < 20_000_000


@pytest.fixture(scope="module")
def dense(spark):
    """Return a matrix and requests with about 100,000 candidates across a small set of businesses."""
    return RatingMatrix.build(generate_ratings(spark, 100, 500, 100)), generate_ratings(
        spark, 100, 500, 10, seed=2
    )


def test_item_similarity_shuffles_ids_and_means_once_per_shard(dense, shuffled_bytes):
    assert (
        max(shuffled_bytes(lambda: comparisons.item_similarity(*dense).toArrow()))
        < 600_000
    )


def test_neighbor_ids_are_resolved_after_top_k(dense, shuffled_bytes):
    assert (
        max(shuffled_bytes(lambda: neighborhood.top_neighbors(*dense).toArrow()))
        < 600_000
    )


def test_co_rating_business_ids_are_resolved_within_shard(dense, shuffled_bytes):
    assert (
        max(shuffled_bytes(lambda: comparisons.requested_co_ratings(*dense).toArrow()))
        < 600_000
    )
