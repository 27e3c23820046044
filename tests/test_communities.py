"""Sharding by community shuffles fewer bytes than hash partitioning and produces the same rows."""

import random
from dataclasses import replace

import pytest

from starcast.jobs.resume import score_in_batches
from starcast.operators import comparisons, neighborhood
from starcast.operators.communities import business_communities
from starcast.operators.matrix import MatrixLimits, RatingMatrix
from starcast.operators.shards import SHARD, Shards
from starcast.sources.stored_table import StoredTable
from tests.compare import assert_same_rows
from tests.helpers import create_numbered_df

COMMUNITY_SHARD_LIMITS = MatrixLimits(
    shard_pairs=20_000, popular_business=100, hashed_shards=1
)


def generate_community_ratings(spark, n_local_ratings, seed):
    """Generate 40 communities whose users each rate one popular business, one in a random community, and local ones."""
    rng, rows = random.Random(seed), []
    for user in range(160):
        local_ids = [
            f"b{index}-{user % 40}" for index in rng.sample(range(80), n_local_ratings)
        ]
        business_ids = ["popular", f"b0-{rng.randrange(40)}", *local_ids]
        rows += [
            (f"u{user}", business_id, float(rng.randint(1, 5)))
            for business_id in business_ids
        ]
    return create_numbered_df(spark, rows)


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.build(
        generate_community_ratings(spark, 60, seed=1), COMMUNITY_SHARD_LIMITS
    )


@pytest.fixture(scope="module")
def requests(spark):
    return generate_community_ratings(spark, 25, seed=2)


@pytest.fixture
def largest_shuffles(matrix, shuffled_rows, configured):
    """Run a query with hash and community sharding, assert equal rows, and return each run's largest shuffle in bytes."""

    def run(query):
        results, max_shuffle_bytes = [], []
        for limits in (
            replace(COMMUNITY_SHARD_LIMITS, hashed_shards=1000),
            COMMUNITY_SHARD_LIMITS,
        ):
            with configured(
                {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ), shuffled_rows("bytes") as sizes:
                results.append(query(replace(matrix, limits=limits)).toArrow())
            max_shuffle_bytes.append(max(sizes))
        assert len(results[0])
        assert_same_rows(*results)
        return max_shuffle_bytes

    return run


def test_community_sharding_reduces_prediction_shuffle_bytes(
    largest_shuffles, requests
):
    hash_bytes, community_bytes = largest_shuffles(
        lambda rating_matrix: neighborhood.predict_item_cf(
            rating_matrix, requests, mean="rater"
        )
    )
    assert community_bytes < 0.8 * hash_bytes


def test_community_sharding_reduces_similarity_shuffle_bytes(
    largest_shuffles, requests
):
    hash_bytes, community_bytes = largest_shuffles(
        lambda rating_matrix: comparisons.item_similarity(rating_matrix, requests)
    )
    assert community_bytes < 0.8 * hash_bytes


def test_splits_large_community_evenly_and_keeps_unassigned_businesses(spark):
    loads = spark.range(400).selectExpr("id AS item", "1000L AS load")
    shards = Shards(4, 128).by_community(
        loads, spark.range(350).selectExpr("id AS item", "7L AS community")
    )
    sizes = dict(shards.deal(loads).groupBy(SHARD).count().collect())
    assert (
        sorted(sizes) == [0, 1, 2, 3]
        and sum(sizes.values()) == 400
        and max(sizes.values()) <= 101
    )


def test_communities_are_computed_once_across_batches(
    spark, matrix, requests, tmp_path, monkeypatch
):
    calls = []
    patch_target = "starcast.operators.matrix.business_communities"
    monkeypatch.setattr(
        patch_target, lambda cells: calls.append(cells) or business_communities(cells)
    )
    output = StoredTable(spark, str(tmp_path / "scored"))
    assert score_in_batches(output, matrix, requests, n_batches=2) == 2
    assert (len(calls), output.read().count()) == (1, requests.count())
