"""Test the rating graph's connected components and k-core against brute-force reference implementations."""

from collections import Counter, defaultdict

import pytest

from starcast.operators.core import compute_k_core
from starcast.operators.graph import connected_components, rating_graph_components
from starcast.operators.ratings import latest_ratings, filter_valid_ratings
from starcast.plans import ratings as rating_queries
from starcast.sources.tables import read_table
from tests.helpers import rows_to_dict, create_numbered_df


def brute_force_components(ratings):
    histories = defaultdict(set)
    for row in filter_valid_ratings(ratings).collect():
        histories[row.user_id].add(row.business_id)
    components = []
    for history in histories.values():
        overlapping = [component for component in components if component[0] & history]
        components = [
            component for component in components if component not in overlapping
        ]
        components.append(
            (
                history.union(*(component[0] for component in overlapping)),
                1 + sum(n for _, n in overlapping),
            )
        )
    return {
        business: (min(ids), len(ids), n_users)
        for ids, n_users in components
        for business in ids
    }


def test_components_match_brute_force(spark, odd_dir):
    components = rating_queries.rating_graph_components(spark, odd_dir)
    assert rows_to_dict(components, 1) == brute_force_components(
        read_table(spark, odd_dir, "ratings")
    )


def test_components_handle_long_chains_and_user_business_id_collision(spark):
    chains = [
        (f"u{n}", f"b{n + offset:04d}", 3.0)
        for n in range(600)
        if n != 400
        for offset in (0, 1)
    ]
    ratings = create_numbered_df(
        spark, [*chains, ("b0000", "alone", 1.0), ("u0", "alone", None)]
    )
    components = rows_to_dict(rating_graph_components(ratings), 1)
    assert components == brute_force_components(ratings)
    assert set(components.values()) == {
        ("b0000", 401, 400),
        ("b0401", 200, 199),
        ("alone", 1, 1),
    }


def test_components_merge_chains_spanning_multiple_partitions(spark):
    edges = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS node", "id + 1 AS other")
    )
    labels = dict(connected_components(edges, links_per_task=200).collect())
    assert (
        len({(node // 1000, labels.get(node, node)) for node in range(3000)})
        == len(set(labels.values()))
        == 3
    )


def brute_force_k_core(ratings):
    rows = [row[:4] for row in latest_ratings(ratings).collect()]
    while True:
        user_degrees, business_degrees = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        retained_rows = [
            row
            for row in rows
            if min(user_degrees[row[0]], business_degrees[row[1]]) >= 5
        ]
        if retained_rows == rows:
            return {
                row[:2]: (*row[2:], user_degrees[row[0]], business_degrees[row[1]])
                for row in rows
            }
        rows = retained_rows


@pytest.mark.parametrize("ratings_per_task", [500, 1_000_000])
def test_k_core_matches_brute_force(spark, odd_dir, ratings_per_task):
    ratings = read_table(spark, odd_dir, "ratings")
    assert (
        rows_to_dict(compute_k_core(ratings, ratings_per_task=ratings_per_task))
        == brute_force_k_core(ratings)
        != {}
    )


def test_k_core_prunes_entire_ring_when_one_edge_is_missing(spark):
    ring = [
        (f"{n}", f"{(n + offset) % 2000}", 3.0)
        for n in range(2000)
        for offset in range(5)
    ]
    biclique = [
        (f"u{user}", f"b{business}", 4.0) for user in range(5) for business in range(5)
    ]
    assert compute_k_core(create_numbered_df(spark, ring + biclique)).count() == len(
        ring + biclique
    )
    core_df = compute_k_core(create_numbered_df(spark, ring[1:] + biclique + ring[1:9]))
    assert sorted(row[:3] for row in core_df.collect()) == biclique


def test_k_core_is_empty_for_empty_input(spark, empty_dir):
    assert rating_queries.dense_rating_core(spark, empty_dir).isEmpty()


def test_components_are_empty_for_empty_input(spark, empty_dir):
    assert rating_graph_components(read_table(spark, empty_dir, "ratings")).isEmpty()
