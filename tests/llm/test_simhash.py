"""Test SimHash fingerprints against a reference implementation and groups against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starcast.llm import queries
from starcast.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    near_duplicate_groups,
    spanning_links,
)
from starcast.sources.tables import create_local_dataframe
from tests.helpers import rows_to_dict, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_fingerprints_match_reference_implementation():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 70_000,
        *(" ".join(random_words(rng, n)) for n in (3, 4, 256, 257, 258, 3000)),
    ]
    assert fingerprints(pa.array(texts)).tolist() == [simhash(text) for text in texts]
    assert fingerprints(pa.array([None, " "])).tolist() == [0, 0]


def test_matches_brute_force_on_documents_table(spark, small_dir):
    texts = queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    hashes = {doc_id: simhash(text) for doc_id, text in texts}
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    components = find_connected_components(hashes, similar_pairs)
    assert len(set(components.values())) < len(components)
    expected = {
        doc_id: (f"{hashes[doc_id]:016x}", components[doc_id]) for doc_id in hashes
    }
    assert rows_to_dict(queries.simhash_near_dedup(spark, small_dir), 1) == expected


@pytest.mark.parametrize(
    "max_distance, cell_size", [(1, 100), (2, 100), (2, 10**6), (3, 300), (6, 300)]
)
def test_spanning_links_preserve_connected_components_across_cells(
    spark, max_distance, cell_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(900)]
    values += [
        flip_random_bits(value, max_distance + i % 2) for i, value in enumerate(values)
    ]
    values += [flip_random_bits(values[0], rng.randrange(5)) for _ in range(900)]
    hashes = np.unique(np.array(values, np.uint64))
    nodes = hashes.view(np.int64)
    similar_pairs = nodes[
        np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance)
    ].tolist()

    edges = spanning_links(
        create_local_dataframe(spark, zip(nodes.tolist()), "node long"),
        max_distance,
        24,
        cell_size,
    ).collect()
    assert find_connected_components(
        nodes.tolist(), edges
    ) == find_connected_components(nodes.tolist(), similar_pairs)


def test_keeps_one_row_per_group_with_nulls_and_duplicate_ids(spark):
    rows = [
        (5, None),
        (3, ""),
        (None, " \n"),
        (8, "A b"),
        (8, "A b"),
        (8, "a  B"),
        (8, "other"),
    ]
    docs = create_documents_df(spark, rows + [(None, "no id")] * 2)
    groups = (
        near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .orderBy("doc_id", "component_id")
    )
    assert groups.collect() == [
        (None, None),
        (None, None),
        (None, 3),
        (3, 3),
        (5, 3),
        *[(8, 8)] * 4,
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(
        (split_words(ascii_lower(row.text)), row.doc_id)
        for row in deduplicated.collect()
    ) == [
        ([], 3),
        (["a", "b"], 8),
        (["no", "id"], None),
        (["other"], 8),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a", "a"]), "component_id"
    )
    assert_conflicting_columns_preserved(drop_near_duplicates(docs))
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
    assert near_duplicate_groups(docs.limit(0)).isEmpty()


def test_dedup_avoids_shuffling_text_unless_ids_exceed_broadcast_limit(
    spark, configured, monkeypatch
):
    docs = create_documents_df(spark, ["one text", "ONE  text", "another"])
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_result = drop_near_duplicates(docs)
        monkeypatch.setattr("starcast.llm.simhash._BROADCAST_IDS", 0)
        shuffle_result = drop_near_duplicates(docs)
        assert (
            sorted(broadcast_result.collect())
            == sorted(shuffle_result.collect())
            == docs.filter("doc_id != 1").collect()
        )
    assert "hashpartitioning" not in get_physical_plan(
        broadcast_result
    ) and "Broadcast" not in get_physical_plan(shuffle_result)
