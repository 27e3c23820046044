"""Test the burst trie against a brute-force dict of all prefixes. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from starcast.llm import prefix_trie
from starcast.llm.prefix_trie import PrefixTrie, encode_turns
from starcast.sources.tables import create_local_dataframe
from tests.helpers import rows_to_dict
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.test_executor_loss import losing_shuffle_output


def create_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def conversations_to_rows(conversations):
    """Flatten conversations, each a sequence of texts, into one row per turn."""
    return [
        (conv_id, turn, "user", text)
        for conv_id, texts in enumerate(conversations)
        for turn, text in enumerate(texts)
    ]


def brute_force_trie(rows):
    """Return the nodes keyed by ``(conv_id, depth)`` and the IDs of the conversations ending at each node."""
    paths = defaultdict(list)
    node_ids = {}
    conv_ids_by_node = defaultdict(list)
    ends = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        (c, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows
    ):
        paths[conv_id].append(tuple(turn))
    for conv_id, path in paths.items():
        node = None
        for depth, turn in enumerate([("", ""), *path]):
            node = node_ids.setdefault((node, depth, turn), len(node_ids))
            conv_ids_by_node[node].append(conv_id)
        ends[conv_ids_by_node[node][0], len(path)].append(conv_id)

    nodes = {}
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    for (parent, depth, (_, text)), node in reversed(node_ids.items()):
        conv_ids = conv_ids_by_node[node]
        parent_conv_id = conv_ids_by_node[parent][0] if depth else None
        subtree_totals = leaf_counts[node] or 1, saved_chars[node] + (
            len(conv_ids) - 1
        ) * len(text)
        nodes[conv_ids[0], depth] = (
            parent_conv_id,
            len(text),
            len(conv_ids),
            child_counts[node],
            *subtree_totals,
        )
        for counts, increment in zip(
            (child_counts, leaf_counts, saved_chars), (1, *subtree_totals)
        ):
            counts[parent] += increment
    return nodes, ends


def assert_trie_matches_brute_force(trie, rows):
    nodes, ends = brute_force_trie(rows)
    assert rows_to_dict(trie.nodes) == nodes
    assert rows_to_dict(trie.ends, 1) == {
        conv_id: node for node, conv_ids in ends.items() for conv_id in conv_ids
    }
    digests = {
        node: hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()
        for node, conv_ids in ends.items()
    }
    assert rows_to_dict(trie.end_digests(block_size=7)) == digests


def generate_branching_conversations(count, max_turns):
    rng = random.Random(count)
    return conversations_to_rows(
        rng.choices(["a", "bb", "cccé"], [8, 2, 1], k=rng.randint(1, max_turns))
        for _ in range(count)
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"capacity": 150},
        {"segment_turns": 1},
        {"capacity": 200, "segment_turns": 4},
    ],
    ids=["one container", "bursts", "single turns", "bursts and segments"],
)
def test_trie_is_independent_of_capacity_and_segment_size(spark, limits):
    rows = generate_branching_conversations(600, 13)
    assert_trie_matches_brute_force(
        PrefixTrie.build(create_turns_df(spark, rows), **limits), rows
    )


def test_containers_stay_within_capacity_on_skewed_input(
    spark, configured, monkeypatch
):
    hot_prefix = [f"shot {n}" for n in range(20)]
    long_conv = [f"step {n}" for n in range(6000)]
    rows = conversations_to_rows(
        [
            *([*hot_prefix, f"question {n}"] for n in range(300)),
            *[["hi", "hello"]] * 900,
            long_conv,
            long_conv[:250],
        ]
    )
    max_container_sizes = []
    original_sweep = prefix_trie._swept

    def sweep_spy(entries, n_shards):
        container_sizes = Counter()
        for row in entries.collect():
            container_sizes[bytes(row.path[: 20 * row.top + 20])] += len(row.path) // 20
        max_container_sizes.append(max(container_sizes.values()))
        return original_sweep(entries, n_shards)

    monkeypatch.setattr(prefix_trie, "_swept", sweep_spy)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        assert_trie_matches_brute_force(
            PrefixTrie.build(
                create_turns_df(spark, rows), capacity=500, segment_turns=100
            ),
            rows,
        )
    assert 0 < max(max_container_sizes) <= 500


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "word " * 1_000_000
    rows = [
        *((n - 3, None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *[
            (20, 5, "user", "b"),
            (20, 5, "user", "a"),
            (20, 5, "tool", "z"),
            (20, None, "user", "first"),
        ],
        *[
            (21, -1, "user", "first"),
            (21, 0, "tool", "z"),
            (21, 7, "user", "a"),
            (21, 9, "user", "b"),
        ],
        *[
            (22, 0, "user", "again"),
            (22, 0, "user", "again"),
            (23, 0, "ab", "c"),
            (24, 0, "a", "bc"),
        ],
        *[
            (25, 0, "user", long_text),
            (26, 0, "user", long_text),
            (2**62, 0, "user", long_text + "!"),
        ],
    ]
    turns = with_conflicting_columns(
        create_turns_df(spark, [*rows, (None, 0, "user", "lost")]),
        "depth",
        "size",
        "path",
        "tie",
    )
    assert_trie_matches_brute_force(
        PrefixTrie.build(turns.withColumnRenamed("text", "Text")), rows
    )


def test_conversation_without_turns_ends_at_root(spark):
    turns = encode_turns(create_turns_df(spark, [(5, 0, "user", "hi")]))
    trie = PrefixTrie.from_turns(
        turns.unionByName(
            spark.sql("SELECT 3L conv_id, 0L depth"), allowMissingColumns=True
        )
    )
    assert rows_to_dict(trie.nodes) == {
        (3, 0): (None, 0, 2, 1, 1, 0),
        (5, 1): (3, 2, 1, 0, 1, 0),
    }
    assert rows_to_dict(trie.ends, 1) == {3: (3, 0), 5: (5, 1)}


def test_empty_input_produces_no_nodes(spark):
    assert_trie_matches_brute_force(PrefixTrie.build(create_turns_df(spark, [])), [])


def test_recovers_from_lost_shuffle_output(spark):
    rows = generate_branching_conversations(300, 6)
    with losing_shuffle_output(spark, times=8):
        assert_trie_matches_brute_force(
            PrefixTrie.build(create_turns_df(spark, rows), capacity=200), rows
        )
