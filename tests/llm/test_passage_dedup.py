"""Test sparse suffix array passage deduplication against a brute-force sliding window."""

import random
from collections import defaultdict

import pytest

from starcast.llm.passage_dedup import drop_repeated_passages
from starcast.llm.queries import read_documents
from starcast.llm.sharded_map import MAPPED_BYTES_SETTING
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    random_words,
    with_conflicting_columns,
    split_words,
)


def brute_force_passage_dedup(texts, width):
    """Map each document ID to its retained words and the positions of its repeated words."""
    occurrences_by_window = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        for start in range(len(words) - width + 1):
            occurrences_by_window[tuple(words[start : start + width])].append(
                (doc_id, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in occurrences_by_window.values():
        for rank, (doc_id, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[doc_id].update(range(start, start + width))
            removed[doc_id].update(range(start, start + width) if rank else ())
    return {
        doc_id: (
            [
                word
                for pos, word in enumerate(split_words(text))
                if pos not in removed[doc_id]
            ],
            repeated[doc_id],
        )
        for doc_id, text in texts.items()
    }


def assert_matches_brute_force(docs, width, **dedup_options):
    texts = dict(docs.select("doc_id", "text").collect())
    rows = drop_repeated_passages(docs, width, **dedup_options).collect()
    expected = brute_force_passage_dedup(texts, width)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert any(row.n_removed_words for row in rows)
    for row in rows:
        retained_words, repeated_positions = expected[row.doc_id]
        assert split_words(row.text) == retained_words
        assert [
            pos for start, end in row.passages for pos in range(start, end)
        ] == sorted(repeated_positions)
        assert (row.n_repeated_words, row.n_words - row.n_removed_words) == (
            len(repeated_positions),
            len(retained_words),
        )
        assert row.n_removed_words or row.text == texts[row.doc_id]


def test_matches_brute_force_on_documents_table(spark, small_dir):
    assert_matches_brute_force(read_documents(spark, small_dir), 50)


@pytest.mark.parametrize("width", [2, 7, 12])
def test_matches_brute_force_on_small_vocabulary_with_seeds_split_across_tasks(
    spark, width
):
    rng = random.Random(width)
    texts = [
        " ".join(random_words(rng, rng.randrange(60), {2: 60, 7: 3, 12: 2}[width]))
        for _ in range(80)
    ]
    docs = create_documents_df(
        spark, [*texts, "a " * 300, "a b " * 40, *EDGE_CASE_TEXTS]
    )
    assert_matches_brute_force(docs, width, suffixes_per_task=200, suffixes_per_seed=4)


def test_default_min_passage_length_is_50_words(spark, configured):
    rng = random.Random(0)
    at_threshold = random_words(rng, 50)
    below_threshold = random_words(rng, 49)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            random_words(rng, n) + shared_words + random_words(rng, 7 * n % 5)
        )
        for n in (*range(30), 400_000)
        for shared_words in (
            (at_threshold, below_threshold) if n < 30 else (at_threshold,)
        )
    ]
    for limit in (0, 1 << 30):
        with configured({MAPPED_BYTES_SETTING: limit}):
            rows = (
                drop_repeated_passages(create_documents_df(spark, texts))
                .drop("text")
                .orderBy("doc_id")
                .collect()
            )
        assert [row.n_removed_words for row in rows] == [0, 0, *[50, 0] * 29, 50]
        assert rows[-1].passages == [(400_000, 400_050)]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = create_documents_df(
        spark,
        [
            (None, "x a b c\n y"),
            (7, "a  b c"),
            (7, "a  b c"),
            (8, "p q r"),
            (8, "p q r"),
        ],
    )
    result = (
        drop_repeated_passages(docs, 3)
        .select("doc_id", "text", "n_repeated_words")
        .orderBy("doc_id")
    )
    assert result.collect() == [
        (None, "x y", 3),
        *[(7, "a  b c", 3)] * 2,
        *[(8, "p q r", 0)] * 2,
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS), "spans", "n_words"
    )
    assert_conflicting_columns_preserved(drop_repeated_passages(docs))
    assert drop_repeated_passages(docs.limit(0)).isEmpty()
