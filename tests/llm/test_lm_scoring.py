"""Test the distributed n-gram model against a reference Kneser-Ney implementation."""

import math
import random
import zlib
from collections import Counter

import pytest

from starcast.llm import queries
from starcast.llm.lm_scoring import NgramModel
from starcast.llm.sharded_map import MAPPED_BYTES_SETTING
from starcast.sources.scratch import scratch_scope
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.llm.textbook import KneserNey, padded_ngrams

START, END = 0, 1


def tokenize(text):
    return [*split_words(ascii_lower(text)), END]


def assert_scores_match_reference(rows, texts_by_id, train_texts, order):
    counts = Counter(token for text in train_texts for token in tokenize(text))
    ngrams = [
        ngram
        for text in train_texts
        for ngram in padded_ngrams(tokenize(text), order, START)
    ]
    model = KneserNey(ngrams, order, len(counts) + 1)
    n_tokens = counts.total()
    assert sum(
        model.probability((*ngrams[3][:-1], token))
        for token in [*counts, "unknown word"]
    ) == pytest.approx(1)
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    for row in rows:
        tokens = tokenize(texts_by_id[row.doc_id])
        score = sum(
            math.log10(model.probability(ngram))
            for ngram in padded_ngrams(tokens, order, START)
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert (row.score, row.base_score, row.perplexity) == pytest.approx(
            (score, base_score, 10 ** (-score / len(tokens)))
        )


def generate_markov_texts(seed, count, length=60):
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng = random.Random(seed)

    def generate_text():
        words = [rng.randrange(150)]
        while len(words) < length:
            successor = (words[-1] * 7 + rng.randrange(2)) % 150
            words.append(
                successor if rng.random() < 0.8 else int(rng.paretovariate(0.5))
            )
        return " ".join(f"{rng.choice('wW')}{word}" for word in words)

    return [generate_text() for _ in range(count)]


@pytest.mark.parametrize(
    "order, settings, mapped_bytes",
    [
        (1, {}, 1 << 30),
        (4, {"fan_out": 3, "bytes_per_shard": 3000}, 1 << 30),
        (2, {}, 0),
    ],
    ids=["unigrams", "several hops", "hashes sent to the shards"],
)
def test_scores_match_reference_model(spark, configured, order, settings, mapped_bytes):
    train_texts = [
        *generate_markov_texts(0, 120),
        *EDGE_CASE_TEXTS[:8],
        *["the same row again"] * 40,
    ]
    texts = [*train_texts[:20], *generate_markov_texts(1, 30), *EDGE_CASE_TEXTS]
    with configured({MAPPED_BYTES_SETTING: mapped_bytes}):
        rows = (
            NgramModel.fit(create_documents_df(spark, train_texts), order, **settings)
            .score(create_documents_df(spark, texts))
            .collect()
        )
    assert_scores_match_reference(rows, dict(enumerate(texts)), train_texts, order)


def test_held_out_documents_are_excluded_from_training(spark, small_dir):
    texts_by_id = dict(
        queries.read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts_by_id if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    rows = queries.lm_scores(spark, small_dir).collect()
    train_texts = [
        text for doc_id, text in texts_by_id.items() if doc_id not in held_out_ids
    ]
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {
        sum(len(tokenize(text)) for text in train_texts)
    }
    assert_scores_match_reference(rows, texts_by_id, train_texts, 3)


def test_scores_depend_on_word_order_and_long_text_is_not_truncated(spark):
    model = NgramModel.fit(
        create_documents_df(spark, generate_markov_texts(0, 1, length=1_200_000))
    )
    fluent_text = generate_markov_texts(1, 1, length=500)[0]
    scores = (
        model.score(
            create_documents_df(
                spark, [fluent_text, " ".join(fluent_text.split()[::-1])]
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert model.n_tokens == 1_200_001
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert scores[0].score > scores[0].base_score > scores[1].score


def test_saved_model_loads_after_scratch_cleanup(spark, tmp_path):
    docs_df = create_documents_df(spark, generate_markov_texts(0, 40))
    with scratch_scope(spark):
        model = NgramModel.fit(docs_df.filter("doc_id < 30"), order=2)
        expected = model.score(docs_df).collect()
        model.save(str(tmp_path))
    assert NgramModel.load(spark, str(tmp_path)).score(docs_df).collect() == expected


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "a b"), (None, "a b"), (1, None)]), "score"
    )
    untrained_model = NgramModel.fit(docs_df.limit(0))
    assert_conflicting_columns_preserved(untrained_model.score(docs_df))
    assert (
        untrained_model.score(docs_df)
        .select("n_known", "score", "base_score")
        .collect()
        == [(0, 0, 0)] * 3
    )
    assert untrained_model.score(docs_df.limit(0)).isEmpty()
