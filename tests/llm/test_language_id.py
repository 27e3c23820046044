"""Test language identification: held-out accuracy, rejection, and parity with a reference character model."""

import math
import random
import re
import string
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, length

from starcast.llm import language_id, queries
from starcast.llm.language_id import LanguageIdentifier
from starcast.sources.scratch import scratch_scope
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.textbook import KneserNey, padded_ngrams


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = queries.language_id(spark, medium_dir).join(
        queries.read_documents(spark, medium_dir), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    assert len(rows) > 100
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.97 * len(rows)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("unseen", ["de", "en"])
def test_rejects_unseen_language_and_random_text(spark, medium_dir, unseen, tmp_path):
    docs_df = queries.read_documents(spark, medium_dir).filter(length("text") > 300)
    with scratch_scope(spark):
        train_df = docs_df.filter(f"lang != '{unseen}' AND doc_id % 2 = 0")
        LanguageIdentifier.fit(train_df, sample_bytes=150_000).save(str(tmp_path))
    identifier = LanguageIdentifier.load(spark, str(tmp_path))
    predictions_df = identifier.identify(docs_df.filter("doc_id % 2 = 1"))
    rejection_rates = dict(
        predictions_df.groupBy("lang").agg(avg(col("rejected").cast("int"))).collect()
    )
    assert rejection_rates.pop(unseen) > 0.95 and max(rejection_rates.values()) < 0.03

    rng = random.Random(0)
    noise = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=200)) for _ in range(20)
    ]
    assert (
        identifier.identify(
            create_documents_df(spark, [*noise, "日本語のテキスト" * 5])
        )
        .filter("NOT rejected")
        .isEmpty()
    )


def test_cross_entropy_matches_reference_model(spark):
    def get_char_ngrams(text):
        return padded_ngrams(
            " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " ", 4, " "
        )

    rng = random.Random(0)
    alphabets = {"first": "aabbcdeé  ,1", "second": "aAxxyzßж  .\n"}
    train_texts = {
        lang: "".join(rng.choices(alphabet, k=3000))
        for lang, alphabet in alphabets.items()
    }
    models = {
        lang: KneserNey(get_char_ngrams(text), 4, 1 << 16)
        for lang, text in train_texts.items()
    }
    texts = [
        "a",
        " ... abc",
        "qqq unseen",
        *("a" + "".join(rng.choices(a, k=80)) for a in alphabets.values()),
    ]

    identifier = LanguageIdentifier.fit(
        create_documents_df(
            spark, [(0, text, lang) for lang, text in train_texts.items()]
        ),
        order=4,
    )
    for row in identifier.identify(
        create_documents_df(spark, texts).coalesce(1)
    ).collect():
        bits_by_lang = {
            lang: -sum(
                math.log2(m.probability(ngram)) for ngram in get_char_ngrams(row.text)
            )
            for lang, m in models.items()
        }
        assert row.lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert row.cross_entropy == pytest.approx(
            min(bits_by_lang.values()) / len(get_char_ngrams(row.text))
        )


def test_handles_edge_case_rows_ties_and_long_text(spark):
    labelled_rows = [
        (None, "abab abba", "twin"),
        (1, "abab abba", "ab"),
        (1, "xyz zyx", "xyz"),
        (2, "123", "digits"),
    ]
    identifier = LanguageIdentifier.fit(
        create_documents_df(
            spark, [*labelled_rows, (3, "qqq", None), (4, None, "silent")]
        )
    )
    assert identifier.languages == ["ab", "twin", "xyz"]
    texts = [*EDGE_CASE_TEXTS, "abab", "abab abba " * 100_000 + "xyz zyx " * 400_000]
    rows = (
        identifier.identify(create_documents_df(spark, texts))
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        has_letters = any(map(str.isalpha, text or ""))
        assert (row.lang_pred != "und", row.score, row.rejected) == (
            has_letters,
            0.5 * has_letters,
            not has_letters,
        )
    assert [row.lang_pred for row in rows[-2:]] == ["ab", "xyz"]


def test_chunked_scoring_bounds_memory_without_changing_scores(spark, monkeypatch):
    identifier = LanguageIdentifier.fit(
        create_documents_df(spark, [(0, "abab abba", "ab"), (1, "xyz zyx", "xyz")])
    )

    def score_texts(texts):
        ((_, lengths, entropies),) = identifier._cross_entropies(
            [pa.record_batch({"text": texts})]
        )
        return np.column_stack([lengths, entropies])

    large_input = pa.array(["abba, xyz " * 5_000_000])
    tracemalloc.start()
    n_symbols, (_, peak_bytes) = (
        score_texts(large_input)[0, 0],
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert n_symbols == 45_000_000 and peak_bytes < 300e6

    texts = pa.array(
        [*EDGE_CASE_TEXTS, "ab", "  ,,,  abba ... xyz!", "b", "...........a"]
    )
    expected = score_texts(texts)
    for chunk_size in (1, 2, 7):
        monkeypatch.setattr(language_id, "_STRETCH", chunk_size)
        np.testing.assert_allclose(score_texts(texts), expected)


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["some text"]), "score", "draw", "shard"
    )
    untrained_model = LanguageIdentifier.fit(docs_df)
    assert_conflicting_columns_preserved(untrained_model.identify(docs_df))
    assert untrained_model.identify(docs_df).select(
        "lang_pred", "rejected"
    ).collect() == [("und", False)]
    assert LanguageIdentifier.fit(docs_df.limit(0)).identify(docs_df.limit(0)).isEmpty()
