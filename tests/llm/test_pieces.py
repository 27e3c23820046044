"""Test the batched Viterbi encoder against SentencePiece and check encode/decode round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from starcast.llm import queries
from starcast.llm.pieces import DEFAULT_MODEL_NAME, Encoder, PieceTables, PieceTokenizer
from starcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe_model():
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_NAME).read_bytes()


@pytest.fixture(scope="module")
def library(bpe_model):
    return SentencePieceProcessor(model_proto=bpe_model)


@pytest.fixture(scope="module")
def encoder(bpe_model):
    return Encoder(PieceTables.parse(bpe_model))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return PieceTokenizer.load(spark)


@settings(deadline=None)
@given(
    st.lists(
        st.text()
        | st.text(" \r=-*/a▁", max_size=80)
        | st.text("etaoinshr ", max_size=80),
        max_size=10,
    )
)
def test_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_matches_sentencepiece_on_random_pieces_and_repeated_spaces(encoder, library):
    rng = random.Random(0)
    texts = [
        "".join(library.id_to_piece(rng.randrange(259, 32000)) for _ in range(12))
        for _ in range(5000)
    ]
    texts += [
        " " * length + suffix for length in range(70) for suffix in ("", "the", "\r")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_matches_sentencepiece_on_very_long_words(encoder, library):
    rng = random.Random(0)
    texts = [
        "x" * 300_001,
        "a " + "=" * 1000 + " " * 999 + "b",
        "".join(rng.choices("acgt", k=20_000)),
    ]
    texts += [
        prefix + pattern * 700
        for prefix in ("", "a", "the=")
        for pattern in ("-", "ab", "=-*", "tion", " ")
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("steps", [1, 256], ids=["many ties", "few ties"])
def test_unigram_model_matches_sentencepiece(bpe_model, steps):
    # Reuse the BPE vocabulary with synthetic log-probabilities that sum exactly in float32. Leave "q" out of the vocabulary.
    model = ModelProto.FromString(bpe_model)
    rng = random.Random(0)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(steps, 8 * steps) / steps
        piece.piece = "qqq" if piece.piece == "q" else piece.piece
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [
        "".join(reference.id_to_piece(rng.randrange(259, 32000)) for _ in range(6))
        + "\n𪚥"
        for _ in range(500)
    ]
    texts += [
        pattern * length
        for pattern in ("-", "=", "ab")
        for length in (3, 255, 256, 257, 511, 3000)
    ]
    texts.append("".join(rng.choices("acgt", k=4000)))
    encoder = Encoder(PieceTables.parse(model.SerializeToString()))
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_rejects_model_with_text_normalization(bpe_model):
    model = ModelProto.FromString(bpe_model)
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrites the text"):
        PieceTables.parse(model.SerializeToString())


def test_matches_sentencepiece_on_documents_table(spark, small_dir, library):
    encoded = queries.sentencepiece_tokens(spark, small_dir)
    for row in encoded.join(
        queries.read_documents(spark, small_dir), "doc_id", "right"
    ).collect():
        assert (
            row.token_ids == library.encode(row.text)
            and row.n_tokens == len(row.token_ids)
            and row.round_trip
        )


def test_round_trips_edge_case_and_very_long_texts(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "  a long text\n" * 200_000]),
        (None, "again"),
        (None, "again"),
    ]
    docs = create_documents_df(spark, rows).withColumn("original", col("text"))
    decoded = tokenizer.decode(tokenizer.encode(docs, verify=True).drop("text"))
    assert decoded.filter("round_trip AND text <=> original").count() == len(rows)
    assert (
        tokenizer.encode(create_documents_df(spark, ["a▁b"]), verify=True)
        .first()
        .round_trip
        is False
    )


def test_decodes_special_and_invalid_token_ids(spark, tokenizer, library):
    hello_ids = library.encode("hello")
    utf8_lead_byte_id = library.piece_to_id("<0xC3>")
    rows = enumerate(
        [
            [1, *hello_ids, 2],
            [*hello_ids, utf8_lead_byte_id],
            [*hello_ids, None],
            [*hello_ids, 10**6],
            [],
            None,
        ]
    )
    decoded = tokenizer.decode(
        create_local_dataframe(spark, rows, "doc_id long, token_ids array<int>")
    ).orderBy("doc_id")
    assert [row.text for row in decoded.collect()] == [
        "hello",
        "hello�",
        "hello ⁇ ",
        "hello ⁇ ",
        "",
        None,
    ]


def test_handles_conflicting_columns_and_empty_input(spark, tokenizer):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["some text"]), "token_ids"
    )
    assert_conflicting_columns_preserved(tokenizer.decode(tokenizer.encode(docs)))
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).isEmpty()
