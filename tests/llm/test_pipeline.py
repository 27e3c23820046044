"""Test the output of each pipeline stage and check that the final token IDs can be decoded."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from starcast.llm.pieces import PieceTokenizer
from starcast.llm.queries import read_documents
from starcast.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)

NOISE = 10_000
COPY = 10_001
FOOTED = (10_003, 10_004)
ONLY_FOOTER = 10_002
EXTRA_COLUMN_EXPRS = [
    "map('k', doc_id) AS m",
    "timestamp_seconds(doc_id) AS t",
    "array(struct(lang, 1.5 AS d)) AS nested",
]


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Return the input (sample documents plus synthetic cases) and each stage's output, keyed by name."""
    sample_docs = read_documents(spark, small_dir)
    clean_doc = (
        sample_docs.filter("lang = 'en' AND n_chars > 3000").orderBy("doc_id").first()
    )
    words = split_words(clean_doc.text)
    rng = random.Random(0)
    footer = " ".join(rng.sample(words, 12))
    rows = [
        (NOISE, "".join(rng.choices(string.ascii_lowercase + "   ", k=500))),
        (COPY, clean_doc.text.replace(" ", "  ")),
    ]
    rows += [
        (ONLY_FOOTER, footer),
        *(
            (doc_id, f"{' '.join(rng.sample(words, 200))}\n{footer}")
            for doc_id in FOOTED
        ),
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS] * 2
    synthetic_docs = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs = with_conflicting_columns(
        sample_docs.unionByName(synthetic_docs),
        "score",
        "rejected",
        "n_lines",
        "epoch",
        "size",
    )
    outputs = {"input": docs.selectExpr("*", *EXTRA_COLUMN_EXPRS)}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialize(
            stage(spark, [*outputs.values()][-1], small_dir), name
        )
    return outputs


def collect_texts_by_id(docs):
    return dict(docs.select("doc_id", "text").collect())


def test_stages_before_tokenization_preserve_schema(stages):
    for docs in [*stages.values()][:-1]:
        assert docs.dtypes == stages["input"].dtypes
        assert_conflicting_columns_preserved(docs)
        assert docs.filter("n_chars != length(text)").isEmpty()


def test_language_id_drops_noise_and_retains_most_documents(stages):
    before = collect_texts_by_id(stages["input"])
    after = collect_texts_by_id(stages["language_id"])
    assert NOISE not in after and all(after.values())
    assert len(after) >= 0.97 * len(before)


def test_line_dedup_keeps_footer_only_in_last_document(stages):
    before = collect_texts_by_id(stages["language_id"])
    after = collect_texts_by_id(stages["line_dedup"])
    assert after[ONLY_FOOTER] == "" and ONLY_FOOTER not in collect_texts_by_id(
        stages["source_mix"]
    )
    assert [after[doc_id] for doc_id in FOOTED] == [
        before[FOOTED[0]].split("\n")[0],
        before[FOOTED[1]],
    ]


def test_near_dedup_drops_duplicate_with_different_whitespace(stages):
    before = collect_texts_by_id(stages["line_dedup"])
    after = collect_texts_by_id(stages["simhash_near_dedup"])
    assert COPY in before and COPY not in after and set(FOOTED) <= after.keys()


def test_source_mix_resamples_documents_and_preserves_word_count(stages):
    before, after = (
        stages[name].collect() for name in ("simhash_near_dedup", "source_mix")
    )
    word_counts = [
        sum(len(split_words(row.text)) for row in rows) for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=11)
    counts_by_id = Counter(row.doc_id for row in after if row.doc_id is not None)
    assert max(counts_by_id.values()) == 3 and counts_by_id.keys() < {
        row.doc_id for row in before
    }


def test_token_ids_decode_to_source_mix_output(spark, stages):
    decoded = PieceTokenizer.load(spark).decode(stages["sentencepiece_tokens"])
    actual, expected = (
        Counter(df.select("doc_id", "text").collect())
        for df in (decoded, stages["source_mix"])
    )
    assert actual == expected


def test_run_applies_all_stages(spark, stages, tmp_path):
    stages["input"].write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    expected = stages["sentencepiece_tokens"]
    assert result.count() == expected.count() and result.exceptAll(expected).isEmpty()


def test_stages_handle_long_text_capitalized_text_column_and_non_numeric_n_chars(spark):
    long_text = " ".join(f"word{n % 977} and" for n in range(400_000))
    docs = create_documents_df(
        spark, [(1, long_text, "en", "a"), (2, "a short text", "en", "a")]
    ).withColumnRenamed("text", "Text")
    docs = docs.withColumn("n_chars", lit("mine"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, ""), name)
        assert (
            result.dtypes == docs.dtypes and sorted(result.collect()) == docs.collect()
        )
    encoded = corpus_pipeline.encode_texts(spark, docs, "").filter("doc_id = 1")
    assert encoded.selectExpr("round_trip AND n_tokens > 800000").collect() == [(True,)]


def test_run_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
