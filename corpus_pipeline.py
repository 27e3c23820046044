"""Preprocess raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, regardless of their names. Every stage reads long texts without truncation and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when
from pyspark.sql.types import IntegralType

from starcast.llm.frames import isolate_columns, restore_columns
from starcast.llm.language_id import LanguageIdentifier
from starcast.llm.line_dedup import drop_shared_lines
from starcast.llm.mixing import mix
from starcast.llm.pieces import PieceTokenizer
from starcast.llm.queries import read_documents, source_weights
from starcast.llm.simhash import drop_near_duplicates
from starcast.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop texts that match no language or have no letters.

    This includes null and empty texts. Rows with a null label are still classified, and duplicates get the same result.
    """
    classified_df = LanguageIdentifier.fit(docs).identify(isolate_columns(docs, "text"))
    return restore_columns(classified_df.filter("NOT rejected"), docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in at least three documents, keeping them in the document with the largest id.

    No rows are dropped, even if the text is null or becomes empty. Rows with the same id count as one document.
    """
    return _apply_text_transform(
        docs, lambda df: drop_shared_lines(df, min_length=20, min_documents=3)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash fingerprint (Hamming distance at most 2) and keep the smallest id per cluster.

    Null and empty texts form one cluster. Ties on id are broken by row hash, and one copy of duplicate rows is kept.
    """
    return drop_near_duplicates(docs, max_distance=2, shingle_words=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, repeat (up to three epochs) or truncate documents so each source reaches its target share of words.

    A null source is treated as its own source. Texts with no words are dropped, and duplicate rows count separately.
    """
    return _apply_text_transform(
        docs, lambda df: mix(df, source_weights(df), max_epochs=3)
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token ids decode back to the original text.

    Null text yields null ids and empty text an empty array. Duplicate rows are kept. Only ``doc_id`` and ``source``
    are passed through.
    """
    encoded = PieceTokenizer.load(spark).encode(
        docs.select("doc_id", "source", "text"), verify=True
    )
    return encoded.select(
        "doc_id",
        "source",
        "token_ids",
        array_size("token_ids").alias("n_tokens"),
        "round_trip",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform, recomputing an integer ``n_chars`` in rows where it matched the original text length."""
    df = isolate_columns(docs, "doc_id", "text", "source", "n_chars")
    if "n_chars" not in df.columns or not isinstance(
        data_type := df.schema["n_chars"].dataType, IntegralType
    ):
        return restore_columns(transform(df), docs)
    result = transform(df.withColumn("was_length", col("n_chars") == length("text")))
    n_chars = when(col("was_length"), length("text").cast(data_type)).otherwise(
        col("n_chars")
    )
    return restore_columns(result.withColumn("n_chars", n_chars), docs)
