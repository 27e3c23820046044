"""Queries that run each operator with production settings on a directory of ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    flatten,
    floor,
    get,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
    when,
    xxhash64,
)

from starcast.functions.validity import is_finite
from starcast.llm.embedding_dedup import near_duplicate_vectors
from starcast.llm.exact_search import PivotIndex
from starcast.llm.language_id import LanguageIdentifier
from starcast.llm.license_scan import scan_licenses
from starcast.llm.line_dedup import drop_shared_lines
from starcast.llm.lm_scoring import NgramModel
from starcast.llm.mixing import allocate_token_budget
from starcast.llm.passage_dedup import drop_repeated_passages
from starcast.llm.pieces import PieceTokenizer
from starcast.llm.sharding import assign_shards, text_size
from starcast.llm.simhash import near_duplicate_groups
from starcast.llm.text import word_count
from starcast.operators.skew import numbered
from starcast.sources.scratch import materialize
from starcast.sources.tables import table_path

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

# The names of the four most common licences, which the licence report counts separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id, embedding, label`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def source_weights(docs_df: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to sources in code point order, nulls last."""
    sources_df, _ = numbered(
        docs_df.select("source").distinct(), "place", [asc_nulls_last("source")]
    )
    weight_idx = (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    return sources_df.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_idx).alias("weight")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. Null ids never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantising components to floor(256 x)."""
    quantized = transform(
        "embedding", lambda x: when(is_finite(x), floor(x.cast("double") * 256))
    )
    vectors_df = read_embeddings(spark, data_dir).select(
        "vec_id", quantized.alias("embedding")
    )
    return PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words from each document and report the duplicate spans."""
    return drop_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words=50
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a corpus-sized word budget across documents by source weight, capped at three epochs."""
    word_counts_df = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count(col("text")).alias("size")
    )
    word_counts_df = materialize(word_counts_df, "word-counts")
    allocated_df = allocate_token_budget(
        word_counts_df, source_weights(word_counts_df), size=col("size"), max_epochs=3
    )
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts.

    Null text is treated as empty. ``grown_shard`` is null because adding a shard shifts every shard boundary.
    """
    text = coalesce("text", lit(""))
    digests_df = read_documents(spark, data_dir).select(
        "doc_id",
        text_size(text).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assigned_df = assign_shards(
        digests_df, n_shards=8, size=col("size"), group=col("text_hash")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at cosine similarity >= 0.93."""
    groups_df = near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.93)
    return groups_df.select("vec_id", "n_links", "component_id", "kept")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with one of seven folds held out."""
    docs_df = read_documents(spark, data_dir).select(
        "doc_id", "text", _in_fold(2, 7).alias("held_out")
    )
    model = NgramModel.fit(docs_df.filter("NOT held_out"), order=3)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and score each document's language using a model trained with one of five folds held out."""
    docs_df = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    predictions_df = LanguageIdentifier.fit(docs_df.filter("NOT held_out")).identify(
        docs_df.drop("lang")
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "rejected", "cross_entropy"
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with the default model and return its token ids, token count and round-trip check."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    encoded_df = PieceTokenizer.load(spark).encode(docs_df, verify=True)
    return encoded_df.select(
        "doc_id", "token_ids", array_size("token_ids").alias("n_tokens"), "round_trip"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents.

    Returns each document's total and dropped line counts, and a digest of the remaining text.
    """
    docs_df = read_documents(spark, data_dir).select("doc_id", "text")
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return drop_shared_lines(docs_df, min_length=20, min_documents=3).select(
        "doc_id", "n_lines", "n_dropped", digest
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group at Hamming distance <= 2."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), max_distance=2, shingle_words=3
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and their terms, plus the count and positions of ``BASE_PHRASES`` matches."""
    scanned_df = scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    base_matches = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        array_size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        array_join(
            sort_array(array_distinct(flatten(base_matches["labels"]))), ","
        ).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )
