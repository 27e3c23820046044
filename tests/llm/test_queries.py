"""Test the named queries against reference SQL and their documented output schemas."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.llm import queries, queries_sql
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, split_words

SQL_BY_QUERY = {
    queries.exact_top_k: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.embedding_near_dedup: queries_sql.NEAR_DUPLICATE_VECTORS_SQL,
    queries.line_dedup: queries_sql.DEDUPLICATED_LINES_SQL,
}


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    """Copy the sample tables, adding synthetic edge-case texts, invalid vectors and near-duplicate vectors."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    docs, vectors = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    edge_case_docs = [
        {"doc_id": 10**6 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    originals = vectors.to_pylist()[:40] * 3
    n_dims = len(originals[0]["embedding"])
    noise_std = 0.3 * np.std(originals[0]["embedding"])
    extra_vectors = [
        {**row, "embedding": rng.normal(row["embedding"], noise_std).tolist()}
        for row in originals
    ]
    extra_vectors += [
        {"embedding": [value] * n_dims, "label": 1}
        for value in (None, math.nan, math.inf, 0.0)
    ] + [{}]
    extra_vectors = [
        {**row, "vec_id": 10**6 + 25 * i} for i, row in enumerate(extra_vectors)
    ]
    for name, table, rows in (
        ("documents", docs, edge_case_docs),
        ("embeddings", vectors, extra_vectors),
    ):
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_BY_QUERY[query], data_dir))


def test_license_scan_base_phrases_match_sql(spark, data_dir):
    expected = run_sql(queries_sql.BASE_LICENSE_PHRASES_SQL, data_dir)
    scanned = queries.license_scan(spark, data_dir)
    assert_same_rows(scanned.select(expected.column_names), expected)
    classifications = set(
        scanned.filter("n_base = 1").select("base_labels", "labels", "terms").collect()
    )
    assert {
        ("cc-by", "cc-by,cc-by-nc", "restricted"),
        ("gpl", "gpl", "copyleft"),
    } <= classifications


def test_source_mix_preserves_total_word_count(spark, data_dir):
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    mixed = queries.source_mix(spark, data_dir)
    assert [dtype for _, dtype in mixed.dtypes[:5]] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    rows = mixed.collect()
    sampled_word_counts = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_word_counts[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 0.5
        for (_, target), n_words in sampled_word_counts.items()
    )
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row.size for row in rows)
    )


def test_balanced_shard_sizes_are_within_ten_percent(spark, data_dir):
    texts = dict(
        queries.read_documents(spark, data_dir).select("doc_id", "text").collect()
    )
    shards = queries.balanced_shards(spark, data_dir)
    assert [dtype for _, dtype in shards.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    rows, shard_sizes = shards.collect(), Counter()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(content) + 1,
            zlib.crc32(content),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(8)) and max(
        shard_sizes.values()
    ) < 1.1 * min(shard_sizes.values())
