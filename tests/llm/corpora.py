"""Helpers for building small test datasets. All texts and vectors are synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

from starcast.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "\n\nblank lines\n\n",
    "no break in\x1cthese\x85spaces",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ",
    "日本語のテキスト 😀 𪚥",
    "nul\x00inside a text",
    "12345 67890 !!!",
    "x" * 3000,
]

# Extra column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "id",
    "hash",
    "count",
    "key",
    "rank",
    "digest",
    "node",
    "group",
    "place",
    "line",
    "a.b",
    "_carried_0",
]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples; bare texts use their 0-based index as ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def create_embeddings_df(spark, rows):
    return create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)


def with_conflicting_columns(df, *extra_columns):
    return df.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(df):
    rows = df.collect()
    assert rows
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(rng: random.Random, count, vocab_size=10**6):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
