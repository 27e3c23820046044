"""Test line deduplication against hand-written cases and a brute-force reference implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from starcast.llm.arrays import row_hashes
from starcast.llm.line_dedup import LineCounts, drop_shared_lines
from starcast.llm.sharded_map import MAPPED_BYTES_SETTING
from tests.helpers import rows_to_dict, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

FOOTER = "all rights are reserved"


def brute_force_line_dedup(texts):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line, result = defaultdict(set), {}
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 20
            or len(doc_ids_by_line[normalize(x)]) < 3
            or max(doc_ids_by_line[normalize(x)]) == doc_id
        ]
        result[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return result


@pytest.mark.parametrize(
    "mapped_bytes",
    [1 << 30, 0],
    ids=["mapped by every task", "hashes sent to the shards"],
)
def test_matches_brute_force(spark, configured, mapped_bytes):
    rng = random.Random(0)
    line_pool = (
        [f"{'é' * rng.randrange(14, 20)} {n}" for n in range(600)]
        + [FOOTER] * 200
        + ["😀" * 19, "É" * 20, ""] * 9
    )
    formatters = [str, str.upper, " \t{}\r".format, " {}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(line)
            for line in rng.choices(line_pool, k=rng.randrange(20))
        )
        for _ in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS * 3, f"{FOOTER}\nshort\n" * 100_000, FOOTER]
    with configured({MAPPED_BYTES_SETTING: mapped_bytes}):
        deduplicated_df = drop_shared_lines(
            create_documents_df(spark, texts), lines_per_shard=50
        )
    assert rows_to_dict(
        deduplicated_df.drop("lang", "source"), 1
    ) == brute_force_line_dedup(texts)
    assert ("Exchange" in get_physical_plan(deduplicated_df)) == (mapped_bytes == 0)


def test_handles_duplicate_and_null_ids(spark):
    rare_line = "a line of only two documents"
    rows = [
        (None, FOOTER),
        (-1, f"{FOOTER}\n{rare_line}"),
        *[(0, f"{FOOTER}\n{rare_line}\n{FOOTER}")] * 2,
    ]
    deduplicated_df = (
        drop_shared_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .orderBy("doc_id")
    )
    assert deduplicated_df.collect() == [(None, ""), (-1, rare_line), *rows[2:]]


def test_index_is_compact_and_returns_zero_for_unknown_lines():
    hashes = row_hashes([np.arange(200_000)])
    counts = np.where(np.arange(100_000) % 50, 1, 7)
    index = LineCounts.build(hashes[:100_000], [counts, np.arange(100_000)])
    assert index.get(hashes)[:, 0].tolist() == [*counts, *[0] * 100_000]
    assert sum(array.nbytes for array in vars(index).values()) < 6.5 * 100_000


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [FOOTER] * 3), "n_lines"
    )
    assert_conflicting_columns_preserved(drop_shared_lines(docs_df))
    assert drop_shared_lines(docs_df.limit(0)).isEmpty()
