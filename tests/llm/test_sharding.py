"""Test minimax cuts against a dynamic programming reference and check shard and slot invariants."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from starcast.llm.sharding import assign_shards, minimax_cuts, write_shards
from starcast.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)


def min_shard_capacity(sizes, n_shards):
    prefix_sums = [0, *accumulate(sizes)]
    capacities = prefix_sums
    for _ in range(n_shards - 1):
        capacities = [
            min(max(capacities[cut], end - prefix_sums[cut]) for cut in range(i + 1))
            for i, end in enumerate(prefix_sums)
        ]
    return capacities[-1]


@pytest.mark.parametrize(
    "seed, n_groups, n_shards",
    [(0, 300, 8), (1, 300, 3), (2, 40, 16), (3, 5, 8), (4, 9, 1)],
)
def test_cuts_are_optimal_with_coarse_initial_resolution(
    spark, seed, n_groups, n_shards
):
    rng = random.Random(seed)
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in range(n_groups)]
    end_offsets = list(accumulate(sizes))
    cuts = minimax_cuts(
        create_local_dataframe(spark, zip(end_offsets), "end long"), n_shards, detail=16
    )
    assert (
        len(cuts) == n_shards - 1
        and set(cuts) <= {0, *end_offsets}
        and cuts == sorted(cuts)
    )
    assert max(
        end - start for start, end in pairwise([0, *cuts, end_offsets[-1]])
    ) == min_shard_capacity(sizes, n_shards)


@pytest.fixture(scope="module")
def assigned(spark):
    rng = random.Random(0)
    texts = (
        [f"{n} " * rng.randrange(1, 60) for n in range(400)]
        + ["a third of all rows"] * 200
        + EDGE_CASE_TEXTS * 2
    )
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (5, texts[5]),
        (5, "same id"),
    ]
    return assign_shards(
        create_documents_df(spark, rows).withColumn("order", xxhash64("text")), 8
    )


def test_groups_are_not_split_and_slots_are_contiguous(assigned):
    rows = assigned.orderBy("shard", "slot").collect()
    assert len(rows) == 604 + 2 * len(EDGE_CASE_TEXTS)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len({(row.text, row.shard) for row in rows}) == len(
        {row.text for row in rows}
    )
    shards = defaultdict(list)
    group_sizes = defaultdict(int)
    for row in rows:
        shards[row.shard].append(row)
        group_sizes[row.order] += row.size
    assert list(shards) == list(range(8)) and list(group_sizes) == sorted(group_sizes)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    assert max(
        sum(row.size for row in shard) for shard in shards.values()
    ) == min_shard_capacity(group_sizes.values(), 8)


def test_oversized_group_leaves_no_empty_shards(spark):
    shards = assign_shards(
        create_documents_df(
            spark, [f"text {n}" for n in range(300)] + ["giant" * 30] * 10
        ),
        8,
    )
    sizes = sorted(size for _, size in shards.groupBy("shard").sum("size").collect())
    assert len(sizes) == 8 and sizes[-1] == 1510


def test_written_shards_are_in_slot_order(assigned, tmp_path):
    write_shards(assigned, str(tmp_path / "out"))
    for shard, count in assigned.groupBy("shard").count().collect():
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(count))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, ["a", "b"]), "shard", "SLOT", "bytes_before"
    )
    assert_conflicting_columns_preserved(assign_shards(docs, 8))
    assert assign_shards(docs.limit(0), 8).isEmpty()


def test_very_long_text_gets_dedicated_shard(spark):
    docs = create_documents_df(
        spark, ["é" * 5_000_000, *(f"short {n}" for n in range(20))]
    )
    long_doc, *short_docs = (
        assign_shards(docs, 3).drop("text").orderBy("doc_id").collect()
    )
    assert long_doc.size == 10_000_001 and long_doc.shard not in {
        row.shard for row in short_docs
    }
