"""Tests for cluster-only conditions: lost shuffle output and shards that workers cannot memory-map."""

import json
import os
import time
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from starcast.llm import queries, queries_sql
from starcast.llm.lm_scoring import NgramModel
from starcast.llm.sharded_map import MAPPED_BYTES_SETTING, ShardedMap
from tests.compare import assert_same_rows, run_sql
from tests.test_executor_loss import losing_shuffle_output


@contextmanager
def shuffling_at_most(spark, n_bytes):
    """Assert that the block's total shuffle write is nonzero and at most ``n_bytes``, per the Spark event log."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    wait_for_events(60_000)
    with log_path.open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        yield
        wait_for_events(60_000)
        stages = [
            json.loads(line)
            for line in event_log
            if line.startswith(b'{"Event":"SparkListenerStageCompleted"')
        ]
    metrics = [
        metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
    ]
    assert (
        0
        < sum(
            metric["Value"]
            for metric in metrics
            if metric["Name"].endswith("write.bytesWritten")
        )
        <= n_bytes
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.lm_scores,
        queries.balanced_shards,
        queries.exact_top_k,
        queries.source_mix,
        queries.line_dedup,
        queries.simhash_near_dedup,
        queries.embedding_near_dedup,
        queries.suffix_array_dedup,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, medium_dir, configured, query
):
    expected = query(spark, medium_dir).toArrow()
    with configured(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), losing_shuffle_output(spark):
        result = query(spark, medium_dir).toArrow()
    assert_same_rows(result, expected)


def test_fit_cleans_up_shuffle_files_and_preserves_config(spark, medium_dir):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    docs_df = queries.read_documents(spark, medium_dir)
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    (n_bytes,) = docs_df.agg(F.sum(octet_length("text"))).first()
    existing_files = list_shuffle_files()
    NgramModel.fit(docs_df)
    # Spark deletes shuffle files asynchronously.
    time.sleep(1)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 0.4 * n_bytes
    )
    assert spark.conf.get(cleanup_key) == "false"


def test_remote_shards_are_copied_to_workers(spark, small_dir, monkeypatch):
    monkeypatch.setattr(ShardedMap, "_is_mounted", lambda _: False)
    assert_same_rows(
        queries.line_dedup(spark, small_dir),
        run_sql(queries_sql.DEDUPLICATED_LINES_SQL, small_dir),
    )
    assert any("line-counts" in path for path in spark.sparkContext.listFiles)


@pytest.mark.parametrize(
    ("query", "times_the_text"),
    [
        (queries.line_dedup, 0.5),
        (queries.suffix_array_dedup, 2),
        (queries.lm_scores, 4),
    ],
    ids=["lines", "passages", "n-grams"],
)
def test_unmapped_shards_give_same_results_with_bounded_shuffle(
    spark, medium_dir, configured, query, times_the_text
):
    (n_bytes,) = (
        queries.read_documents(spark, medium_dir)
        .agg(F.sum(octet_length("text")))
        .first()
    )
    with configured({MAPPED_BYTES_SETTING: 0}), shuffling_at_most(
        spark, times_the_text * n_bytes
    ):
        result = query(spark, medium_dir).toArrow()
    assert_same_rows(result, query(spark, medium_dir).toArrow())
