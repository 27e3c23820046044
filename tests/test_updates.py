"""Test that jobs that update stored tables support batching, idempotent reruns and resuming after interruption."""

import sys

import pytest
from starcast.jobs.resume import score_in_batches
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import predict_item_cf
from starcast.operators.similarity import similar_businesses
from starcast.plans import streams_sql
from starcast.plans.inputs import load_rating_matrix
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def matrix(spark, medium_dir):
    return load_rating_matrix(spark, medium_dir)


@pytest.fixture(scope="module")
def few_events(spark, medium_dir):
    """Return a sample of rating events small enough to leave most businesses unaffected."""
    return read_table(spark, medium_dir, "rating_events").orderBy("event_id").limit(25)


def test_scoring_resumes_after_interruption_and_commits_batches_atomically(
    spark, odd_dir, tmp_path, monkeypatch
):
    inputs = load_rating_matrix(spark, odd_dir), read_table(spark, odd_dir, "requests")
    output = StoredTable(spark, str(tmp_path))
    assert score_in_batches(output, *inputs, n_batches=3, stop_after=1) == 1
    n_committed = output.read().count()
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(output, "_publish", lambda *_: sys.exit())
        score_in_batches(output, *inputs, n_batches=3)
    assert output.read().count() == n_committed > 0
    with pytest.raises(ValueError, match="begun with 3 batches"):
        score_in_batches(output, *inputs, n_batches=4)

    assert [score_in_batches(output, *inputs, n_batches=3) for _ in range(2)] == [2, 0]
    assert_same_rows(
        output.read().drop("run_no"), run_sql(streams_sql.SCORED_REQUESTS, odd_dir)
    )
    counts_by_run = dict(output.read().groupBy("run_no").count().collect())
    assert counts_by_run.keys() == {1, 2} and counts_by_run[1] == n_committed
