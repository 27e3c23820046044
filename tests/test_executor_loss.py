"""Results remain correct when shuffle output is repeatedly lost, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from starcast.plans import neighborhood, neighborhood_sql, scores, scores_sql
from tests.compare import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark, every_seconds=0.4, times=15):
    """Simulate executor loss by periodically unregistering all shuffle output of the only executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            neighborhood.predict_item_cf,
            neighborhood_sql.ITEM_CF_PREDICTIONS,
            id="codes",
        ),
        pytest.param(
            scores.replay_fallback_backtest,
            scores_sql.FALLBACK_BACKTEST,
            id="running totals",
        ),
    ],
)
def test_shuffle_output_loss_does_not_change_results(
    spark, medium_dir, configured, query, sql
):
    with configured(
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), losing_shuffle_output(spark):
        result = query(spark, medium_dir).toArrow()
    assert_same_rows(result, run_sql(sql, medium_dir))
