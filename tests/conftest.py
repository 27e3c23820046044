"""Shared fixtures for the Spark session and test data directories."""

import os
import re
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starcast.models.boosting import TrainingSet
from starcast.models.splitting import TreeSettings
from starcast.models.tree_growth import GrowthLimits
from starcast.operators.features import FEATURES
from starcast.session import build_session
from tests import odd_rows

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.excludedPatterns": "SparkListenerTaskStart,SparkListenerTaskEnd,SparkListenerJobStart",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a non-UTC zone with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("starcast-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def shared_fits():
    """Cache fitted tree models by training data and settings, since many queries use the same model."""
    original_fit, model_cache = TrainingSet.fit, {}

    @wraps(original_fit)
    def cached_fit(training_set, settings=TreeSettings(), limits=GrowthLimits()):
        points = frozenset(
            training_set.points.select(
                *FEATURES, F.round("label", 12), "weight"
            ).collect()
        )
        cache_key = points, settings, limits
        if cache_key not in model_cache:
            model_cache[cache_key] = original_fit(training_set, settings, limits)
        return model_cache[cache_key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TrainingSet, "fit", cached_fit)
        yield


@pytest.fixture(scope="session")
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(settings):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def without_slow_paths(spark):
    """Return a context manager that fails if any plan run inside it uses a cross join or scalar Python UDF.

    Plans are read from the Spark event log, so intermediate tables and micro-batches are also checked.
    """
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    @contextmanager
    def assert_no_slow_nodes():
        wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
        wait_for_events(60_000)
        with log_path.open("rb") as event_log:
            event_log.seek(0, os.SEEK_END)
            yield
            wait_for_events(60_000)
            plan_nodes = {
                name.decode()
                for name in re.findall(rb'"nodeName":"(\w+)', event_log.read())
            }
        slow_nodes = [
            name
            for name in plan_nodes
            if re.search("CartesianProduct|NestedLoopJoin|EvalPython", name)
        ]
        assert plan_nodes and not slow_nodes, f"slow plan nodes: {slow_nodes}"

    return assert_no_slow_nodes


@pytest.fixture(scope="session")
def shuffled_rows(spark):
    """Return a context manager that captures shuffle write metrics for each stage run inside it.

    The yielded list is populated on exit with record counts, or byte counts if ``unit`` is ``bytes``.
    """
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")

    @contextmanager
    def capture_shuffle_writes(unit="records"):
        wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
        counts = []
        wait_for_events(60_000)
        with log_path.open("rb") as event_log:
            event_log.seek(0, os.SEEK_END)
            yield counts
            wait_for_events(60_000)
            metric_pattern = rf'shuffle\.write\.{unit}Written","Value":(\d+)'.encode()
            counts.extend(map(int, re.findall(metric_pattern, event_log.read())))

    return capture_shuffle_writes


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return a data directory with enough ratings to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """Return a directory of the small tables plus the edge cases from ``odd_rows``, in random row order."""
    return odd_rows.write_tables_with_edge_cases(
        small_dir, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return odd_rows.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))
