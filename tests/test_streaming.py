"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts.

Each input stream arrives as three files of out-of-order rows. After the job processes the first file,
its commit log entry is deleted to simulate a crash just before the checkpoint commit. The job is then
restarted to process the remaining files.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starcast.models.boosting import RatingModel
from starcast.models.hybrid import Blender, cf_scores
from starcast.operators.ratings import project_pairs
from starcast.plans import inputs_sql, neighborhood_sql
from starcast.plans import streams_sql as sql
from starcast.plans.inputs import load_profiles, load_rating_matrix
from starcast.schemas import TABLE_SCHEMAS
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import read_table
from starcast.streaming import monitoring, scoring
from starcast.streaming import ratings as rating_jobs
from starcast.streaming.runner import read_parquet_stream
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def ratings(spark, odd_dir):
    return read_table(spark, odd_dir, "ratings")


@pytest.fixture
def interrupted(spark, odd_dir, tmp_path, folder, configured):
    """Provide a runner that streams the named tables through a job, simulates a crash and returns the final output."""

    def write_input_files(table_names, part_no):
        for name in table_names:
            table = pq.read_table(f"{odd_dir}/{name}.parquet")
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                table.take(list(range(part_no, table.num_rows, 3))),
                tmp_path / name / f"{part_no}.parquet",
            )

    def run(make_job, *table_names):
        def process_available():
            streams = [
                read_parquet_stream(
                    spark, str(tmp_path / name), TABLE_SCHEMAS[name], files_per_batch=1
                )
                for name in table_names
            ]
            with configured({"spark.sql.shuffle.partitions": "2"}):
                return make_job(*streams).catch_up()

        write_input_files(table_names, 0)
        process_available()
        commit_files = list(Path(folder, "progress").glob("**/commits/0"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
            commit_file.with_name(".0.crc").unlink()
        write_input_files(table_names, 1)
        write_input_files(table_names, 2)
        return process_available()

    return run


def test_ingest(spark, interrupted, folder, odd_dir):
    result_df = interrupted(
        lambda events: rating_jobs.ingest_ratings(events, folder), "rating_events"
    )
    assert_same_rows(result_df, run_sql(sql.INGESTED_EVENTS, odd_dir))
    assert Path(folder, "table", "event_day=1969-12-31").is_dir()
    invalid_events = run_sql(
        f"FROM rating_events WHERE ({inputs_sql.IS_VALID_RATING}) IS NOT TRUE", odd_dir
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine").drop("reason"), invalid_events
    )


def test_latest_ratings(interrupted, folder, odd_dir):
    result_df = interrupted(
        lambda events: rating_jobs.track_latest_ratings(events, folder), "rating_events"
    )
    assert_same_rows(result_df, run_sql(sql.LATEST_EVENTS, odd_dir))


@pytest.mark.parametrize(
    ("track", "expected"),
    [
        pytest.param(
            rating_jobs.track_business_means,
            sql.CURRENT_BUSINESS_MEANS,
            id="business means",
        ),
        pytest.param(
            rating_jobs.track_cold_start_exits,
            sql.COLD_START_EXITS,
            id="cold start exits",
        ),
    ],
)
def test_jobs_bootstrapped_from_stored_ratings(
    interrupted, ratings, folder, odd_dir, track, expected
):
    result_df = interrupted(
        lambda events: track(events, ratings, folder), "rating_events"
    )
    assert_same_rows(result_df, run_sql(expected, odd_dir))


def test_business_trends(spark, interrupted, folder, odd_dir):
    profiles = read_table(spark, odd_dir, "business_profiles")
    result_df = interrupted(
        lambda events: monitoring.track_business_trends(events, profiles, folder),
        "rating_events",
    )
    assert_same_rows(result_df, run_sql(sql.BUSINESS_TRENDS, odd_dir))


def test_live_accuracy(interrupted, folder, odd_dir):
    result_df = interrupted(
        lambda *streams: monitoring.track_live_accuracy(*streams, folder),
        "served_scores",
        "rating_events",
    )
    assert_same_rows(result_df, run_sql(sql.LIVE_ACCURACY, odd_dir))


def test_item_cf_scoring(spark, interrupted, folder, odd_dir):
    matrix = load_rating_matrix(spark, odd_dir)
    result_df = interrupted(
        lambda requests: scoring.score_item_cf(requests, matrix, folder), "requests"
    )
    assert_same_rows(result_df, run_sql(sql.SCORED_REQUESTS, odd_dir))
    quarantine_df = StoredTable(spark, f"{folder}/quarantine").read()
    assert_same_rows(
        quarantine_df.drop("reason"),
        run_sql(f"FROM requests WHERE NOT ({inputs_sql.HAS_IDS})", odd_dir),
    )


def test_state_is_stored_only_for_cold_start_ids(spark, ratings, odd_dir, folder):
    events = read_parquet_stream(
        spark, f"{odd_dir}/rating_events.parquet", TABLE_SCHEMAS["rating_events"]
    )
    exits = rating_jobs.track_cold_start_exits(events, ratings, folder).catch_up()
    assert StoredTable(spark, f"{folder}/partners").read().count() == sum(
        row.n_rated for row in exits.collect()
    )
    assert not Path(folder, "progress", "state").exists()


def test_hybrid_scoring_matches_batch_predictor(
    spark, interrupted, ratings, folder, odd_dir, tmp_path
):
    matrix = load_rating_matrix(spark, odd_dir)
    profiles = load_profiles(spark, odd_dir)
    model_path = str(tmp_path / "model")
    model = RatingModel.fit(ratings, profiles)
    model.save(model_path)
    result_df = interrupted(
        lambda stream: scoring.score_hybrid(
            stream, matrix, model_path, profiles, folder
        ),
        "requests",
    )
    requests = project_pairs(read_table(spark, odd_dir, "requests"))
    expected = Blender(model, profiles).answer(requests, cf_scores(matrix, requests))
    assert_same_rows(result_df, expected.drop("source"))


def test_job_stays_active_with_processing_time_trigger(spark, odd_dir, folder):
    events = read_parquet_stream(
        spark, f"{odd_dir}/rating_events.parquet", TABLE_SCHEMAS["rating_events"]
    )
    job = rating_jobs.track_latest_ratings(events, folder)
    (query,) = job.follow("1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and "rocksdb" in query.lastProgress.json
        assert_same_rows(job.read(), run_sql(sql.LATEST_EVENTS, odd_dir))
    finally:
        query.stop()
