"""End-to-end CLI tests, from input files to prediction files."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast import cli
from starcast.jobs.predict import run_hybrid, run_model
from starcast.jobs.publish import publish_scores
from starcast.models.splitting import TreeSettings
from starcast.operators.features import Profiles
from starcast.plans import files_sql
from starcast.sources.predictions import HEADER
from starcast.sources.tables import read_table, create_local_dataframe
from tests.compare import run_sql
from tests.helpers import rows_to_dict, get_physical_plan, read_part_files

FILES = {
    "rating_lines": "train.csv",
    "pair_lines": "pairs.csv",
    "user_lines": "user.json",
    "business_lines": "business.json",
}


@pytest.fixture(scope="module")
def folder(medium_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for table, filename in FILES.items():
        lines = (
            pq.read_table(f"{medium_dir}/{table}.parquet")
            .sort_by("seq")["line"]
            .to_pylist()
        )
        (input_dir / filename).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return input_dir


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def read_output_rows(output_dir):
    parts = read_part_files(output_dir)
    assert {part[0] for part in parts} == {HEADER}
    return [tuple(line.split(",")) for part in parts for line in part[1:]]


def test_item_cf_then_evaluate(spark, run, tmp_path, capsys):
    # The rating "lots" is deliberately invalid and should be rejected.
    (tmp_path / "r.csv").write_text(
        "u,b,s\nann,inn,2\nann,inn,5\nann,pub,4\nbob,inn,lots\nu,b,s\n"
    )
    (tmp_path / "p.csv").write_text("u,b,s\nann,inn,4.5\nbob,inn,1.5\nbob,inn\n")
    run("item-cf", tmp_path / "r.csv", tmp_path / "p.csv", tmp_path / "out")
    assert sorted(read_output_rows(tmp_path / "out")) == [
        ("ann", "inn", "4.5"),
        ("bob", "inn", "3.5"),
    ]
    (rejected_row,) = spark.read.parquet(str(tmp_path / "out.rejected")).collect()
    assert tuple(rejected_row) == (
        str(tmp_path / "r.csv"),
        5,
        "bob,inn,lots",
        "bad_stars",
    )

    run("evaluate", tmp_path / "out", tmp_path / "p.csv")
    assert str(math.sqrt(2)) in capsys.readouterr().out


def test_model_predicts_each_pair_in_input_order_and_beats_baseline(
    run, folder, medium_dir, tmp_path
):
    run("model", folder, folder / "pairs.csv", tmp_path / "out")
    rows = read_output_rows(tmp_path / "out")
    pairs = run_sql(
        f"FROM ({files_sql.PARSED_PAIRS}) WHERE status = 'ok' ORDER BY seq", medium_dir
    ).to_pandas()
    assert [row[:2] for row in rows] == list(zip(pairs.user_id, pairs.business_id))
    mean = run_sql(files_sql.PARSED_RATINGS, medium_dir).to_pandas().stars.mean()
    errors = pairs.stars - [float(row[2]) for row in rows]
    assert np.sqrt((errors**2).mean()) < 0.9 * np.sqrt(
        ((pairs.stars - mean) ** 2).mean()
    )

    run("train", folder, tmp_path / "model")
    run(
        "score",
        tmp_path / "model",
        folder,
        folder / "pairs.csv",
        tmp_path / "out",
        "--ratings-name",
        "absent.csv",
    )
    rescored_rows = read_output_rows(tmp_path / "out")
    assert [float(row[2]) for row in rescored_rows] == pytest.approx(
        [float(row[2]) for row in rows]
    )


def test_refuses_to_overwrite_input_with_output(run, tmp_path):
    (tmp_path / "part-00000").write_text("u,b,s\nann,inn,2\n")
    with pytest.raises(ValueError, match="would replace the input"):
        run("item-cf", tmp_path, tmp_path, f"{tmp_path}/")


def test_publish_drops_retired_predictors_and_quarantines_unwritable_rows(
    spark, tmp_path, configured
):
    def publish(*rows):
        schema = "predictor string, user_id string, business_id string, score double"
        return publish_scores(
            create_local_dataframe(spark, rows, schema), str(tmp_path / "out")
        )

    with configured({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish(("retired", "u", "b", 2.0))
        published_df = publish(
            ("new", "u", "b", 7.0), ("new", "u,v", "b", 1.0), ("", "u", "b", 1.0)
        )
    assert rows_to_dict(published_df, 3) == {("new", "u", "b"): 5.0}
    assert read_part_files(tmp_path / "out" / "predictor=new") == [[HEADER, "u,b,5.0"]]
    rejected_df = spark.read.parquet(str(tmp_path / "out.rejected")).select(
        "predictor", "reason"
    )
    assert rows_to_dict(rejected_df, 1) == {
        "new": "unwritable_id",
        "": "empty_predictor",
    }


@pytest.mark.parametrize("job", [run_hybrid, run_model])
def test_fitting_and_scoring_reuse_deduplicated_profiles(
    spark, folder, tmp_path, monkeypatch, job
):
    attached_profiles = []
    original_attach = Profiles.attach
    monkeypatch.setattr(
        Profiles,
        "attach",
        lambda self, *args: attached_profiles.append(self)
        or original_attach(self, *args),
    )
    job(
        spark,
        str(folder),
        str(folder / "pairs.csv"),
        str(tmp_path / "out"),
        settings=TreeSettings(n_trees=1),
    )
    assert len(attached_profiles) == 2
    assert not any(
        "max_by" in get_physical_plan(df)
        for profiles in attached_profiles
        for df in (profiles.users, profiles.businesses)
    )
