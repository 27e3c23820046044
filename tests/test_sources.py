"""Tests for text files, stored tables and scratch space. All malformed lines are synthetic test data."""

import gzip
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, rand

from starcast.schemas import LINES_SCHEMA
from starcast.session import run_concurrently
from starcast.sources import stored_table
from starcast.sources.predictions import HEADER, read_predictions, write_predictions
from starcast.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from starcast.sources.stored_table import StoredTable
from starcast.sources.tables import create_local_dataframe
from tests.helpers import rows_to_dict, create_numbered_df, read_part_files
from tests.odd_rows import IDS

PREDICTIONS_SCHEMA = "seq bigint, user_id string, business_id string, prediction double"


def create_lines_df(spark, lines):
    return create_numbered_df(spark, [(line,) for line in lines], LINES_SCHEMA)


class TestPredictionsFiles:
    def test_part_files_include_header_and_preserve_order(
        self, spark, tmp_path, configured
    ):
        rows = [(f' "u{n}', "b ", n / 7) for n in range(1, 200)]
        with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            write_predictions(
                create_numbered_df(spark, rows, PREDICTIONS_SCHEMA).repartition(4),
                str(tmp_path),
            )
        parts = read_part_files(tmp_path)
        assert len(parts) > 1 and {part[0] for part in parts} == {HEADER}
        assert [line for part in parts for line in part[1:]] == [
            f"{u},{b},{score!r}" for u, b, score in rows
        ]

    def test_single_file_with_escaped_ids_is_splittable(
        self, spark, tmp_path, configured
    ):
        ids = [*IDS, "%", "%0A", "%250A", "100%,"]
        rows = [(user, business, 0.1 + 0.2) for user in ids for business in ids]
        write_predictions(
            create_numbered_df(spark, rows, PREDICTIONS_SCHEMA),
            str(tmp_path),
            escaped=True,
        )
        with configured({"spark.sql.files.maxPartitionBytes": "500"}):
            loaded_df = read_predictions(spark, str(tmp_path), escaped=True).drop(
                "predictor"
            )
            assert (
                len(loaded_df.inputFiles()) == 1
                and loaded_df.rdd.getNumPartitions() > 10
            )
            assert sorted(map(tuple, loaded_df.collect())) == sorted(rows)

    def test_overwrites_previous_output_but_not_unrelated_files(self, spark, tmp_path):
        for user in ("first", "second"):
            write_predictions(
                create_numbered_df(spark, [(user, "b", 1.0)], PREDICTIONS_SCHEMA),
                str(tmp_path),
            )
        assert read_part_files(tmp_path) == [[HEADER, "second,b,1.0"]]
        (tmp_path / "train.csv").write_text("precious")
        with pytest.raises(FileExistsError, match="train.csv"):
            write_predictions(
                create_numbered_df(spark, [], PREDICTIONS_SCHEMA), str(tmp_path)
            )
        assert (tmp_path / "train.csv").read_text() == "precious"


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), n_buckets=1)
        table.overwrite(self.rows(spark, a=1, b=2), ["key"])
        return table

    @staticmethod
    def rows(spark, **values):
        return create_local_dataframe(spark, values.items(), "key string, value int")

    def test_writes_apply_in_order_and_old_versions_remain_readable(self, spark, table):
        table.upsert(self.rows(spark, b=None, c=3), deletes=self.rows(spark, a=0))
        table.upsert(self.rows(spark, a=4), deletes=self.rows(spark, c=0))
        table.append(self.rows(spark, c=5))
        assert rows_to_dict(table.read(), 1) == {"a": 4, "b": None, "c": 5}
        assert rows_to_dict(table.read(before=2), 1) == {"b": None, "c": 3}

    def test_ignores_replayed_version(self, spark, table):
        table.append(self.rows(spark, c=3), version=1)
        table.append(self.rows(spark, c=3), version=1)
        table.upsert(self.rows(spark, a=9), version=1)
        assert rows_to_dict(table.read(), 1) == {"a": 1, "b": 2, "c": 3}

    def test_rejects_out_of_order_version(self, spark, table):
        with pytest.raises(ValueError, match="cannot take version 2"):
            table.append(self.rows(spark, c=3), version=2)

    def test_small_upserts_read_and_rewrite_only_latest_parts_of_affected_bucket(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "MAX_PARTS", 3)
        table = StoredTable(spark, str(tmp_path), n_buckets=8)
        table.overwrite(
            spark.range(40_000).selectExpr("string(id) AS key", "int(id) AS value"),
            ["key"],
        )
        base_files = set(table.read().inputFiles())
        for value in range(5):
            table.upsert(self.rows(spark, **{"7": value}))
        matched_df = table.matching(self.rows(spark, **{"7": 0}).select("key"))
        files = set(table.read().inputFiles())
        assert matched_df.collect() == [("7", 4)] and table.read().count() == 40_000
        assert base_files < files and len(files - base_files) <= 2
        assert (
            len(
                {
                    Path(file).parent.name
                    for file in [*matched_df.inputFiles(), *(files - base_files)]
                }
            )
            == 1
        )

    def test_point_lookups_scan_small_fraction_of_large_table(
        self, spark, tmp_path, configured
    ):
        def create_df(step):
            return spark.range(0, 9_000_000, step).selectExpr(
                "md5(string(id)) AS key", "id AS value"
            )

        def get_bytes_read():
            counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
            return sum(counter.getBytesRead() for counter in counters)

        table = StoredTable(spark, str(tmp_path), n_buckets=8)
        with configured({"spark.sql.shuffle.partitions": "24"}):
            table.overwrite(create_df(1), ["key"])
        with configured({"parquet.hadoop.vectored.io.enabled": "false"}):
            bytes_before = get_bytes_read()
            table.upsert(create_df(180_000).withColumn("value", -col("value")))
            matched_values = [
                row.value
                for row in table.matching(create_df(90_000).select("key")).collect()
            ]
            read_fraction = (get_bytes_read() - bytes_before) / sum(
                file.stat().st_size for file in tmp_path.rglob("*.parquet")
            )
        assert sorted(matched_values, key=abs) == [
            n * 90_000 * (-1) ** (n + 1) for n in range(100)
        ]
        assert 0.01 < read_fraction < 0.06

    def test_random_writes_match_reference_dict(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(stored_table, "MAX_PARTS", 2)
        table = StoredTable(spark, str(tmp_path), n_buckets=3)
        rng = random.Random(0)
        expected = {f"k{number}": number for number in range(9000)}
        table.overwrite(self.rows(spark, **expected), ["key"])
        for step in range(9):
            keys = [f"k{number}" for number in rng.sample(range(-4, 4), 4)]
            updates = {
                key: step
                for key in keys
                if (key not in expected if step % 3 == 0 else key in keys[:2])
            }
            if step % 3 == 0:
                table.append(self.rows(spark, **updates))
            else:
                table.upsert(
                    self.rows(spark, **updates),
                    deletes=self.rows(spark, **dict.fromkeys(keys[2:])),
                )
                expected = {
                    key: value for key, value in expected.items() if key not in keys
                }
            expected |= updates
            assert rows_to_dict(table.read(), 1) == expected

    def test_failed_write_leaves_table_unchanged(self, spark, table):
        failing_df = spark.range(0, 8, 1, 8).selectExpr(
            "string(id) AS key", "if(id < 7, 0, raise_error('lost')) AS value"
        )
        with pytest.raises(Exception, match="lost"):
            table.upsert(failing_df)
        assert rows_to_dict(table.read(), 1) == {"a": 1, "b": 2}

    def test_writer_deletes_only_its_own_superseded_directories(
        self, spark, table, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "KEPT_VERSIONS", 2)
        second_writer = StoredTable(spark, table.path)
        for value in range(4):
            second_writer.overwrite(self.rows(spark, a=value), ["key"])
        assert len(list((tmp_path / "data").iterdir())) == 3
        assert [rows_to_dict(table.read(before), 1) for before in (1, 4, None)] == [
            {"a": 1, "b": 2},
            {"a": 2},
            {"a": 3},
        ]

    def test_compacts_bucket_when_deltas_reach_base_size(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(stored_table, "MAX_PARTS", 3)
        for value in range(3):
            table.upsert(self.rows(spark, a=value), deletes=self.rows(spark, b=0))
        assert rows_to_dict(table.read(), 1) == {"a": 2}
        (file,) = table.read().inputFiles()
        assert spark.read.parquet(file).count() == 1


class TestScratch:
    def test_materialized_tables_persist_in_checkpoint_dir_until_scope_exits(
        self, spark
    ):
        with scratch_scope(spark):
            (df,) = run_concurrently(
                spark,
                lambda: materialize(spark.range(3).select(rand().alias("x")), "draws"),
            )
            assert df.collect() == df.collect()
            file = Path(urlparse(df.inputFiles()[0]).path)
            assert file.exists() and file.is_relative_to(
                spark.conf.get("spark.checkpoint.dir")
            )
        assert not file.exists()

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
