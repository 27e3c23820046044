"""Erasure removes closed accounts from every file and leaves all other data unchanged."""

import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest

from starcast.jobs.erasure import PERSONAL_TABLES, PersonalDataStore
from starcast.operators.ratings import business_means
from starcast.sources.filesystem import ManagedFolder
from starcast.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return {name: read_table(spark, odd_dir, name) for name in PERSONAL_TABLES}


@pytest.fixture(scope="module")
def profiles(spark, odd_dir):
    """User profiles with a third of the users removed to simulate closed accounts."""
    return read_table(spark, odd_dir, "user_profiles").filter(
        "user_id IS NULL OR xxhash64(user_id) % 3 != 0"
    )


@pytest.fixture(scope="module")
def staying(profiles):
    return {None, *(row.user_id for row in profiles.collect())}


@pytest.fixture
def data(spark, tables, tmp_path):
    data_store = PersonalDataStore(spark, str(tmp_path))
    data_store.store(tables)
    return data_store


def read_user_ids_from_files(base_dir):
    files = [
        file
        for name in PERSONAL_TABLES
        for file in (base_dir / name).rglob("*.parquet")
    ]
    return {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }


def assert_users_erased(data_store, tables, retained_user_ids):
    for name, table in data_store.copies.items():
        original_rows = tables[name].collect()
        retained_rows = [
            row for row in original_rows if row.user_id in retained_user_ids
        ]
        assert Counter(map(repr, table.read().collect())) == Counter(
            map(repr, retained_rows)
        )
        assert (
            data_store.n_erased()[name] == len(original_rows) - len(retained_rows) > 0
        )
    assert_same_rows(
        data_store.means.read(), business_means(data_store.copies["ratings"].read())
    )


def test_erasure_removes_only_closed_accounts_and_is_idempotent(
    data, tables, profiles, staying, tmp_path
):
    n_businesses = data.means.read().count()
    assert data.erase_closed_accounts(profiles) == []
    assert_users_erased(data, tables, staying)
    assert (
        read_user_ids_from_files(tmp_path) <= staying
        and data.means.read().count() < n_businesses
    )
    files = sorted(tmp_path.rglob("*"))
    assert (
        data.erase_closed_accounts(profiles) == []
        and sorted(tmp_path.rglob("*")) == files
    )


@pytest.mark.parametrize("step", ["_publish", "forget_earlier_versions"])
def test_interrupted_erasure_can_be_retried(
    spark, data, tables, profiles, staying, tmp_path, monkeypatch, step
):
    monkeypatch.setattr(data.copies["ratings"], step, lambda *_: sys.exit())
    with pytest.raises(SystemExit):
        data.erase_closed_accounts(profiles)
    assert all(table.read().count() for table in (*data.copies.values(), data.means))

    reopened_store = PersonalDataStore(spark, str(tmp_path))
    assert reopened_store.erase_closed_accounts(profiles) == []
    assert_users_erased(reopened_store, tables, staying)
    assert read_user_ids_from_files(tmp_path) <= staying


def test_stale_folders_from_previous_run_are_reported_but_not_deleted(
    data, profiles, tmp_path, monkeypatch
):
    stale_folders = {
        folder
        for name in PERSONAL_TABLES
        for folder in (tmp_path / name / "data").iterdir()
    }
    monkeypatch.setattr(ManagedFolder, "_made", {})
    with pytest.warns(UserWarning, match="to finish the erasure"):
        assert set(data.erase_closed_accounts(profiles)) == set(map(str, stale_folders))
    assert all(folder.exists() for folder in stale_folders)
