"""Erasing the users who no longer have a profile from stored tables, and from the business means."""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from starcast.operators.ratings import business_means, distinct_ids
from starcast.operators.skew import lookup
from starcast.schemas import BUSINESS, USER
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize, scratch_scope
from starcast.sources.stored_table import StoredTable

# Tables that contain user ids, mapped to their bucketing columns.
PERSONAL_TABLES = {
    "ratings": "seq",
    "requests": "seq",
    "rating_events": "event_id",
    "served_scores": "seq",
}


class PersonalDataStore:
    """Stores full ``copies`` of the ``PERSONAL_TABLES`` and per-business rating ``means`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.copies = {
            name: StoredTable(spark, f"{folder}/{name}") for name in PERSONAL_TABLES
        }
        self.means = StoredTable(spark, f"{folder}/business_means")

    def store(self, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables as is, including duplicate and invalid rows, along with the business means."""
        write_tasks = (
            partial(self.copies[name].overwrite, tables[name], [key])
            for name, key in PERSONAL_TABLES.items()
        )
        run_concurrently(
            self.spark,
            *write_tasks,
            lambda: self.means.overwrite(business_means(tables["ratings"]), [BUSINESS]),
        )

    def erase_closed_accounts(self, user_profiles: DataFrame) -> list[str]:
        """Delete rows whose non-null ``user_id`` has no matching profile, including from earlier table versions.

        The means are updated first, while the ratings still identify the affected businesses. Each table is updated
        in a single commit and only when needed, so an interrupted or completed erasure is safe to rerun.

        The library only deletes files written by the current run. Directories holding superseded rows from earlier
        runs are returned with a warning, and the caller must remove them to complete the erasure.
        """
        with scratch_scope(self.spark):
            active_users = materialize(
                user_profiles.select(USER).distinct(), "accounts"
            )
            self._correct_means(active_users)
            paths_per_table = run_concurrently(
                self.spark,
                *(
                    partial(self._erase_from, name, active_users)
                    for name in self.copies
                ),
            )
        if stale_paths := [path for paths in paths_per_table for path in paths]:
            warnings.warn(
                f"Remove these superseded folders to finish the erasure: {stale_paths}",
                stacklevel=2,
            )
        return stale_paths

    def n_erased(self) -> dict[str, int]:
        """Return the number of rows erased per table since it was stored. Counts are committed with the deletes."""
        return {
            name: table.notes().get("n_erased", 0)
            for name, table in self.copies.items()
        }

    def _correct_means(self, active_users: DataFrame) -> None:
        closed_df, retained_df = _split_by_closed_accounts(
            self.copies["ratings"].read(), active_users
        )
        affected_ids = materialize(distinct_ids(closed_df, BUSINESS), "ids")
        if not affected_ids.isEmpty():
            updated_means = materialize(
                business_means(
                    lookup(retained_df, affected_ids, BUSINESS, "left_semi")
                ),
                "means",
            )
            self.means.upsert(
                updated_means,
                deletes=affected_ids.join(updated_means, BUSINESS, "left_anti"),
            )

    def _erase_from(self, name: str, active_users: DataFrame) -> list[str]:
        table = self.copies[name]
        closed_df, retained_df = _split_by_closed_accounts(table.read(), active_users)
        if n_closed := closed_df.count():
            metadata = {"n_erased": table.notes().get("n_erased", 0) + n_closed}
            table.overwrite(retained_df, [PERSONAL_TABLES[name]], notes=metadata)
        return table.forget_earlier_versions()


def mean_changes(old_means: DataFrame, new_means: DataFrame) -> DataFrame:
    """Return the erased rater count for each business in ``old_means``, with its new means if any raters remain."""
    joined_df = (
        old_means.select(BUSINESS, col("n_raters").alias("n_before"))
        .join(new_means, BUSINESS, "left")
        .fillna({"n_raters": 0})
    )
    return joined_df.selectExpr(
        BUSINESS,
        "n_before - n_raters AS n_erased",
        "n_raters",
        "rater_mean",
        "distinct_mean",
    )


def _split_by_closed_accounts(
    df: DataFrame, active_users: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged_df = lookup(df, active_users.withColumn("has_profile", lit(True)), USER)
    is_closed = isnotnull(USER) & isnull("has_profile")
    return flagged_df.filter(is_closed).drop("has_profile"), flagged_df.filter(
        ~is_closed
    ).drop("has_profile")
