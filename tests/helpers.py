"""Helpers for creating test DataFrames and inspecting results."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from starcast.schemas import RATINGS_SCHEMA
from starcast.sources.tables import create_local_dataframe


def create_numbered_df(
    spark: SparkSession, rows, schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with a 1-based row number as the first column."""
    return create_local_dataframe(
        spark, [(seq, *row) for seq, row in enumerate(rows, start=1)], schema
    )


def rows_to_dict(df: DataFrame, n_keys: int = 2) -> dict:
    """Collect ``df`` into a dict mapping the first ``n_keys`` columns to the rest, unwrapping 1-tuples."""

    def unwrap_singleton(values: tuple):
        return values[0] if len(values) == 1 else values

    rows = df.collect()
    result = {
        unwrap_singleton(row[:n_keys]): unwrap_singleton(row[n_keys:]) for row in rows
    }
    assert len(result) == len(rows), "a key comes twice"
    return result


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action on ``df``, it includes the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_part_files(directory) -> list[list[str]]:
    """Return the lines of each part file, ordered by file name."""
    return [
        part.read_text(encoding="utf-8").split("\n")[:-1]
        for part in sorted(Path(directory).glob("part-*"))
    ]
