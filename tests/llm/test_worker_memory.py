"""Test that a reused Python worker does not retain memory from earlier tasks."""

import re
from pathlib import Path

import pyarrow as pa

from starcast.llm.frames import map_batches


def resident_mb():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


def test_task_releases_freed_memory_to_os(spark, monkeypatch):
    def allocate_arrays(batches):
        arrays = [pa.repeat(value, 1 << 18) for value in range(100)]
        yield {"mb": [resident_mb()], "n_arrays": [len(arrays)]}

    df = spark.range(1)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: list(func(iter(())))
    )
    (peak_usage,) = map_batches(df, allocate_arrays, "mb double, n_arrays long")
    assert resident_mb() < peak_usage["mb"][0].as_py() - 150
