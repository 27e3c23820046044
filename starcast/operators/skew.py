"""Joins, rankings and running totals that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starcast.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33

# The default of ``spark.sql.optimizer.windowGroupLimitThreshold``.
WINDOW_GROUP_LIMIT_THRESHOLD = 1000

# Cheap one-to-one transforms of a join key, by data type.
_KEY_IMAGES = {"string": "binary({})", "int": "~{}", "bigint": "~{}"}


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the table if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle, which is not the case after
    an aggregation on the join key. Joining on a one-to-one transform of the key forces that shuffle.
    """
    aliases = {key: f"_{key}" for key in ([on] if isinstance(on, str) else on)}
    dtypes = dict(table.dtypes)

    def encode_key(name: str, key: str) -> str:
        return _KEY_IMAGES.get(dtypes[key], "array({})").format(name)

    condition = expr(
        " AND ".join(
            f"{encode_key(key, key)} = {encode_key(alias, key)}"
            for key, alias in aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the row with the highest ``seq`` for each key, including nulls.

    Uses an aggregation rather than a window, so duplicates are combined map-side before the shuffle.
    """
    return rows.groupBy(*keys).agg(
        *(max_by(name, "seq").alias(name) for name in value_cols)
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    small_groups: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    For ``k`` up to ``WINDOW_GROUP_LIMIT_THRESHOLD``, Spark limits each group to ``k`` rows per task before
    the shuffle, so no task receives an entire skewed group. This costs an extra sort. Set ``small_groups``
    to skip it: the filter is then written as a subtraction, which Spark does not recognise as a limit.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(
        f"rank - {k} <= 0" if small_groups else f"rank <= {k}"
    )


def numbered(
    rows: DataFrame, name: str, order: Sequence[Column | str] = ()
) -> tuple[DataFrame, int]:
    """Add a contiguous 0-based row index, sorted by ``order`` if given. Return the result and its row count.

    Rows are indexed within each partition, and only the partition sizes are collected to the driver.
    """
    ordered = rows.orderBy(*order) if order else rows
    indexed = materialize(
        ordered.withColumn(name, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id)
    return (
        indexed.withColumn(name, offset + col(name).bitwiseAND(2**_ROW_BITS - 1)),
        offsets[-1],
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, excluding the current row, for each entry of ``totals``.

    Keys must not be null, and ties in ``order`` are broken arbitrarily. A plain window would process
    a whole group in one task. Instead, rows are range-partitioned evenly, and a group that spans
    partitions is offset by its sum over the preceding partitions.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "sliced")
    partition_keys = ["_slice", *keys]
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    offset_cols = {name: f"_carry_{name}" for name in totals}
    # Only a partition's first and last group can span partitions, so both broadcasts have at most two rows for each.
    bounds = partitioned.groupBy("_slice").agg(
        array(F.min(struct(*keys)), F.max(struct(*keys))).alias("ends")
    )
    offsets = (
        partitioned.join(
            broadcast(bounds.select("_slice", inline("ends"))),
            partition_keys,
            "left_semi",
        )
        .groupBy(partition_keys)
        .agg(*(F.sum(value).alias(offset_cols[name]) for name, value in totals.items()))
        .withColumns(
            {
                column: F.sum(column).over(preceding_partitions)
                for column in offset_cols.values()
            }
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    cumulative_sums = {
        name: zeroifnull(F.sum(value).over(preceding_rows))
        + zeroifnull(offset_cols[name])
        for name, value in totals.items()
    }
    with_offsets = partitioned.join(broadcast(offsets), partition_keys, "left")
    return with_offsets.withColumns(cumulative_sums).select(*rows.columns, *totals)


def collect_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    array_cols: Mapping[str, str],
    count: str,
    block_size: int,
) -> DataFrame:
    """Collect each group's rows into blocks of at most ``block_size``, with a 0-based ``block_no``.

    ``array_cols`` maps each input column to its output array. The first column is the sort key and must be
    unique within a group. The ``count`` column holds the group's total row count. Only groups that need multiple
    blocks are fully sorted, using range partitioning. The input is scanned up to four times.
    """
    rows = rows.select(*keys, *array_cols)
    large_groups = materialize(
        rows.groupBy(*keys)
        .agg(F.count("*").alias(count))
        .filter(col(count) > block_size),
        "sizes",
    )
    indexed = lookup(rows, large_groups, keys).withColumn(
        "position", lit(0).cast("long")
    )
    if not large_groups.isEmpty():
        large_group_rows = indexed.filter(isnotnull(count)).drop("position")
        reindexed = running_totals(
            large_group_rows, keys, list(array_cols)[:1], {"position": lit(1)}
        )
        indexed = indexed.filter(isnull(count)).unionByName(reindexed)
    blocks = indexed.groupBy(
        *keys, expr(f"position div {block_size}").alias("block_no")
    ).agg(
        sort_array(collect_list(struct(*array_cols))).alias("entries"),
        coalesce(F.max(count), F.count("*")).alias(count),
    )
    arrays = (col("entries")[column].alias(name) for column, name in array_cols.items())
    return blocks.select(*keys, "block_no", *arrays, count)


def concat_blocks(blocks: DataFrame) -> DataFrame:
    """Concatenate the blocks from ``collect_blocks`` into one row per group.

    Each group's arrays must be built in a single task, but that task only concatenates presorted blocks.
    """
    keys = blocks.columns[: blocks.columns.index("block_no")]
    *array_cols, count = blocks.columns[len(keys) + 1 :]
    grouped = blocks.groupBy(*keys, count).agg(
        sort_array(collect_list(struct("block_no", *array_cols))).alias("all")
    )
    return grouped.select(
        *keys, *(flatten(col("all")[name]).alias(name) for name in array_cols), count
    )
