"""Approximate distinct rater counts per business, using HyperLogLog sketches that can be stored and merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from starcast.functions.numbers import total
from starcast.operators.ratings import filter_valid_ratings
from starcast.operators.skew import union_all
from starcast.schemas import BUSINESS, USER

# 2**13 registers: at most 8 KiB per sketch, with a standard error of about 1.1%.
REGISTER_BITS = 13


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Return ``business_id, sketch`` rows. User IDs are hashed first because the sketch ignores empty strings."""
    sketch = hll_sketch_agg(xxhash64(USER), REGISTER_BITS)
    return filter_valid_ratings(ratings).groupBy(BUSINESS).agg(sketch.alias("sketch"))


def estimate_raters(sketches: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct raters per business: ``<name>_raters`` per sketch table and ``all_raters`` for their union."""
    all_sketches = union_all(
        df.withColumn("origin", lit(name)) for name, df in sketches.items()
    )
    source_estimates = [
        total(when(col("origin") == name, hll_sketch_estimate("sketch"))).alias(
            f"{name}_raters"
        )
        for name in sketches
    ]
    union_estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("all_raters")
    return all_sketches.groupBy(BUSINESS).agg(*source_estimates, union_estimate)
