"""Find businesses with similar sets of raters, using a set-similarity join with prefix filtering.

Under a global ordering of users, two sets with enough overlap must share a user in their prefixes
(Xiao et al., 2008). Users are ordered by ascending history length, so the most active users, who would
otherwise generate the most candidate pairs, generate the fewest. The filters produce no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from starcast.operators.matrix import RatingMatrix
from starcast.operators.similarity import (
    INDEX_KEYS,
    build_probe_pairs,
    probed_co_ratings,
)
from starcast.operators.skew import running_totals
from starcast.schemas import BUSINESS

# Prevents floating-point error from rejecting pairs that meet a bound exactly.
_TOLERANCE_FACTOR = 1 - 1e-12


def overlapping_businesses(
    matrix: RatingMatrix, min_jaccard: float = 0.3, min_raters: int = 5
) -> DataFrame:
    """Return ``business_id, neighbor_id, n_common, jaccard`` for pairs whose rater sets meet ``min_jaccard``."""
    cells = matrix.cells.filter((col("raters") >= min_raters) & (col("history") > 1))
    co_ratings_df = probed_co_ratings(
        matrix,
        cells,
        build_probe_pairs(
            _find_candidate_pairs(matrix, cells, min_jaccard * _TOLERANCE_FACTOR)
        ),
    )
    overlaps = matrix.with_ends(
        co_ratings_df.groupBy("pair").agg(count("*").alias("n_common"))
    )
    rater_counts = matrix.businesses.select("item", BUSINESS, "raters")
    with_counts = overlaps.join(rater_counts, "item").join(
        rater_counts.toDF("neighbor", "neighbor_id", "neighbor_raters"), "neighbor"
    )
    similarities = with_counts.selectExpr(
        *INDEX_KEYS,
        "n_common",
        "n_common / (raters + neighbor_raters - n_common) AS jaccard"
    )
    return similarities.filter(col("jaccard") >= min_jaccard)


def _find_candidate_pairs(
    matrix: RatingMatrix, cells: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs that pass the prefix, size and positional filters, with ``item`` as the less-rated business.

    ``behind`` is the number of a business's raters that follow the current one in the global ordering.
    Once a shared rater is found, it is an upper bound on any additional overlap.
    """

    def min_overlap(size: Column, neighbor_size: Column) -> Column:
        return (size + neighbor_size) * threshold / (1 + threshold)

    with_sort_key = cells.select(
        "user", "item", "history", "raters", (-col("history")).alias("place")
    )
    with_positions = running_totals(
        with_sort_key, ["item"], ["place", "user"], {"behind": lit(1)}
    )
    size = col("raters")
    neighbor_size = col("neighbor_raters")
    smaller_set_prefixes = with_positions.filter(
        col("behind") + 1 >= min_overlap(size, size)
    )
    larger_set_prefixes = with_positions.filter(col("behind") + 1 >= size * threshold)

    is_smaller = (size < neighbor_size) | (
        (size == neighbor_size) & (col("item") < col("neighbor"))
    )
    prefix_matches = matrix.against_history(
        smaller_set_prefixes, larger_set_prefixes
    ).filter(is_smaller & (size >= neighbor_size * threshold))
    max_overlap = count("*") + F.min(least("behind", "neighbor_behind"))
    overlap_bounds = prefix_matches.groupBy(
        "item", "neighbor", size, neighbor_size
    ).agg(max_overlap.alias("at_most"))
    return overlap_bounds.filter(col("at_most") >= min_overlap(size, neighbor_size))
