"""Feature drift between training and scoring data, measured by the population stability index (PSI)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    collect_list,
    isnull,
    ln,
    when,
    zeroifnull,
)

from starcast.operators.features import unpivot_features
from starcast.operators.skew import running_totals
from starcast.sources.scratch import materialize


def feature_drift(
    training: DataFrame, scoring: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Return both datasets' row counts and shares per feature and ``bin``, with the feature's overall ``psi``.

    Bin edges are the exact quantiles of the training values, and bin -1 holds the nulls. The counts of every
    observed bin are smoothed by adding 0.5, so no share is 0. Values are aggregated before they are sorted,
    and the quantiles come from running totals, so no single task processes a whole feature.
    """
    value_counts = unpivot_features(training).selectExpr(
        "*", "1 AS n_train", "0 AS n_scoring"
    )
    value_counts = value_counts.union(
        unpivot_features(scoring).selectExpr("*", "0", "1")
    )
    count_sums = [F.sum(name).alias(name) for name in ("n_train", "n_scoring")]
    value_counts = materialize(
        value_counts.groupBy("feature", "value").agg(*count_sums), "values"
    )

    # Both broadcast tables have only one row per feature.
    train_counts = value_counts.filter("value IS NOT NULL AND n_train > 0")
    totals = broadcast(train_counts.groupBy("feature").agg(F.sum("n_train").alias("n")))
    cumulative = running_totals(
        train_counts, ["feature"], ["value"], {"below": col("n_train")}
    ).join(totals, "feature")
    is_bin_edge = f"least((below + n_train) * {n_bins} div n, {n_bins - 1}) > below * {n_bins} div n"
    edges = (
        cumulative.filter(is_bin_edge)
        .groupBy("feature")
        .agg(collect_list("value").alias("edges"))
    )

    n_edges_below = zeroifnull(
        array_size(F.filter("edges", lambda edge: edge < col("value")))
    )
    bin_index = when(isnull("value"), -1).otherwise(n_edges_below).alias("bin")
    bins = (
        value_counts.join(broadcast(edges), "feature", "left")
        .groupBy("feature", bin_index)
        .agg(*count_sums)
    )

    def sum_over_bins(term: Column) -> Column:
        return F.sum(term).over(Window.partitionBy("feature"))

    smoothed_counts = {
        f"{dataset}_share": col(f"n_{dataset}") + 0.5
        for dataset in ("train", "scoring")
    }
    shares = bins.withColumns(
        {name: count / sum_over_bins(count) for name, count in smoothed_counts.items()}
    )
    expected = col("train_share")
    actual = col("scoring_share")
    return shares.withColumn(
        "psi", sum_over_bins((actual - expected) * ln(actual / expected))
    )
