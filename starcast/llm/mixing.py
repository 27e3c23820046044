"""Weighted mixing of data sources, with an exact token budget per source.

Each document gets a pseudorandom key by hashing its id. Prefix sums over each source in key order locate the
cutoff key at which its budget is exhausted. Only the cutoff is joined back to the documents, so no text is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from starcast.functions.numbers import total
from starcast.functions.validity import is_finite
from starcast.llm.frames import isolate_columns, restore_columns, row_digest
from starcast.llm.text import first_words, word_count
from starcast.operators.skew import lookup, running_totals
from starcast.sources.scratch import materialize
from starcast.sources.tables import create_local_dataframe

# The plan has one small row per source. Broadcast it up to this many rows; use a shuffle join above that.
_MAX_BROADCAST_SOURCES = 100_000

_WEIGHT_DECIMAL_TYPE = "decimal(38, 20)"

Weights = Mapping[str | None, float] | DataFrame


def allocate_token_budget(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add token counts for each row (``size``, ``taken``) and its source (``source_size``, ``target``).

    ``size`` is a row's token count and defaults to the word count of ``text``. ``weights`` maps each ``source``
    to a weight, as a dict or a DataFrame with columns ``source, weight``. ``budget`` defaults to the total token
    count and is split across sources in proportion to their weights. Each target is capped at ``max_epochs``
    times the source size; the excess is redistributed, or left unallocated if every source is capped. Each
    source contributes as many full epochs as fit, then documents in key order until its rounded target is met
    exactly, so at most one of its documents is truncated. Weights have 20 decimal places of precision and must
    sum to less than 1e18.

    A null source is treated as its own source. Sources without a positive, finite weight get no tokens. A null
    size counts as 0 and contributes nothing. Very long texts are counted in full and truncated like any other
    at the cutoff. Rows with the same ``doc_id``, including null, are ordered consecutively by content hash.
    Every row is returned, and empty input produces empty output. Other columns are preserved unless their names
    collide with an added column. Results are deterministic regardless of partitioning.
    """
    allocations = _compute_allocations(
        docs, (), weights, size, budget, max_epochs, seed
    )
    return restore_columns(allocations, docs, "size", "source_size", "target", "taken")


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset, repeating each row once per zero-based ``epoch`` it contributes words to.

    At most one document per source has its ``text`` truncated, at the point where the budget runs out. Rows
    with no words are dropped. See ``allocate_token_budget`` for parameters and edge cases.
    """
    df = _compute_allocations(docs, ("text",), weights, None, budget, max_epochs, seed)
    epochs = when(col("taken") > 0, sequence(lit(0), expr("int((taken - 1) div size)")))
    remaining = col("taken") - col("epoch") * col("size")
    text = when(remaining < col("size"), first_words(col("text"), remaining)).otherwise(
        col("text")
    )
    return restore_columns(
        df.withColumn("epoch", explode(epochs)).withColumn("text", text), docs, "epoch"
    )


def _compute_allocations(
    docs: DataFrame,
    input_cols: tuple[str, ...],
    weights: Weights,
    size: Column | None,
    budget: int | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    size = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    df = isolate_columns(
        docs,
        *input_cols,
        origin=_source_key(),
        key=xxhash64(lit(seed), "doc_id"),
        size=size,
    )
    sizes = df.groupBy("origin", "key").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    sizes = materialize(sizes, "sizes")
    if not isinstance(weights, DataFrame):
        weights = create_local_dataframe(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    plan = materialize(
        _compute_epoch_cutoffs(
            sizes, _compute_source_targets(sizes, weights, budget, max_epochs)
        ),
        "cuts",
    )

    n_sources, max_rows_at_cutoff = plan.agg(count("*"), F.max("n_at_cut")).first()
    joined = lookup(
        df,
        broadcast(plan) if n_sources <= _MAX_BROADCAST_SOURCES else plan,
        "origin",
        "inner",
    )
    at_cutoff = col("key").eqNullSafe(col("cut"))
    with_offsets = joined.withColumn("earlier", lit(0).cast("long"))
    if (max_rows_at_cutoff or 0) > 1:
        ties = joined.filter(at_cutoff).withColumns(
            {"digest": row_digest(df), "place": monotonically_increasing_id()}
        )
        ties = running_totals(
            materialize(ties, "tied"),
            ["origin"],
            ["digest", "place"],
            {"earlier": col("size")},
        )
        with_offsets = with_offsets.filter(~at_cutoff).unionByName(
            ties.drop("digest", "place")
        )

    partial_epoch_tokens = (
        when(col("key") < col("cut"), col("size"))
        .when(
            at_cutoff,
            greatest(least(col("left_at_cut") - col("earlier"), col("size")), lit(0)),
        )
        .otherwise(0)
    )
    return with_offsets.withColumn(
        "taken", col("whole_epochs") * col("size") + partial_epoch_tokens
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit(""))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: int | None, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: every source gets the same tokens per unit weight, up to its cap.

    Each iteration runs one aggregation over one row per source. It excludes the sources capped at the current
    level and splits the remaining budget among the rest. The level increases monotonically and is exact once
    no more sources reach their cap.
    """
    weight = col("weight")
    source_size = col("source_size")
    weights = weights.select(
        _source_key().alias("origin"), weight.cast("double")
    ).filter(is_finite(weight))
    sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights.groupBy("origin").agg(F.sum(weight).alias("weight")), "origin", "left"
    )
    sources = materialize(
        sources.withColumn("weight", greatest(weight, lit(0.0))), "sources"
    )

    cap = when(weight > 0, source_size * float(max_epochs)).otherwise(0.0)
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        # Integer and decimal sums are order-independent, which keeps the result deterministic.
        total_size, capped_size, uncapped_weight = sources.agg(
            total(source_size),
            total(when(is_capped & (weight > 0), source_size)),
            F.sum(when(~is_capped, weight.cast(_WEIGHT_DECIMAL_TYPE))).cast("double"),
        ).first()
        remaining_budget = (
            total_size if budget is None else budget
        ) - capped_size * max_epochs
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return sources.select(
                "origin", "source_size", least(cap, level * weight).alias("target")
            )
        level = remaining_budget / uncapped_weight


def _compute_epoch_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full epoch count, partial-epoch cutoff key, and remaining tokens at that key."""
    whole_epochs = expr("if(source_size > 0, bigint(round(target)) div source_size, 0)")
    partial_epoch_budget = F.round("target").cast("long") - whole_epochs * col(
        "source_size"
    )
    prefix_sums = running_totals(sizes, ["origin"], ["key"], {"earlier": col("size")})
    remaining = col("rest") - col("earlier")
    cutoffs = (
        lookup(
            prefix_sums,
            targets.select("origin", partial_epoch_budget.alias("rest")),
            "origin",
            "inner",
        )
        .filter((remaining > 0) & (remaining <= col("size")))
        .select(
            "origin",
            col("key").alias("cut"),
            remaining.alias("left_at_cut"),
            col("n").alias("n_at_cut"),
        )
    )
    return targets.withColumn("whole_epochs", whole_epochs).join(
        cutoffs, "origin", "left"
    )
