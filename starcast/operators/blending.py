"""Tuning of ``alpha``, the weight of the neighbourhood score in a blend.

With ``model_error = model_score - stars`` and ``score_diff = cf_score - model_score``, the blend's error
is ``model_error + alpha * score_diff``. The MSE is quadratic in ``alpha``, so three averages determine it
for every weight. Input rows need ``cf_score``, ``model_score`` and the ``stars`` label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, explode, lit, sequence, sqrt, when

from starcast.functions.numbers import nine_decimals
from starcast.functions.scores import BLEND_ALPHA, blend
from starcast.functions.validity import is_finite
from starcast.operators.reports import mark_best


def _compute_mse_coefficients(labelled: DataFrame) -> DataFrame:
    model_error = col("model_score") - col("stars")
    score_diff = col("cf_score") - col("model_score")
    return labelled.agg(
        count("*").alias("n_matched"),
        avg(model_error * model_error).alias("constant"),
        avg(2 * model_error * score_diff).alias("linear"),
        avg(score_diff * score_diff).alias("quadratic"),
    )


def blend_weight_sweep(labelled: DataFrame) -> DataFrame:
    """Compute the blend's RMSE for ``alpha`` from 0 to 1 in steps of 1%, and flag the lowest."""
    grid = _compute_mse_coefficients(labelled).withColumn(
        "alpha_percent", explode(sequence(lit(0), lit(100)))
    )
    alpha = col("alpha_percent") / 100
    mse = col("constant") + alpha * (col("linear") + alpha * col("quadratic"))
    rmse = nine_decimals(sqrt(when(mse < 0, 0.0).otherwise(mse)))
    results = grid.select("alpha_percent", "n_matched", rmse.alias("rmse"))
    return mark_best(results, ["rmse", "alpha_percent"])


def best_blend_weight(labelled: DataFrame) -> float:
    """Return the ``alpha`` in [0, 1] that minimizes the MSE, or ``BLEND_ALPHA`` if there is no unique minimum."""
    coefficients = _compute_mse_coefficients(labelled).first()
    if not coefficients.quadratic:
        return BLEND_ALPHA
    return min(1.0, max(0.0, -coefficients.linear / (2 * coefficients.quadratic)))


def blend_with_learned_weight(scored: DataFrame, may_learn_from: Column) -> DataFrame:
    """Fit ``alpha`` on the labelled rows matching ``may_learn_from``, flagged ``used_for_fit``, then blend all rows."""
    flagged = scored.withColumn(
        "used_for_fit", may_learn_from & is_finite(col("stars"))
    )
    alpha = best_blend_weight(flagged.filter("used_for_fit"))
    prediction = blend(col("cf_score"), col("model_score"), alpha)
    return flagged.withColumns({"alpha": lit(alpha), "prediction": prediction})
