"""Tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col

from starcast.functions.numbers import nine_decimals, power_of_two_floor
from starcast.functions.scores import blend, clamp_rating
from starcast.functions.validity import is_finite
from starcast.functions.weights import deviation, mean_ratio_weight, pearson_weight
from starcast.sources.tables import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    def run(column_fn, cases, dtype="double"):
        rows = [case if isinstance(case, tuple) else (case,) for case in cases]
        columns = [f"c{index}" for index in range(len(rows[0]))]
        df = create_local_dataframe(
            spark, rows, ", ".join(f"{name} {dtype}" for name in columns)
        )
        return [row[0] for row in df.select(column_fn(*map(col, columns))).collect()]

    return run


def test_clamp_limits_to_rating_scale_and_preserves_null(evaluate):
    assert evaluate(clamp_rating, [0.2, 3.3, 7.0, None]) == [1.0, 3.3, 5.0, None]


def test_model_score_is_clamped_before_blending_but_not_after(evaluate):
    blended = evaluate(
        lambda cf_score, raw_score: blend(cf_score, clamp_rating(raw_score)),
        [(2.0, 5.4), (10.0, 5.0)],
    )
    assert blended == pytest.approx([4.97, 5.05])


def test_is_finite_is_never_null(evaluate):
    assert (
        evaluate(is_finite, [0.0, -1e308, None, math.nan, math.inf, -math.inf])
        == [True] * 2 + [False] * 4
    )


def test_nine_decimals_rounds_half_away_from_zero(evaluate):
    values = evaluate(nine_decimals, [1 / 1024, -1 / 1024, -1e-12, 1e300, None])
    assert values == [0.000976563, -0.000976563, 0.0, 1e300, None]
    assert math.copysign(1, values[2]) == 1


def test_power_of_two_floor_is_exact_near_large_powers(evaluate):
    counts = [0, 1, 3, 8, 2**29, 2**60 - 1, 2**60]
    assert evaluate(power_of_two_floor, counts, "bigint") == [
        0,
        1,
        2,
        8,
        2**29,
        2**59,
        2**60,
    ]


def test_pearson_weight_is_one_for_zero_norm(evaluate):
    assert evaluate(
        pearson_weight, [(-3.0, 2.0, 3.0), (0.0, 0.0, 3.0), (0.0, 2.0, 0.0)]
    ) == [-0.5, 1.0, 1.0]


def test_mean_ratio_weight_uses_smaller_ratio_and_handles_zero(evaluate):
    cases = [(4.0, 2.0), (2.0, 4.0), (0.0, 3.0), (0.0, 0.0), (-1.0, 4.0), (-1.0, -4.0)]
    assert evaluate(mean_ratio_weight, cases) == [0.5, 0.5, 0.0, 0.0, -4.0, 0.25]


def test_deviation_ignores_floating_point_error(evaluate):
    assert evaluate(deviation, [(0.1, (0.1 + 0.1 + 0.1) / 3), (4.0, 3.5)]) == [0.0, 0.5]
