"""DuckDB SQL for the queries in ``scores``."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    CURRENT_SCORES,
    LABELLED_REQUESTS,
    REQUESTS_WITH_IDS,
    VALID_RATINGS,
    clamp_sql,
    split_into_blocks_sql,
    latest_per_key_sql,
    floor_power_of_two_sql,
)

_CF_SCORES = f"SELECT user_id, business_id, score AS cf FROM ({CURRENT_SCORES}) WHERE predictor = 'old_cf'"
_MODEL_SCORES = f"SELECT user_id, business_id, score AS raw FROM ({CURRENT_SCORES}) WHERE predictor = 'old_model'"

UNSCORED_PAIRS = f"""
SELECT user_id, business_id, count(*) AS n_requests, min(seq) AS first_seq
FROM ({REQUESTS_WITH_IDS}) ANTI JOIN ({_CF_SCORES}) USING (user_id, business_id) GROUP BY ALL
"""

COLD_START_FILL = f"""
WITH usable AS ({VALID_RATINGS})
SELECT seq, user_id, business_id, coalesce(cf, u.mean, b.mean, 3) AS prediction,
       CASE WHEN cf IS NOT NULL THEN 'score' WHEN u.mean IS NOT NULL THEN 'user_mean'
            WHEN b.mean IS NOT NULL THEN 'item_mean' ELSE 'default' END AS source
FROM ({REQUESTS_WITH_IDS}) LEFT JOIN ({_CF_SCORES}) USING (user_id, business_id)
LEFT JOIN (SELECT user_id, avg(DISTINCT stars) AS mean FROM usable GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT business_id, avg(DISTINCT stars) AS mean FROM usable GROUP BY ALL) b USING (business_id)
"""

BLENDED_SCORES = f"""
SELECT user_id, business_id, coalesce(cf, 3) AS cf_score, {clamp_sql("raw")} AS model_score,
       model_score != raw AS clamped, 0.01 * cf_score + 0.99 * model_score AS prediction
FROM ({_MODEL_SCORES}) LEFT JOIN ({_CF_SCORES}) USING (user_id, business_id)
"""

BLEND_WEIGHT_SWEEP = f"""
WITH matched AS (
    SELECT stars, cf, {clamp_sql("raw")} AS model FROM ({LABELLED_REQUESTS})
    JOIN ({_CF_SCORES}) USING (user_id, business_id) JOIN ({_MODEL_SCORES}) USING (user_id, business_id)
), lines AS (
    SELECT a::INT AS alpha_percent, count(stars) AS n_matched,
           round(sqrt(avg((a / 100 * cf + (1 - a / 100) * model - stars) ** 2)), 9) AS rmse
    FROM range(101) percents(a) LEFT JOIN matched ON true GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY rmse, alpha_percent) = 1 AS is_best FROM lines
"""

USER_PREDICTION_MAPS = f"""
SELECT predictor, user_id, list(business_id ORDER BY business_id) AS business_ids,
       list(score ORDER BY business_id) AS scores, count(*) AS n_scores
FROM ({CURRENT_SCORES}) GROUP BY ALL
"""

PREDICTION_ERRORS = f"""
SELECT predictor, q.seq, user_id, business_id, stars, score, score - stars AS error,
       abs(score - stars) AS abs_error
FROM ({LABELLED_REQUESTS}) q JOIN ({CURRENT_SCORES}) USING (user_id, business_id)
"""

PREDICTOR_ACCURACY = f"""
SELECT predictor, count(*) AS n_matched, sqrt(avg(error ** 2)) AS rmse, avg(abs_error) AS mae,
       avg(error) AS bias
FROM ({PREDICTION_ERRORS}) GROUP BY ALL
"""

ERROR_BANDS = f"""
SELECT predictor, band::INT AS band, count(*) FILTER (own = band) AS n_matched,
       count(*) FILTER (own = band AND score > stars) AS n_over, n_matched / count(*) AS share
FROM (SELECT *, least(floor(abs_error), 4) AS own FROM ({PREDICTION_ERRORS})), range(5) bands(band)
GROUP BY 1, 2
"""

SCORE_CALIBRATION = f"""
SELECT predictor, floor(shown * 2) / 2 AS bucket, count(*) AS n_matched, avg(shown) AS mean_score,
       avg(stars) AS mean_stars, avg((stars >= 4)::DOUBLE) AS liked_share
FROM (SELECT *, {clamp_sql("score")} AS shown FROM ({PREDICTION_ERRORS})) GROUP BY ALL
"""

PAIRED_PREDICTOR_TEST = f"""
WITH errors AS ({PREDICTION_ERRORS})
SELECT predictor_a, predictor_b, count(*) AS n_matched, sqrt(avg(a * a)) AS rmse_a, sqrt(avg(b * b)) AS rmse_b,
       count(*) FILTER (round(a, 9) < round(b, 9)) AS n_a_better,
       count(*) FILTER (round(b, 9) < round(a, 9)) AS n_b_better,
       CASE WHEN count(DISTINCT d) > 1 THEN avg(d) * sqrt(count(*)) / stddev_samp(d) END AS t_value
FROM (
    SELECT x.predictor AS predictor_a, y.predictor AS predictor_b, x.abs_error AS a, y.abs_error AS b,
           a * a - b * b AS d
    FROM errors x JOIN errors y ON x.seq = y.seq AND x.predictor < y.predictor
) GROUP BY ALL
"""

RANKING_QUALITY = f"""
WITH judged AS (
    SELECT predictor, user_id, business_id, score, {clamp_sql("stars")} AS label
    FROM ({CURRENT_SCORES})
    JOIN ({latest_per_key_sql(LABELLED_REQUESTS, "user_id, business_id")}) USING (user_id, business_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY predictor, user_id ORDER BY score DESC, business_id) AS shown,
           row_number() OVER (PARTITION BY predictor, user_id ORDER BY label DESC) AS ideal
    FROM judged
), lists AS (
    SELECT predictor, sum(label / log2(shown + 1)) FILTER (shown <= 10)
                      / sum(label / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
    FROM placed GROUP BY predictor, user_id HAVING count(*) >= 2
), comparisons AS (
    SELECT predictor, count(*) AS n, avg((1 + sign(a.score - b.score)) / 2) AS concordance
    FROM judged a JOIN judged b USING (predictor, user_id) WHERE a.label > b.label GROUP BY ALL
)
SELECT predictor, count(*) AS n_users, avg(ndcg) AS ndcg, coalesce(n, 0) AS n_comparisons, concordance
FROM lists LEFT JOIN comparisons USING (predictor) GROUP BY ALL
"""

_BASELINE_QUERIES = {
    "neutral": "SELECT 3",
    "global_mean": "SELECT avg(stars) FROM counted",
    "user_mean": "SELECT avg(stars) FROM counted WHERE user_id = q.user_id",
    "business_mean": "SELECT avg(stars) FROM counted WHERE business_id = q.business_id",
    "user_distinct_mean": "SELECT avg(DISTINCT stars) FROM usable WHERE user_id = q.user_id",
    "business_distinct_mean": "SELECT avg(DISTINCT stars) FROM usable WHERE business_id = q.business_id",
}

BASELINE_ACCURACY = (
    f"WITH usable AS ({VALID_RATINGS}), counted AS ({DEDUPLICATED_RATINGS})"
    + " UNION ALL ".join(f"""
    SELECT '{baseline}' AS baseline, count(*) AS n_matched, count(*) - count(guess) AS n_default,
           sqrt(avg((coalesce(guess, 3) - stars) ** 2)) AS rmse, avg(abs(coalesce(guess, 3) - stars)) AS mae
    FROM (SELECT stars, ({query}) AS guess FROM ({LABELLED_REQUESTS}) q)
    """ for baseline, query in _BASELINE_QUERIES.items())
)

FALLBACK_BACKTEST = f"""
WITH usable AS ({VALID_RATINGS}), sided AS (
    SELECT 'user' AS side, user_id AS id, seq, stars FROM usable
    UNION ALL SELECT 'business', business_id, seq, stars FROM usable
), replayed AS (
    SELECT side, stars, count(*) OVER earlier AS length, avg(stars) OVER earlier AS plain_mean,
           avg(DISTINCT stars) OVER earlier AS distinct_mean
    FROM sided
    WINDOW earlier AS (PARTITION BY side, id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT side, {floor_power_of_two_sql("length")} AS min_history, count(*) AS n_ratings,
       sqrt(avg((coalesce(distinct_mean, 3) - stars) ** 2)) AS distinct_rmse,
       sqrt(avg((coalesce(plain_mean, 3) - stars) ** 2)) AS plain_rmse
FROM replayed GROUP BY ALL
"""

USER_PREDICTION_BLOCKS = split_into_blocks_sql(
    USER_PREDICTION_MAPS, "predictor, user_id", ["business_ids", "scores"], "n_scores"
)
