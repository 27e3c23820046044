"""DuckDB SQL for the queries in ``models`` whose results do not depend on an ML estimator."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    REQUESTED_PAIRS,
    REQUESTS_WITH_IDS,
    VALID_RATINGS,
    clamp_sql,
)

USER_FEATURES = f"""
SELECT user_id, review_count AS user_review_count, average_stars AS user_average_stars,
       useful AS user_useful, fans AS user_fans
FROM ({CURRENT_USERS})
"""

BUSINESS_FEATURES = f"""
SELECT business_id, stars AS business_stars, review_count AS business_review_count FROM ({CURRENT_BUSINESSES})
"""

_FEATURE_TO_TABLE = {
    "user_review_count": "users",
    "user_average_stars": "users",
    "user_useful": "users",
    "user_fans": "users",
    "business_stars": "businesses",
    "business_review_count": "businesses",
}
_FEATURES = ", ".join(_FEATURE_TO_TABLE)
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({f}, (SELECT avg({f}) FROM {table}), 0)"
    for f, table in _FEATURE_TO_TABLE.items()
)
_PROFILE_CTES = f"WITH users AS ({USER_FEATURES}), businesses AS ({BUSINESS_FEATURES})"
_JOIN_PROFILES = (
    "LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)"
)

TRAINING_FEATURES = f"""{_PROFILE_CTES}
SELECT seq, user_id, business_id, {_FEATURES}, stars AS label, list_count([{_FEATURES}]) = 6 AS complete
FROM ({VALID_RATINGS}) {_JOIN_PROFILES}
"""

SCORING_FEATURES = f"""{_PROFILE_CTES}
SELECT seq, user_id, business_id, [{_IMPUTED_FEATURES}] AS features, (6 - list_count([{_FEATURES}]))::INT AS n_imputed
FROM ({REQUESTS_WITH_IDS}) {_JOIN_PROFILES}
"""

_BIAS_ITERATION_CTES = "".join(f""",
    b{n} AS MATERIALIZED (
        SELECT business_id, sum(excess - coalesce(u, 0)) / (count(*) + 5) AS b
        FROM excesses LEFT JOIN u{n - 1} USING (user_id) GROUP BY ALL
    ),
    u{n} AS MATERIALIZED (
        SELECT user_id, sum(excess - b) / (count(*) + 5) AS u
        FROM excesses JOIN b{n} USING (business_id) GROUP BY ALL
    )""" for n in range(1, 11))

BIAS_BASELINE = f"""
WITH counted AS ({DEDUPLICATED_RATINGS}), overall AS (SELECT coalesce(avg(stars), 3) AS m FROM counted),
excesses AS (SELECT user_id, business_id, stars - (FROM overall) AS excess FROM counted),
u0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS u FROM counted){_BIAS_ITERATION_CTES}
SELECT user_id, business_id, round(coalesce(u, 0), 9) AS user_bias, round(coalesce(b, 0), 9) AS business_bias,
       round({clamp_sql("(FROM overall) + coalesce(u, 0) + coalesce(b, 0)")}, 9) AS prediction
FROM ({REQUESTED_PAIRS}) LEFT JOIN u10 USING (user_id) LEFT JOIN b10 USING (business_id)
"""

_UNPIVOT_FEATURES = (
    f"unnest({list(_FEATURE_TO_TABLE)}) AS feature, unnest([{_FEATURES}]) AS value"
)

FEATURE_DRIFT = f"""{_PROFILE_CTES},
both_sets AS (
    SELECT {_UNPIVOT_FEATURES}, true AS is_train FROM ({VALID_RATINGS}) {_JOIN_PROFILES}
    UNION ALL SELECT {_UNPIVOT_FEATURES}, false FROM ({REQUESTS_WITH_IDS}) {_JOIN_PROFILES}
),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS v FROM both_sets WHERE is_train AND value NOT NULL GROUP BY ALL
),
deciles AS (SELECT feature, list_distinct([v[(k * len(v) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM sorted),
bins AS (
    SELECT feature, if(value IS NULL, -1, coalesce(len([e FOR e IN edges IF e < value]), 0))::INT AS bin,
           count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_scoring
    FROM both_sets LEFT JOIN deciles USING (feature) GROUP BY 1, 2
),
shares AS (
    SELECT *, (n_train + 0.5) / sum(n_train + 0.5) OVER (PARTITION BY feature) AS train_share,
           (n_scoring + 0.5) / sum(n_scoring + 0.5) OVER (PARTITION BY feature) AS scoring_share
    FROM bins
)
SELECT *, sum((scoring_share - train_share) * ln(scoring_share / train_share)) OVER (PARTITION BY feature) AS psi
FROM shares
"""
