"""DuckDB SQL for the queries in ``ratings``."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    CURRENT_BUSINESSES,
    HAS_IDS,
    VALID_RATINGS,
    split_into_blocks_sql,
    floor_power_of_two_sql,
)

LATEST_RATINGS = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS seq, count(*) AS n_rows
FROM ({VALID_RATINGS}) GROUP BY ALL
"""

USER_HISTORIES = f"""
SELECT user_id, list_sort(list(DISTINCT business_id)) AS business_ids,
       count(DISTINCT business_id) AS n_businesses,
       list_sort(list(DISTINCT stars)) AS star_values, avg(DISTINCT stars) AS distinct_mean
FROM ({VALID_RATINGS}) GROUP BY ALL
"""

BUSINESS_MEANS = f"""
SELECT * FROM (
    SELECT business_id, list_sort(list(DISTINCT stars)) AS star_values, avg(DISTINCT stars) AS distinct_mean
    FROM ({VALID_RATINGS}) GROUP BY ALL
) JOIN (
    SELECT business_id, count(*) AS n_raters, avg(stars) AS rater_mean FROM ({DEDUPLICATED_RATINGS}) GROUP BY ALL
) USING (business_id)
"""

BUSINESS_RATING_VECTORS = f"""
SELECT business_id, block_no, list(user_id ORDER BY user_id) AS user_ids,
       list(stars ORDER BY user_id) AS stars, n_raters
FROM (
    SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY user_id) - 1) // 1000 AS block_no,
           count(*) OVER (PARTITION BY business_id) AS n_raters
    FROM ({DEDUPLICATED_RATINGS})
) GROUP BY business_id, block_no, n_raters
"""

CENTERED_RATINGS = f"""
SELECT user_id, business_id, stars, round(stars - distinct_mean, 9) AS distinct_deviation,
       round(stars - rater_mean, 9) AS rater_deviation
FROM ({DEDUPLICATED_RATINGS}) JOIN ({BUSINESS_MEANS}) USING (business_id)
"""


def _pair_checks(table: str) -> dict[str, str]:
    join_condition = "o.user_id = t.user_id AND o.business_id = t.business_id"
    return {
        "rows": "true",
        "null_id": f"NOT ({HAS_IDS})",
        "no_stars": "stars IS NULL OR NOT isfinite(stars)",
        "off_scale": "isfinite(stars) AND stars NOT BETWEEN 1 AND 5",
        "repeat": f"EXISTS (FROM {table} o WHERE {join_condition} AND o.seq > t.seq)",
        "no_user_profile": f"{HAS_IDS} AND NOT EXISTS (FROM user_profiles o WHERE o.user_id = t.user_id)",
        "no_business_profile": (
            f"{HAS_IDS} AND NOT EXISTS (FROM business_profiles o WHERE o.business_id = t.business_id)"
        ),
    } | (
        {"in_training": f"EXISTS (FROM ({VALID_RATINGS}) o WHERE {join_condition})"}
        if table == "requests"
        else {}
    )


def _profile_checks(table: str, key: str, feature_sum_expr: str) -> dict[str, str]:
    return {
        "rows": "true",
        "null_id": f"{key} IS NULL",
        "repeat": f"EXISTS (FROM {table} o WHERE o.{key} = t.{key} AND o.seq > t.seq)",
        "no_feature": f"NOT coalesce(isfinite({feature_sum_expr}), false)",
    }


_CHECKS = {
    "ratings": _pair_checks("ratings"),
    "requests": _pair_checks("requests"),
    "user_profiles": _profile_checks(
        "user_profiles", "user_id", "average_stars + review_count + useful + fans"
    ),
    "business_profiles": _profile_checks(
        "business_profiles", "business_id", "stars + review_count"
    ),
}

INPUT_AUDIT = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, count(*) AS n_rows FROM {table} t WHERE {predicate}"
    for table, checks in _CHECKS.items()
    for check_name, predicate in checks.items()
)

RATING_MATRIX_PROFILE = f"""
WITH counted AS ({DEDUPLICATED_RATINGS}), sized AS (
    SELECT 'user' AS side, count(*) AS size, sum(stars) AS star_sum FROM counted GROUP BY user_id
    UNION ALL SELECT 'business', count(*), sum(stars) FROM counted GROUP BY business_id
)
SELECT side, {floor_power_of_two_sql("size")} AS min_size, count(*) AS n_ids, sum(size)::BIGINT AS n_ratings,
       max(size) AS max_size, sum(star_sum) / sum(size) AS mean_stars,
       sum(size * (size - 1) // 2)::BIGINT AS n_co_ratings
FROM sized GROUP BY ALL
"""

BUSINESS_PROFILE_GAPS = f"""
SELECT r.*, stars AS profile_stars, review_count AS profile_review_count,
       CASE WHEN p.business_id IS NULL THEN 'no_profile'
            WHEN stars IS NULL OR review_count IS NULL THEN 'incomplete'
            WHEN review_count < n_raters THEN 'count_too_low'
            WHEN n_raters >= 10 AND abs(stars - rater_mean) > 0.5 THEN 'stars_off' END AS issue
FROM (SELECT business_id, n_raters, rater_mean FROM ({BUSINESS_MEANS})) r
LEFT JOIN ({CURRENT_BUSINESSES}) p ON p.business_id = r.business_id
WHERE issue IS NOT NULL
"""

USER_HISTORY_BLOCKS = split_into_blocks_sql(
    USER_HISTORIES, "user_id", ["business_ids"], "n_businesses"
)
