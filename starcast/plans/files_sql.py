"""DuckDB SQL for the queries in ``files``."""

from starcast.plans.inputs_sql import (
    CURRENT_SCORES,
    LABELLED_REQUESTS,
    VALID_SCORES,
    clamp_sql,
    finite_or_null_sql,
)
from starcast.plans.neighborhood_sql import predictions_sql


def _parse_csv_sql(table: str, min_fields: int, needs_stars: bool) -> str:
    return rf"""
WITH split AS (
    SELECT seq, string_split(line, ',') AS f FROM {table}
    WHERE trim(line, ' ') != '' AND line != (SELECT arg_min(line, seq) FROM {table})
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   THEN {finite_or_null_sql("try_cast(f[3] AS DOUBLE)")} END AS number,
           CASE WHEN len(f) < {min_fields} THEN 'short' WHEN f[1] = '' OR f[2] = '' THEN 'empty_id'
                WHEN number IS NULL AND {needs_stars} THEN 'bad_stars' ELSE 'ok' END AS status
    FROM split
)
SELECT seq, if(status = 'ok', f[1], NULL) AS user_id, if(status = 'ok', f[2], NULL) AS business_id,
       if(status = 'ok', number, NULL) AS stars, status
FROM judged
"""


def _parse_json_sql(table: str, key: str, features: dict[str, str]) -> str:
    json_types = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    feature_exprs = ", ".join(
        f"""CASE WHEN {key} IS NOT NULL AND json_type(object, '$.{name}') IN ({json_types[sql_type]})
                 THEN {finite_or_null_sql(f"try_cast(object ->> '$.{name}' AS {sql_type})")} END AS {name}"""
        for name, sql_type in features.items()
    )
    return f"""
WITH objects AS (
    SELECT seq, CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS object,
           if(json_type(object, '$.{key}') = 'VARCHAR', nullif(object ->> '$.{key}', ''), NULL) AS {key}
    FROM {table} WHERE trim(line, ' ') != ''
)
SELECT seq, {key}, {feature_exprs},
       CASE WHEN object IS NULL THEN 'malformed' WHEN {key} IS NULL THEN 'no_id'
            WHEN list_count([{", ".join(features)}]) < {len(features)} THEN 'incomplete' ELSE 'ok' END AS status
FROM objects
"""


PARSED_RATINGS = _parse_csv_sql("rating_lines", 3, needs_stars=True)
PARSED_PAIRS = _parse_csv_sql("pair_lines", 2, needs_stars=False)
PARSED_USERS = _parse_json_sql(
    "user_lines",
    "user_id",
    {
        "review_count": "BIGINT",
        "average_stars": "DOUBLE",
        "useful": "BIGINT",
        "fans": "BIGINT",
    },
)
PARSED_BUSINESSES = _parse_json_sql(
    "business_lines", "business_id", {"stars": "DOUBLE", "review_count": "BIGINT"}
)

LINE_ACCOUNTS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, (SELECT count(*) FROM {table}) AS n_lines,
           (SELECT count(*) FROM {table}) - count(*) AS n_skipped, count(*) - count({key}) AS n_rejected,
           count({key}) - count({loaded_expr}) AS n_replaced, count({loaded_expr}) AS n_loaded
    FROM ({parsed_sql})
    """
    for dataset, table, parsed_sql, key, loaded_expr in [
        ("ratings", "rating_lines", PARSED_RATINGS, "user_id", "user_id"),
        ("users", "user_lines", PARSED_USERS, "user_id", "DISTINCT user_id"),
        (
            "businesses",
            "business_lines",
            PARSED_BUSINESSES,
            "business_id",
            "DISTINCT business_id",
        ),
    ]
)

_PREDICTIONS = predictions_sql(
    f"SELECT * FROM ({PARSED_RATINGS}) WHERE status = 'ok'",
    f"SELECT DISTINCT user_id, business_id FROM ({PARSED_PAIRS}) WHERE status = 'ok'",
)
PREDICTIONS_FROM_FILES = (
    f"SELECT user_id, business_id, prediction FROM ({_PREDICTIONS})"
)

PUBLISHED_SCORES = rf"""
SELECT predictor, user_id, business_id, {clamp_sql("score")} AS prediction FROM ({CURRENT_SCORES})
WHERE predictor != '' AND regexp_full_match(user_id, '[^,\r\n]+') AND regexp_full_match(business_id, '[^,\r\n]+')
"""

FILE_ACCURACY = f"""
SELECT predictor, count(DISTINCT s.seq) AS n_predictions, count(stars) AS n_matched,
       sqrt(avg((stars - score) ** 2)) AS rmse,
       sqrt(sum((stars - score) ** 2) / count(DISTINCT s.seq)) AS rmse_all_rows
FROM ({VALID_SCORES}) s LEFT JOIN ({LABELLED_REQUESTS}) USING (user_id, business_id) GROUP BY ALL
"""
