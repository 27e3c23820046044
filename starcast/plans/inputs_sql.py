"""DuckDB SQL for the inputs shared across queries.

The SQL in these modules favours readability over scalability: it enumerates every pair.
"""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
IS_VALID_RATING = f"{HAS_IDS} AND isfinite(stars)"

VALID_RATINGS = f"SELECT * FROM ratings WHERE {IS_VALID_RATING}"
REQUESTS_WITH_IDS = f"SELECT seq, user_id, business_id FROM requests WHERE {HAS_IDS}"
REQUESTED_PAIRS = f"SELECT DISTINCT user_id, business_id FROM requests WHERE {HAS_IDS}"
LABELLED_REQUESTS = f"SELECT * FROM requests WHERE {IS_VALID_RATING}"

UNIQUE_EVENTS = f"""
SELECT DISTINCT *, coalesce(rated_at, received_at) AS event_time FROM rating_events WHERE {IS_VALID_RATING}
"""

RATINGS_WITH_EVENTS = f"""
SELECT seq, user_id, business_id, stars FROM ({VALID_RATINGS})
UNION ALL
SELECT (SELECT coalesce(max(seq), 0)::HUGEINT FROM ratings) + row_number() OVER (ORDER BY event_time, event_id),
       user_id, business_id, stars
FROM ({UNIQUE_EVENTS})
"""

VALID_SCORES = f"SELECT * FROM served_scores WHERE predictor IS NOT NULL AND {HAS_IDS} AND isfinite(score)"


def latest_per_key_sql(source_sql: str, keys: str) -> str:
    """Build a query that selects the row with the highest ``seq`` for each key."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC) = 1"


def split_into_blocks_sql(
    source_sql: str, keys: str, array_cols: list[str], count_col: str
) -> str:
    """Build a query that splits each row's arrays into blocks of at most 1,000 elements."""
    slices = ", ".join(
        f"{name}[block_no * 1000 + 1 : block_no * 1000 + 1000] AS {name}"
        for name in array_cols
    )
    exploded_sql = f"SELECT *, unnest(range(({count_col} + 999) // 1000)) AS block_no FROM ({source_sql})"
    return f"SELECT {keys}, block_no, {slices}, {count_col} FROM ({exploded_sql})"


def clamp_sql(score: str) -> str:
    return f"CASE WHEN {score} < 1 THEN 1 WHEN {score} > 5 THEN 5 ELSE {score} END"


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def floor_power_of_two_sql(count: str) -> str:
    return f"CASE WHEN {count} > 0 THEN (2 ** floor(log2({count})))::BIGINT ELSE 0 END"


DEDUPLICATED_RATINGS = latest_per_key_sql(VALID_RATINGS, "user_id, business_id")
CURRENT_SCORES = latest_per_key_sql(VALID_SCORES, "predictor, user_id, business_id")

CURRENT_USERS = f"""
SELECT user_id, review_count, {finite_or_null_sql("average_stars")} AS average_stars, useful, fans
FROM ({latest_per_key_sql("FROM user_profiles WHERE user_id IS NOT NULL", "user_id")})
"""

CURRENT_BUSINESSES = f"""
SELECT business_id, {finite_or_null_sql("stars")} AS stars, review_count
FROM ({latest_per_key_sql("FROM business_profiles WHERE business_id IS NOT NULL", "business_id")})
"""
