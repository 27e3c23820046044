"""Column names and declared schemas of the input tables."""

USER = "user_id"
BUSINESS = "business_id"
PAIR_KEYS = [USER, BUSINESS]

# Maps each rating matrix dimension, as labelled in reports, to its id column.
SIDES = {"user": USER, "business": BUSINESS}

# Fields in each line of the ratings and pairs files.
RATING_FIELDS = "user_id string, business_id string, stars double"

# ``seq`` is a unique sequence number that increases in source row order.
RATINGS_SCHEMA = f"seq bigint, {RATING_FIELDS}"
USER_PROFILES_SCHEMA = "seq bigint, user_id string, review_count bigint, average_stars double, useful bigint, fans bigint"
BUSINESS_PROFILES_SCHEMA = (
    "seq bigint, business_id string, stars double, review_count bigint"
)
RATING_EVENTS_SCHEMA = (
    "event_id bigint, user_id string, business_id string, stars double, "
    "rated_at timestamp, received_at timestamp"
)
SERVED_SCORES_SCHEMA = "seq bigint, predictor string, user_id string, business_id string, score double, served_at timestamp"
LINES_SCHEMA = "seq bigint, line string"

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "requests": RATINGS_SCHEMA,
    "user_profiles": USER_PROFILES_SCHEMA,
    "business_profiles": BUSINESS_PROFILES_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "served_scores": SERVED_SCORES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "pair_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
}
