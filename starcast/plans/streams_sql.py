"""DuckDB SQL for the final output tables of the queries in ``streams``."""

from starcast.plans.inputs_sql import (
    CURRENT_BUSINESSES,
    RATINGS_WITH_EVENTS,
    REQUESTS_WITH_IDS,
    UNIQUE_EVENTS,
    VALID_RATINGS,
    VALID_SCORES,
    latest_per_key_sql,
)
from starcast.plans.neighborhood_sql import (
    ITEM_CF_PREDICTIONS,
    predictions_sql,
    similarity_index_sql,
)

_EVENT_DAY = "DATE '1970-01-01' + floor(epoch(event_time) / 86400)::INT"

INGESTED_EVENTS = f"""
SELECT event_id, user_id, business_id, stars, event_time, {_EVENT_DAY} AS event_day,
       epoch_us(received_at) - epoch_us(event_time) > 3600000000 AS late
FROM ({UNIQUE_EVENTS})
"""

LATEST_EVENTS = f"""
SELECT user_id, business_id, stars, event_id, event_time,
       count(*) OVER (PARTITION BY user_id, business_id) AS n_events
FROM ({UNIQUE_EVENTS})
QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY event_time DESC, event_id DESC) = 1
"""

CURRENT_BUSINESS_MEANS = f"""
WITH everything AS ({RATINGS_WITH_EVENTS})
SELECT business_id, count(*) AS n_raters, avg(stars) AS rater_mean,
       (SELECT avg(DISTINCT stars) FROM everything WHERE business_id = c.business_id) AS distinct_mean,
       (SELECT count(*) FROM ({UNIQUE_EVENTS}) WHERE business_id = c.business_id) AS n_events
FROM ({latest_per_key_sql("FROM everything", "user_id, business_id")}) c GROUP BY business_id
"""

GROWN_CO_RATER_COUNTS = f"""
WITH rated AS (
    SELECT user_id, business_id, bool_or(at_start) AS at_start FROM (
        SELECT user_id, business_id, true AS at_start FROM ({VALID_RATINGS})
        UNION ALL SELECT user_id, business_id, false FROM ({UNIQUE_EVENTS})
    ) GROUP BY ALL
)
SELECT a.business_id, b.business_id AS neighbor_id, count(*) FILTER (a.at_start AND b.at_start) AS old_common,
       count(*) AS n_common
FROM rated a JOIN rated b USING (user_id) WHERE a.business_id < b.business_id
GROUP BY ALL HAVING n_common > old_common
"""

CURRENT_SIMILAR_BUSINESSES = similarity_index_sql(RATINGS_WITH_EVENTS)

CURRENT_PREDICTIONS = predictions_sql(RATINGS_WITH_EVENTS)

COLD_START_EXITS = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, {side}_id AS id, first(event_id ORDER BY event_time, event_id) AS first_event_id,
           min(event_time) AS first_time, count(DISTINCT {other_side}_id) AS n_rated
    FROM ({UNIQUE_EVENTS}) ANTI JOIN ({VALID_RATINGS}) USING ({side}_id) GROUP BY {side}_id
    """ for side, other_side in [("user", "business"), ("business", "user")])

BUSINESS_TRENDS = f"""
SELECT w.*, stars AS profile_stars, coalesce(abs(mean_stars - stars) > 1, false) AS drifting
FROM (
    SELECT business_id, {_EVENT_DAY} - back::INT AS window_start, count(*) AS n_events, avg(stars) AS mean_stars
    FROM ({UNIQUE_EVENTS}), range(7) days(back) GROUP BY ALL HAVING n_events >= 5
) w LEFT JOIN ({CURRENT_BUSINESSES}) USING (business_id)
"""

LIVE_ACCURACY = f"""
SELECT predictor, {_EVENT_DAY} AS event_day, count(*) AS n_matched,
       sqrt(avg((score - stars) ** 2)) AS rmse, avg(abs(score - stars)) AS mae
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM ({VALID_SCORES}))
JOIN ({UNIQUE_EVENTS}) USING (user_id, business_id)
WHERE epoch_us(rated_at) - epoch_us(served_at) BETWEEN 0 AND 168 * 3600000000 GROUP BY ALL
"""

SCORED_REQUESTS = f"SELECT * FROM ({REQUESTS_WITH_IDS}) JOIN ({ITEM_CF_PREDICTIONS}) USING (user_id, business_id)"
