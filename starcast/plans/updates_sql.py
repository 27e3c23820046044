"""DuckDB SQL for the queries in ``updates``. Each computes the expected result with a full rebuild."""

from starcast.plans.files_sql import PARSED_BUSINESSES, PARSED_USERS
from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    RATINGS_WITH_EVENTS,
    latest_per_key_sql,
)
from starcast.plans.neighborhood_sql import predictions_sql, similarity_index_sql
from starcast.plans.ratings_sql import BUSINESS_MEANS
from starcast.plans.streams_sql import LATEST_EVENTS

MERGED_RATINGS = f"""
SELECT user_id, business_id, coalesce(e.stars, r.stars) AS stars, event_id,
       CASE WHEN r.stars IS NULL THEN 'inserted' WHEN e.stars != r.stars THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({DEDUPLICATED_RATINGS}) r FULL JOIN ({LATEST_EVENTS}) e USING (user_id, business_id)
"""


def _merge_profiles_sql(target: str, source: str, key: str) -> str:
    return f"""
WITH stored AS ({target}),
incoming AS (SELECT * EXCLUDE (seq, status) FROM ({latest_per_key_sql(source, key)}) WHERE {key} IS NOT NULL),
changed AS (FROM incoming EXCEPT FROM stored)
SELECT *, if({key} IN (SELECT {key} FROM stored), 'updated', 'inserted') AS change FROM changed
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING ({key})
"""


MERGED_USER_PROFILES = _merge_profiles_sql(CURRENT_USERS, PARSED_USERS, "user_id")
MERGED_BUSINESS_PROFILES = _merge_profiles_sql(
    CURRENT_BUSINESSES, PARSED_BUSINESSES, "business_id"
)

SIMILARITY_CHANGES = f"""
WITH o AS ({similarity_index_sql()}), n AS ({similarity_index_sql(RATINGS_WITH_EVENTS)})
SELECT business_id, neighbor_id,
       CASE WHEN o.weight IS NULL THEN 'inserted' WHEN n.weight IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       o.weight AS old_weight, n.weight AS new_weight
FROM o FULL JOIN n USING (business_id, neighbor_id)
WHERE coalesce(abs(o.weight - n.weight) > 0.0000015, true)
"""

PREDICTION_CHANGES = f"""
SELECT user_id, business_id, o.prediction AS old_prediction, n.prediction AS new_prediction,
       o.source AS old_source, n.source AS new_source
FROM ({predictions_sql()}) o JOIN ({predictions_sql(RATINGS_WITH_EVENTS)}) n USING (user_id, business_id)
WHERE o.source != n.source OR abs(o.prediction - n.prediction) > 0.0000015
"""

MEANS_AFTER_ERASURE = f"""
WITH o AS ({BUSINESS_MEANS}),
remaining AS (FROM ratings SEMI JOIN user_profiles USING (user_id)),
n AS (WITH ratings AS (FROM remaining) {BUSINESS_MEANS})
SELECT business_id, o.n_raters - coalesce(n.n_raters, 0) AS n_erased, coalesce(n.n_raters, 0) AS n_raters,
       n.rater_mean, n.distinct_mean
FROM o LEFT JOIN n USING (business_id)
"""
