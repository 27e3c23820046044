"""DuckDB SQL for the queries in ``recommendations``."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    clamp_sql,
    floor_power_of_two_sql,
)
from starcast.plans.neighborhood_sql import similarity_index_sql


def _candidates_sql(deduped_ratings: str) -> str:
    return f"""
SELECT * FROM (
    SELECT user_id, neighbor_id AS business_id,
           round({clamp_sql("sum(weight * stars) / sum(weight)")}, 9) AS score, count(*) AS support
    FROM ({deduped_ratings}) JOIN ({similarity_index_sql(deduped_ratings)}) USING (business_id) GROUP BY user_id, neighbor_id
) ANTI JOIN ({deduped_ratings}) USING (user_id, business_id)
"""


def _recommendations_sql(deduped_ratings: str) -> str:
    return f"""
SELECT user_id, business_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, support DESC, business_id)::INT AS rank,
       score, support
FROM ({_candidates_sql(deduped_ratings)}) QUALIFY rank <= 10
"""


def _top_unrated_sql(users: str, business_scores: str, deduped_ratings: str) -> str:
    return f"""
SELECT user_id, business_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id)::INT AS rank, score
FROM (SELECT * FROM ({users}), ({business_scores})) ANTI JOIN ({deduped_ratings}) USING (user_id, business_id)
QUALIFY rank <= 10
"""


RECOMMENDED_BUSINESSES = _recommendations_sql(DEDUPLICATED_RATINGS)

BUSINESS_AUDIENCES = f"""
SELECT business_id, user_id,
       row_number() OVER (PARTITION BY business_id ORDER BY score DESC, support DESC, user_id)::INT AS rank,
       score, support, count(*) OVER (PARTITION BY business_id) AS n_candidates
FROM ({_candidates_sql(DEDUPLICATED_RATINGS)}) QUALIFY rank <= 100
"""

BEST_UNRATED_BUSINESSES = _top_unrated_sql(
    f"SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL UNION SELECT user_id FROM ({DEDUPLICATED_RATINGS})",
    f"""SELECT business_id, round((sum(stars) + 30) / (count(*) + 10), 9) AS score
        FROM ({DEDUPLICATED_RATINGS}) GROUP BY ALL""",
    DEDUPLICATED_RATINGS,
)

_IS_HELD_OUT = "seq = max(seq) OVER (PARTITION BY user_id) AND count(*) OVER (PARTITION BY user_id) >= 2"
_HOLDOUT_RECOMMENDATIONS = {
    "neighbors": _recommendations_sql("FROM remaining"),
    "most_rated": _top_unrated_sql(
        "SELECT user_id FROM hidden",
        "SELECT business_id, count(*) AS score FROM remaining GROUP BY ALL",
        "FROM remaining",
    ),
}

RECOMMENDATION_HIT_RATE = f"""
WITH hidden AS (FROM ({DEDUPLICATED_RATINGS}) QUALIFY {_IS_HELD_OUT}),
remaining AS (FROM ({DEDUPLICATED_RATINGS}) QUALIFY NOT ({_IS_HELD_OUT}))
""" + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method, count(*) AS n_users, count(rank) AS n_hits,
           avg((rank IS NOT NULL)::DOUBLE) AS hit_rate, avg(coalesce(1 / rank, 0)) AS mrr
    FROM hidden LEFT JOIN ({recommendations}) USING (user_id, business_id)
    """ for method, recommendations in _HOLDOUT_RECOMMENDATIONS.items()
)

RECOMMENDATION_COVERAGE = f"""
SELECT {floor_power_of_two_sql("raters")} AS min_raters, count(*) AS n_businesses, count(slots) AS n_recommended,
       coalesce(sum(slots), 0)::BIGINT AS n_slots,
       coalesce(sum(slots), 0) / sum(sum(slots)) OVER () AS slot_share,
       sum(raters) / sum(sum(raters)) OVER () AS rating_share
FROM (SELECT business_id, count(*) AS raters FROM ({DEDUPLICATED_RATINGS}) GROUP BY ALL)
LEFT JOIN (SELECT business_id, count(*) AS slots FROM ({RECOMMENDED_BUSINESSES}) GROUP BY ALL)
USING (business_id) GROUP BY 1
"""
