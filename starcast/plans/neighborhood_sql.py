"""DuckDB SQL for the queries in ``neighborhood``."""

from starcast.plans.inputs_sql import (
    DEDUPLICATED_RATINGS,
    LABELLED_REQUESTS,
    REQUESTED_PAIRS,
    REQUESTS_WITH_IDS,
    UNIQUE_EVENTS,
    VALID_RATINGS,
    clamp_sql,
    split_into_blocks_sql,
    latest_per_key_sql,
)


def _neighbor_ctes(
    ratings: str = VALID_RATINGS, pairs: str = REQUESTED_PAIRS, mean: str = "distinct"
) -> str:
    """Build the WITH clause that computes item similarities and ranks the neighbours of each pair."""
    return f"""
WITH usable AS ({ratings}), pairs AS ({pairs}),
counted AS ({latest_per_key_sql("FROM usable", "user_id, business_id")}),
user_means AS (SELECT user_id, avg(DISTINCT stars) AS mean FROM usable GROUP BY ALL),
distinct_means AS (SELECT business_id, avg(DISTINCT stars) AS mean FROM usable GROUP BY ALL),
rater_means AS (SELECT business_id, avg(stars) AS mean FROM counted GROUP BY ALL),
centred AS (SELECT *, stars - mean AS deviation FROM counted JOIN {mean}_means USING (business_id)),
co_rated AS (
    SELECT a.business_id, b.business_id AS neighbor_id, user_id, a.stars, b.stars AS neighbor_stars,
           a.deviation AS x, b.deviation AS y
    FROM centred a JOIN centred b USING (user_id)
),
moments AS (
    SELECT *, CASE WHEN norm = 0 OR neighbor_norm = 0 THEN 1 ELSE dot / (norm * neighbor_norm) END AS cosine
    FROM (
        SELECT business_id, neighbor_id, count(*) AS n_common, sum(x * y) AS dot,
               sqrt(sum(x * x)) AS norm, sqrt(sum(y * y)) AS neighbor_norm
        FROM co_rated GROUP BY ALL
    )
),
candidates AS (
    SELECT p.user_id, p.business_id, c.business_id AS neighbor_id, c.stars AS neighbor_stars
    FROM pairs p JOIN counted c USING (user_id) WHERE p.business_id IN (SELECT business_id FROM counted)
),
compared AS (SELECT DISTINCT business_id, neighbor_id FROM candidates),
weights AS (
    SELECT c.business_id, c.neighbor_id, coalesce(n_common, 0) AS n_common,
           round(CASE WHEN m.n_common > 0 THEN cosine WHEN a.mean = 0 OR b.mean = 0 THEN 0
                      ELSE least(a.mean / b.mean, b.mean / a.mean) END, 9) AS weight,
           CASE WHEN m.n_common IS NULL THEN 'mean_ratio'
                WHEN norm = 0 OR neighbor_norm = 0 THEN 'zero_norm' ELSE 'pearson' END AS rule
    FROM compared c LEFT JOIN moments m USING (business_id, neighbor_id)
    JOIN {mean}_means a ON a.business_id = c.business_id JOIN {mean}_means b ON b.business_id = c.neighbor_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, business_id ORDER BY weight DESC, neighbor_id) AS rank
    FROM candidates JOIN weights USING (business_id, neighbor_id)
)
"""


def predictions_sql(
    ratings: str = VALID_RATINGS,
    pairs: str = REQUESTED_PAIRS,
    mean: str = "distinct",
    k: int = 50,
) -> str:
    """Build SQL for item-based CF predictions, given queries for valid ratings and distinct pairs."""
    return f"""{_neighbor_ctes(ratings, pairs, mean)},
scores AS (
    SELECT user_id, business_id, sum(weight * neighbor_stars) / sum(weight) AS score
    FROM ranked WHERE rank <= {k} AND weight > 0 GROUP BY ALL
)
SELECT user_id, business_id,
       CASE WHEN u.mean IS NOT NULL AND b.mean IS NOT NULL THEN coalesce({clamp_sql("score")}, 3)
            ELSE coalesce(u.mean, b.mean, 3) END AS prediction,
       CASE WHEN score IS NOT NULL THEN 'cf' WHEN u.mean IS NOT NULL AND b.mean IS NOT NULL THEN 'no_positive'
            WHEN u.mean IS NOT NULL THEN 'user_mean' WHEN b.mean IS NOT NULL THEN 'item_mean'
            ELSE 'default' END AS source
FROM pairs LEFT JOIN scores USING (user_id, business_id)
LEFT JOIN user_means u USING (user_id) LEFT JOIN distinct_means b USING (business_id)
"""


def similarity_index_sql(ratings: str = VALID_RATINGS) -> str:
    """Build SQL for each business's 50 nearest neighbours, given a query for valid ratings."""
    return f"""{_neighbor_ctes(ratings, mean="rater")}
SELECT business_id, neighbor_id,
       row_number() OVER (PARTITION BY business_id ORDER BY weight DESC, neighbor_id)::INT AS rank,
       weight, n_common
FROM (SELECT *, round(cosine, 9) AS weight FROM moments)
WHERE business_id != neighbor_id AND n_common >= 3 AND weight > 0 QUALIFY rank <= 50
"""


ITEM_CF_PREDICTIONS = predictions_sql()
RATER_MEAN_PREDICTIONS = predictions_sql(mean="rater")
SIMILAR_BUSINESSES = similarity_index_sql()

TOP_NEIGHBORS = f"""{_neighbor_ctes()}
SELECT user_id, business_id, neighbor_id, rank::INT AS rank, weight, neighbor_stars
FROM ranked WHERE rank <= 50 AND weight > 0
"""

KNOWN_ITEM_PAIRS = (
    f"SELECT * FROM ({REQUESTED_PAIRS}) SEMI JOIN ({VALID_RATINGS}) USING (business_id)"
)

CANDIDATE_NEIGHBORS = f"{_neighbor_ctes()} SELECT * FROM candidates"

CO_RATINGS = f"""{_neighbor_ctes()}
SELECT business_id, neighbor_id, user_id, stars, neighbor_stars
FROM compared JOIN co_rated USING (business_id, neighbor_id) WHERE business_id != neighbor_id
"""

COMMON_RATERS = f"""{_neighbor_ctes()}
SELECT business_id, neighbor_id,
       coalesce(list_sort(list(user_id) FILTER (user_id IS NOT NULL)), []) AS user_ids,
       count(user_id) AS n_common
FROM compared LEFT JOIN co_rated USING (business_id, neighbor_id)
WHERE business_id != neighbor_id GROUP BY ALL
"""

ITEM_SIMILARITY = f"""
SELECT business_id, neighbor_id, d.n_common, d.weight AS distinct_weight, d.rule AS distinct_rule,
       r.weight AS rater_weight, r.rule AS rater_rule
FROM ({_neighbor_ctes()} FROM weights) d JOIN ({_neighbor_ctes(mean="rater")} FROM weights) r USING (business_id, neighbor_id)
"""

CO_RATING_MOMENTS = f"""{_neighbor_ctes(mean="rater")}
SELECT business_id, neighbor_id, n_common, round(dot, 9) AS dot, round(norm, 9) AS norm,
       round(neighbor_norm, 9) AS neighbor_norm
FROM moments WHERE business_id < neighbor_id
"""

COLD_START_CLASSES = f"""
WITH counted AS ({DEDUPLICATED_RATINGS})
SELECT q.seq, user_id, business_id,
       CASE WHEN u.n > 0 AND b.n > 0 THEN 'warm' WHEN u.n > 0 THEN 'new_item' WHEN b.n > 0 THEN 'new_user'
            ELSE 'new_both' END AS pair_class,
       coalesce(u.n, 0) AS n_user_ratings, coalesce(b.n, 0) AS n_business_ratings,
       stars IS NOT NULL AS already_rated
FROM ({REQUESTS_WITH_IDS}) q LEFT JOIN counted USING (user_id, business_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM counted GROUP BY ALL) u USING (user_id)
LEFT JOIN (SELECT business_id, count(*) AS n FROM counted GROUP BY ALL) b USING (business_id)
"""


def _band_sql(count_col: str) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {count_col} >= {bound} THEN {bound}" for bound in (51, 20, 5, 1, 0)
        )
        + " END"
    )


ACCURACY_BY_SEGMENT = f"""
SELECT source, {_band_sql("n_user_ratings")} AS user_band, {_band_sql("n_business_ratings")} AS business_band,
       count(*) AS n_matched, round(sqrt(avg((prediction - stars) ** 2)), 9) AS rmse,
       round(avg(abs(prediction - stars)), 9) AS mae, round(avg(prediction - stars), 9) AS bias
FROM ({LABELLED_REQUESTS}) JOIN ({ITEM_CF_PREDICTIONS}) USING (user_id, business_id)
JOIN ({COLD_START_CLASSES}) USING (seq) GROUP BY ALL
"""

_SWEEP_RESULTS = " UNION ALL ".join(f"""
    SELECT '{mean}' AS mean_kind, {k} AS k, count(*) AS n_matched,
           round(sqrt(avg((prediction - stars) ** 2)), 9) AS rmse
    FROM ({LABELLED_REQUESTS}) JOIN ({predictions_sql(mean=mean, k=k)}) USING (user_id, business_id)
    """ for mean in ("distinct", "rater") for k in (1, 5, 10, 20, 50, 100))

NEIGHBORHOOD_SIZE_SWEEP = f"""
SELECT *, row_number() OVER (ORDER BY rmse, k, mean_kind) = 1 AS is_best FROM ({_SWEEP_RESULTS})
"""


def _fold_metrics_sql(fold: int) -> str:
    test, train = (
        f"FROM ({DEDUPLICATED_RATINGS}) WHERE (seq % 5 + 5) % 5 {op} {fold}"
        for op in ("=", "!=")
    )
    return f"""
    SELECT {fold} AS fold, (SELECT count(*) {train}) AS n_train, count(*) AS n_test,
           count(*) FILTER (source != 'cf') AS n_fallback, sqrt(avg((prediction - stars) ** 2)) AS rmse
    FROM ({test}) JOIN ({predictions_sql(train, f"SELECT user_id, business_id {test}")}) USING (user_id, business_id)
    """


CROSS_VALIDATION = " UNION ALL ".join(map(_fold_metrics_sql, range(5)))

OVERLAPPING_BUSINESSES = f"""{_neighbor_ctes()},
sizes AS (SELECT business_id AS id, count(*) AS size FROM counted GROUP BY ALL HAVING size >= 5)
SELECT business_id, neighbor_id, n_common, n_common / (a.size + b.size - n_common) AS jaccard
FROM moments JOIN sizes a ON a.id = business_id JOIN sizes b ON b.id = neighbor_id
WHERE business_id < neighbor_id AND jaccard >= 0.3::DOUBLE
"""

COMMON_RATER_BLOCKS = split_into_blocks_sql(
    COMMON_RATERS, "business_id, neighbor_id", ["user_ids"], "n_common"
)

_WEEKLY_EVENTS = f"""
SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start FROM ({UNIQUE_EVENTS})
"""

# Prefix user and business ids to isolate each weekly snapshot and the frozen baseline.
_TRAINING_BY_WEEK = f"""
SELECT seq, world || ':' || user_id AS user_id, world || ':' || business_id AS business_id, stars
FROM (
    SELECT {{'is_event': false, 'time': 0, 'id': seq}} AS seq, user_id, business_id, stars, NULL AS week_start
    FROM ({VALID_RATINGS})
    UNION ALL
    SELECT {{'is_event': true, 'time': epoch_us(event_time), 'id': event_id}}, user_id, business_id, stars, week_start
    FROM ({_WEEKLY_EVENTS})
), (SELECT week_start::TEXT AS world, week_start AS as_of FROM ({_WEEKLY_EVENTS}) UNION SELECT 'frozen', NULL)
WHERE week_start IS NULL OR week_start < as_of
"""

_REQUESTS_BY_WEEK = f"""
SELECT week_start, stars, world = 'frozen' AS frozen,
       world || ':' || user_id AS user_id, world || ':' || business_id AS business_id
FROM (SELECT *, unnest(['frozen', week_start::TEXT]) AS world FROM ({_WEEKLY_EVENTS}))
"""

WEEKLY_REFRESH_BACKTEST = f"""
SELECT week_start, count(*) FILTER (frozen) AS n_events,
       count(*) FILTER (frozen AND source IN ('user_mean', 'item_mean', 'default')) AS n_frozen_cold,
       count(*) FILTER (NOT frozen AND source IN ('user_mean', 'item_mean', 'default')) AS n_refreshed_cold,
       sqrt(avg((prediction - stars) ** 2) FILTER (frozen)) AS frozen_rmse,
       sqrt(avg((prediction - stars) ** 2) FILTER (NOT frozen)) AS refreshed_rmse
FROM ({_REQUESTS_BY_WEEK})
JOIN ({predictions_sql(_TRAINING_BY_WEEK, f"SELECT DISTINCT user_id, business_id FROM ({_REQUESTS_BY_WEEK})")})
USING (user_id, business_id)
GROUP BY week_start
"""
