"""Errors of served scores against the ratings that users gave soon afterwards.

A score matches every rating of its pair within a time window after it, so a hot pair can have up to
(scores x ratings) matches. Their errors are summed without materializing that range join. With time split into
blocks one window long, the window before a rating is a prefix of its own block plus a suffix of the
previous block. Both parts are running totals over the scores, one forwards and the other backwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.functions.times import MICROS_PER_HOUR, utc_date
from starcast.operators.skew import lookup, running_totals
from starcast.schemas import PAIR_KEYS

ERROR_SUM_COLUMNS = ["n_matched", "squares", "misses"]


def incremental_error_sums(
    scores: DataFrame, ratings: DataFrame, within_hours: int
) -> DataFrame:
    """Return the match count and the sums of squared and absolute errors per ``predictor`` and UTC ``event_day``.

    ``scores`` has ``predictor`` and ``score``, and ``ratings`` has ``stars``. Both have the two ids,
    ``time`` and ``is_new``. A match counts if either side is new, so the sums are additive across batches.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    rating_counts = ratings.groupBy(
        *PAIR_KEYS, "stars", "time", col("is_new").alias("new_rating")
    ).count()
    labels = rating_counts.select(*PAIR_KEYS, "stars", "new_rating").distinct()
    score_events = lookup(scores, labels, PAIR_KEYS, "inner").filter(
        "is_new OR new_rating"
    )
    rating_events = lookup(
        rating_counts,
        scores.select(*PAIR_KEYS, "predictor").distinct(),
        PAIR_KEYS,
        "inner",
    )

    events = score_events.unionByName(
        rating_events, allowMissingColumns=True
    ).selectExpr(
        "*",
        "score IS NULL AS is_rating",
        f"pmod(unix_micros(time), {window_micros}) AS offset",
    )
    directed_events = events.selectExpr(
        "*", "explode(array(1, -1)) AS direction"
    ).selectExpr(
        "*",
        f"unix_micros(time) - offset + if(direction = -1 AND NOT is_rating, {window_micros}, 0) AS block",
        "direction * offset AS position",
    )
    error = col("score") - col("stars")
    terms = dict(
        zip(
            ERROR_SUM_COLUMNS,
            [error.isNotNull().cast("int"), error * error, F.abs(error)],
            strict=True,
        )
    )
    keys = [*PAIR_KEYS, "predictor", "stars", "new_rating", "block", "direction"]
    totals = running_totals(
        directed_events, keys, ["position", "is_rating"], terms
    ).filter("is_rating AND n_matched > 0")
    by_day = totals.groupBy("predictor", utc_date(col("time")).alias("event_day"))
    return by_day.agg(
        *(F.sum(col("count") * col(name)).alias(name) for name in ERROR_SUM_COLUMNS)
    )
