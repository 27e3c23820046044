"""The six profile features used as model inputs."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    avg,
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from starcast.functions.validity import finite_or_null
from starcast.operators.ratings import project_pairs, filter_valid_ratings
from starcast.operators.skew import latest_per_key, lookup
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize

# Maps profile columns to feature names, in feature vector order.
PROFILE_FEATURES = {
    USER: {
        "review_count": "user_review_count",
        "average_stars": "user_average_stars",
        "useful": "user_useful",
        "fans": "user_fans",
    },
    BUSINESS: {"stars": "business_stars", "review_count": "business_review_count"},
}
FEATURES = [
    name for features in PROFILE_FEATURES.values() for name in features.values()
]


def get_latest_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Return each id's latest profile, without merging in older values. NaN and infinities become null."""
    latest = latest_per_key(
        profiles.filter(col(key).isNotNull()), [key], list(PROFILE_FEATURES[key])
    )
    double_columns = [name for name, dtype in latest.dtypes if dtype == "double"]
    return latest.withColumns(
        {name: finite_or_null(col(name)) for name in double_columns}
    )


def profile_features(profiles: DataFrame, key: str) -> DataFrame:
    """Return the latest user or business profiles with columns renamed to their feature names."""
    return get_latest_profiles(profiles, key).withColumnsRenamed(PROFILE_FEATURES[key])


def count_missing_features() -> Column:
    """Count the nulls among a row's six features."""
    return reduce(add, (col(name).isNull().cast("int") for name in FEATURES))


def unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each row into six rows with the ``id_columns``, a ``feature`` and its nullable ``value``.

    The value is a struct of a double (``rough``) and a bigint (``whole``), to keep counts beyond double precision.
    """
    values = (
        when(
            isnotnull(name),
            expr(
                f"struct(double({name}) AS rough, try_cast({name} AS bigint) AS whole)"
            ),
        )
        for name in FEATURES
    )
    return (
        df.select(*id_columns, *values)
        .toDF(*id_columns, *FEATURES)
        .unpivot(list(id_columns), FEATURES, "feature", "value")
    )


class Profiles:
    """Feature tables for all users and all businesses."""

    def __init__(self, users: DataFrame, businesses: DataFrame):
        self.users = users
        self.businesses = businesses

    @classmethod
    def current(
        cls, user_profiles: DataFrame, business_profiles: DataFrame
    ) -> Profiles:
        """Build from profile tables that may contain duplicate ids, keeping the latest record per id."""
        return cls(
            profile_features(user_profiles, USER),
            profile_features(business_profiles, BUSINESS),
        )

    def stored(self) -> Profiles:
        """Materialize the features to scratch tables, for jobs that look them up repeatedly."""
        users, businesses = run_concurrently(
            self.users.sparkSession,
            lambda: materialize(self.users, "user-features"),
            lambda: materialize(self.businesses, "business-features"),
        )
        return Profiles(users, businesses)

    def attach(self, pairs: DataFrame, strict: bool = False) -> DataFrame:
        """Join the six features to every row. A missing feature is null, or fails the job if ``strict``."""
        enriched = lookup(lookup(pairs, self.users, USER), self.businesses, BUSINESS)
        if not strict:
            return enriched
        error_message = format_string(
            "Missing profile feature for user %s and business %s", *PAIR_KEYS
        )
        return enriched.filter(
            assert_true(count_missing_features() == 0, error_message).isNull()
        )

    def means(self) -> dict[str, float]:
        """Return each feature's mean over all profiles, or 0 if it has no non-null values."""

        def compute_means(df: DataFrame) -> dict[str, float]:
            feature_columns = [name for name in df.columns if name in FEATURES]
            return (
                df.agg(*(zeroifnull(avg(name)).alias(name) for name in feature_columns))
                .first()
                .asDict()
            )

        spark = self.users.sparkSession
        user_means, business_means = run_concurrently(
            spark,
            lambda: compute_means(self.users),
            lambda: compute_means(self.businesses),
        )
        return user_means | business_means


def labelled_features(
    ratings: DataFrame, profiles: Profiles, strict: bool = False
) -> DataFrame:
    """Return every valid rating, including duplicates, with its features and its stars as ``label``."""
    return profiles.attach(
        filter_valid_ratings(ratings).withColumnRenamed("stars", "label"), strict
    )


def feature_vectors(requests: DataFrame, profiles: Profiles) -> DataFrame:
    """Return each request's ``features`` array, with nulls imputed from the profile means, and ``n_imputed``."""
    means = profiles.means()
    vector = array(
        *(coalesce(col(name).cast("double"), lit(means[name])) for name in FEATURES)
    )
    enriched = profiles.attach(project_pairs(requests))
    return enriched.select(
        "seq",
        *PAIR_KEYS,
        vector.alias("features"),
        count_missing_features().alias("n_imputed"),
    )
