"""Queries on profile features and the fitted predictors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.jobs import predict, training
from starcast.models import hybrid, inspection
from starcast.models.bias import BiasModel
from starcast.models.boosting import RatingModel, TrainingSet
from starcast.models.factors import FactorModel
from starcast.models.linear import LinearModel
from starcast.operators import drift
from starcast.operators.blending import blend_with_learned_weight
from starcast.operators.features import (
    FEATURES,
    feature_vectors,
    labelled_features,
    count_missing_features,
    profile_features,
)
from starcast.operators.ratings import project_pairs
from starcast.plans.inputs import load_profiles, load_rating_matrix
from starcast.schemas import BUSINESS, PAIR_KEYS, USER
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import read_table, read_tables


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four features from each user's latest profile."""
    return profile_features(read_table(spark, data_dir, "user_profiles"), USER)


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two features from each business's latest profile."""
    return profile_features(read_table(spark, data_dir, "business_profiles"), BUSINESS)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table by joining each rating to its user and business profiles."""
    labelled = labelled_features(
        read_table(spark, data_dir, "ratings"), load_profiles(spark, data_dir)
    )
    return labelled.select(
        "seq",
        *PAIR_KEYS,
        *FEATURES,
        "label",
        (count_missing_features() == 0).alias("complete")
    )


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's feature vector, imputing missing values with the profile means."""
    return feature_vectors(
        read_table(spark, data_dir, "requests"), load_profiles(spark, data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training data and the requests, by decile."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    return drift.feature_drift(
        labelled_features(ratings, profiles), profiles.attach(project_pairs(requests))
    )


def predict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's rating with boosted trees trained on the six profile features."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    return RatingModel.fit(ratings, profiles).predict(requests, profiles)


def predict_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's rating by blending the neighbourhood score (1%) and the tree model score (99%)."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    return hybrid.predict_hybrid(
        ratings, project_pairs(requests), load_profiles(spark, data_dir)
    )


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE for the neighbourhood predictor, the tree model and their blend."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    return hybrid.compare_predictors(ratings, requests, load_profiles(spark, data_dir))


def learn_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend weight on labelled requests with an even ``seq``, and apply it to all requests."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    scored = materialize(
        hybrid.predict_hybrid(ratings, requests, load_profiles(spark, data_dir)),
        "scored",
    )
    blended = blend_with_learned_weight(scored, may_learn_from=col("seq") % 2 == 0)
    return blended.select(
        "seq",
        *PAIR_KEYS,
        "used_for_fit",
        "cf_score",
        "model_score",
        "alpha",
        "prediction"
    )


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the tree model, and return its learning curve."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    training_set = TrainingSet.of(labelled_features(ratings, profiles))
    model = training_set.fit()
    model.save(new_scratch_path(spark, "model"))
    return inspection.learning_curve(
        model, training_set, labelled_features(requests, profiles)
    )


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the tree model's splits and leaves for auditing or external scoring."""
    model = RatingModel.fit(
        read_table(spark, data_dir, "ratings"), load_profiles(spark, data_dir)
    )
    return training.export_trees(spark, model, new_scratch_path(spark, "trees"))


def model_residual_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and fitted ratings by feature value, with the gain from an additional split at each value."""
    ratings = read_table(spark, data_dir, "ratings")
    training_set = TrainingSet.of(
        labelled_features(ratings, load_profiles(spark, data_dir))
    )
    return inspection.residual_splits(training_set.fit(), training_set)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with a saved and reloaded model, including the original model's ``fitted_score``."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    model = RatingModel.fit(ratings, profiles)
    model.save(model_path)
    fitted_scores = model.score(profiles.attach(project_pairs(requests)))
    reloaded_scores = predict.score_with_saved_model(model_path, requests, profiles)
    joined = reloaded_scores.join(
        fitted_scores.select("seq", col("raw_score").alias("fitted_score")), "seq"
    )
    return joined.select("seq", *PAIR_KEYS, "fitted_score", "raw_score", "prediction")


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three hyperparameter settings on the validation set, and save the best tree model."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    return training.tune(
        ratings,
        requests,
        load_profiles(spark, data_dir),
        new_scratch_path(spark, "model"),
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the rating events, and promote the new model only if it outperforms the current one."""
    registry = training.ModelRegistry(spark, new_scratch_path(spark, "registry"))
    ratings, events, requests = read_tables(
        spark, data_dir, "ratings", "rating_events", "requests"
    )
    return training.retrain(
        registry, ratings, events, requests, load_profiles(spark, data_dir).stored()
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tree model's split gain and permutation importance for each feature."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    return inspection.feature_importance(
        RatingModel.fit(ratings, profiles), labelled_features(requests, profiles)
    )


def explain_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each request's tree model score into a base value and per-feature Shapley values."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    return inspection.explain_scores(
        RatingModel.fit(ratings, profiles), profiles.attach(project_pairs(requests))
    )


def linear_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each request's rating with least-squares linear regression on the six profile features."""
    ratings, requests = read_tables(spark, data_dir, "ratings", "requests")
    profiles = load_profiles(spark, data_dir)
    return LinearModel.fit(labelled_features(ratings, profiles)).score(
        profiles.attach(project_pairs(requests))
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested pair's rating as the global mean plus user and business biases."""
    return BiasModel.fit(load_rating_matrix(spark, data_dir)).predict(
        read_table(spark, data_dir, "requests")
    )


def predict_latent_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each requested pair's rating from ten latent factors per user and business, with fallbacks."""
    return FactorModel.fit(load_rating_matrix(spark, data_dir)).predict(
        read_table(spark, data_dir, "requests")
    )
