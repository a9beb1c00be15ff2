"""Queries that build, evaluate and apply the models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from thumbscope.jobs import analyse
from thumbscope.operators import sampling
from thumbscope.plans import modelling
from thumbscope.runtime import new_run_folder
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, and log how many reviews were dropped."""
    reviews = read_table(spark, data_dir, "reviews")
    audit_store = TableStore(spark, new_run_folder(spark, "audit"))
    audit_store.write({"feature_coverage": modelling.compute_feature_coverage(reviews)})
    coverage = audit_store.read("feature_coverage").first()
    log.info("dropped %d of %d reviews", coverage.n_dropped, coverage.n_reviews)
    return modelling.model_features(reviews)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random 25% of each review class to the test set."""
    labels = read_table(spark, data_dir, "reviews").select(
        "recommendationid", "voted_up"
    )
    return sampling.stratified_split(labels, "voted_up", "recommendationid")


def encode_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode staged reviews using the scaling and game indicators fitted on published reviews."""
    return modelling.encode_deliveries(
        *read_tables(spark, data_dir, "reviews", "staged_reviews")
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each individual feature, along with the majority-class baseline."""
    return modelling.compute_single_feature_auc(read_table(spark, data_dir, "reviews"))


def refund_window_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the confirmatory model and write its split, odds ratios, holdout AUC and baseline."""
    study = analyse.fit_confirmatory_model(read_table(spark, data_dir, "reviews"))
    return analyse.write_study(study, TableStore(spark, new_run_folder(spark, "model")))


def recommend_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the reviews, and predict the recommendation probability for all of them."""
    fit = modelling.fit_with_holdout(read_table(spark, data_dir, "reviews"))
    predictions = modelling.score(fit.model, fit.rows)
    return predictions.select(
        "recommendationid", "app_id", "label", "is_test", "probability"
    )


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the model's predicted probabilities on the holdout set."""
    return modelling.compute_calibration(
        modelling.fit_with_holdout(read_table(spark, data_dir, "reviews"))
    )


def score_staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the published reviews, then load it to score staged reviews."""
    reviews, staged_reviews = read_tables(spark, data_dir, "reviews", "staged_reviews")
    registry = TableStore(spark, new_run_folder(spark, "model"))
    analyse.train_model(reviews, registry)
    return analyse.score_deliveries(staged_reviews, registry)


def odds_pooled_vs_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's odds ratio with and without game fixed effects."""
    return modelling.compare_pooled_and_fixed_effect_odds(
        read_table(spark, data_dir, "reviews")
    )


def playtime_slope_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of playtime on recommendation separately for each game."""
    return modelling.fit_playtime_slope_by_game(read_table(spark, data_dir, "reviews"))


def language_effects_net_of_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's effect on the recommendation rate, controlling for game."""
    return modelling.estimate_language_effects(read_table(spark, data_dir, "reviews"))
