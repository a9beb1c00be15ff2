"""Jobs that run studies and models and persist their results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from thumbscope.operators.encoding import FeatureScale
from thumbscope.operators.joins import lookup
from thumbscope.operators.logistic import LogisticModel
from thumbscope.operators.summaries import stack
from thumbscope.plans import modelling
from thumbscope.plans.studies import Study
from thumbscope.runtime import materialize
from thumbscope.sources.store import TableStore

log = logging.getLogger(__name__)

_INTERCEPT = "intercept"


def write_study(study: Study, results_store: TableStore) -> DataFrame:
    """Write a study's tables and ``summary`` together, and return the persisted summary."""
    written_tables = results_store.write({"summary": study.summary, **study.tables})
    log.info("delivered %s to %s", ", ".join(written_tables), results_store.root)
    return written_tables["summary"]


def fit_confirmatory_model(reviews: DataFrame) -> Study:
    """Test whether the playtime effect holds after controlling for length, votes and game."""
    fit = modelling.fit_with_holdout(reviews)
    tables = {
        "feature_coverage": modelling.compute_feature_coverage(reviews),
        "split": fit.rows.select("recommendationid", "is_test"),
        "odds_ratios": modelling.build_odds_ratio_table(
            reviews.sparkSession, odds_ratio=fit.model
        ),
    }
    return Study(modelling.evaluate_model(fit), tables)


def train_model(reviews: DataFrame, registry: TableStore) -> None:
    """Fit the fixed-effects model on all usable reviews and save it as two tables.

    ``model_terms`` holds the intercept and each feature's scaling and weight; ``game_effects`` has
    one row per training game. Single-class data has no optimum, so the weights are saved as null.
    """
    train_df = materialize(modelling.model_features(reviews).drop("recommendationid"))
    model = modelling.fit_recommend_model(train_df)
    if model is None:
        terms = {_INTERCEPT: (0.0, 1.0, None)}
        effects_df = train_df.selectExpr("app_id", "double(null) as effect").distinct()
    else:
        terms = {_INTERCEPT: (0.0, 1.0, model.intercept)} | {
            name: (scale.mean, scale.deviation, model.weights[name])
            for name, scale in model.scales.items()
        }
        effects_df = model.effects
    term_rows = {
        term: {
            c: lit(x).cast("double")
            for c, x in zip(("mean", "deviation", "weight"), values)
        }
        for term, values in terms.items()
    }
    terms_df = reviews.sparkSession.range(1, numPartitions=1).select(
        stack("term", term_rows)
    )
    registry.write({"model_terms": terms_df, "game_effects": effects_df})


def load_model(registry: TableStore) -> LogisticModel | None:
    """Load the model saved by :func:`train_model`, or return None if its weights are null."""
    terms = {row.term: row for row in registry.read("model_terms").collect()}
    intercept = terms.pop(_INTERCEPT).weight
    if intercept is None:
        return None
    return LogisticModel(
        scales={
            name: FeatureScale(row.mean, row.deviation) for name, row in terms.items()
        },
        intercept=intercept,
        weights={name: row.weight for name, row in terms.items()},
        group="app_id",
        effects=registry.read("game_effects"),
    )


def score_deliveries(deliveries: DataFrame, registry: TableStore) -> DataFrame:
    """Predict each distinct delivery's recommendation ``probability`` with the saved model."""
    features_df = modelling.build_delivery_features(deliveries)
    model = load_model(registry)
    if model is None:
        known_games = registry.read("game_effects").selectExpr(
            "app_id", "true as known_group"
        )
        scored_df = lookup(
            modelling.score(None, features_df), known_games, "app_id", "left"
        )
    else:
        scored_df = model.score(features_df)
    return scored_df.selectExpr(
        "delivery_id", "app_id", "known_group is true as known_game", "probability"
    )
