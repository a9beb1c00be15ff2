"""Models of whether a review recommends its game, controlling for game fixed effects."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from thumbscope.functions.measures import REFUND_WINDOW_MINUTES, review_length
from thumbscope.functions.rates import percent, sigmoid
from thumbscope.operators.distributions import count_values
from thumbscope.operators.encoding import fit_scales, fit_one_hot_indices
from thumbscope.operators.group_slopes import fit_group_slopes
from thumbscope.operators.joins import lookup
from thumbscope.operators.logistic import LogisticModel, fit_logistic
from thumbscope.operators.ranks import roc_auc
from thumbscope.operators.sampling import SEED, stratified_split
from thumbscope.operators.summaries import merge_summaries, stack, fill_missing_labels
from thumbscope.operators.two_way import level_effects
from thumbscope.operators.within_group import MIN_PER_SIDE
from thumbscope.plans.corpus import recommend_rate, vote_counts
from thumbscope.runtime import materialize, run_concurrently

# Maps each feature to the short name used in its z-score and odds ratio columns.
FEATURES = {
    "log_playtime": "playtime",
    "log_review_len": "length",
    "log_votes_up": "votes",
    "has_funny": "funny",
}

_HAS_FEATURES = "votes_funny is not null and playtime_at_review >= 0 and votes_up >= 0"
_IS_USABLE = f"voted_up is not null and {_HAS_FEATURES}"


def _features() -> list[Column]:
    return [
        log1p("playtime_at_review").alias("log_playtime"),
        log1p(review_length()).alias("log_review_len"),
        log1p("votes_up").alias("log_votes_up"),
        (col("votes_funny") >= 1).cast("int").alias("has_funny"),
    ]


def model_features(reviews: DataFrame) -> DataFrame:
    """Build the feature table from the reviews that have a label and all four features."""
    label = col("voted_up").cast("int").alias("label")
    return reviews.filter(_IS_USABLE).select(
        "recommendationid", "app_id", label, *_features()
    )


def compute_feature_coverage(reviews: DataFrame) -> DataFrame:
    """Count the reviews included in and dropped from the feature table."""
    return reviews.selectExpr(
        "count(*) as n_reviews",
        f"count_if({_IS_USABLE}) as n_kept",
        f"count(*) - count_if({_IS_USABLE}) as n_dropped",
    )


def build_delivery_features(deliveries: DataFrame) -> DataFrame:
    """Build one row per distinct delivery that has all four features; no label is required."""
    features = deliveries.filter(_HAS_FEATURES).select(
        "delivery_id", "app_id", *_features()
    )
    return features.dropDuplicates(["delivery_id"])


def fit_recommend_model(
    train_df: DataFrame, fixed_effects: bool = True
) -> LogisticModel | None:
    """Fit the logistic model on a materialized feature table; return None unless both labels occur."""
    return fit_logistic(
        train_df, "label", list(FEATURES), "app_id" if fixed_effects else None
    )


def score(model: LogisticModel | None, df: DataFrame) -> DataFrame:
    """Add the model's ``log_odds`` and ``probability``, which are null if there is no model."""
    if model is None:
        return df.selectExpr(
            "*", "double(null) as log_odds", "double(null) as probability"
        )
    return model.score(df).drop("known_group")


class HeldOutFit(NamedTuple):
    """The feature ``rows``, flagged by ``is_test``, and the ``model`` fitted on the training split."""

    rows: DataFrame
    model: LogisticModel | None


def fit_with_holdout(reviews: DataFrame, seed: int = SEED) -> HeldOutFit:
    """Hold out a stratified 25% test set and fit scaling, fixed effects and weights on the rest."""
    features = materialize(model_features(reviews))
    split_df = materialize(
        stratified_split(features, "label", "recommendationid", seed=seed)
    )
    return HeldOutFit(split_df, fit_recommend_model(split_df.filter("not is_test")))


def _odds_ratio_columns(model: LogisticModel | None) -> dict[str, Column]:
    ratios = model.odds_ratios() if model else dict.fromkeys(FEATURES)
    return {feature: lit(ratio).cast("double") for feature, ratio in ratios.items()}


def _majority_class_share(n_pos: Column, n_neg: Column) -> Column:
    return try_divide(greatest(n_pos, n_neg), n_pos + n_neg)


def evaluate_model(fit: HeldOutFit) -> DataFrame:
    """Return one row with the test AUC, the majority-class baseline and the odds ratios."""
    is_pos = col("label") == 1
    dataset_stats = fit.rows.agg(
        count("*").alias("n_rows"),
        count_if("is_test").alias("n_test"),
        _majority_class_share(count_if(is_pos), count_if(~is_pos)).alias("baseline"),
    )
    auc = roc_auc(
        materialize(score(fit.model, fit.rows.filter("is_test"))),
        col("log_odds"),
        is_pos,
    )
    odds_ratios = {
        f"odds_{FEATURES[feature]}": when(col("auc").isNotNull(), ratio)
        for feature, ratio in _odds_ratio_columns(fit.model).items()
    }
    return merge_summaries(dataset_stats, auc.select("auc")).withColumns(odds_ratios)


def compute_calibration(fit: HeldOutFit, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed rates on the test set, in equal-width probability bins."""
    scored = score(fit.model, fit.rows.filter("is_test")).filter(
        "probability is not null"
    )
    bin_no = least(floor(col("probability") * n_bins), lit(n_bins - 1)).cast("int")
    return scored.groupBy(bin_no.alias("bin_no")).agg(
        count("*").alias("n_reviews"),
        (100 * avg("probability")).alias("predicted_rate"),
        (100 * avg("label")).alias("observed_rate"),
    )


def build_odds_ratio_table(
    spark: SparkSession, **models: LogisticModel | None
) -> DataFrame:
    """Build a table of odds ratios with one row per feature and one column per model."""
    odds_ratios = {name: _odds_ratio_columns(model) for name, model in models.items()}
    rows = {
        feature: {name: odds_ratios[name][feature] for name in models}
        for feature in FEATURES
    }
    return spark.range(1, numPartitions=1).select(stack("feature", rows))


def compare_pooled_and_fixed_effect_odds(reviews: DataFrame) -> DataFrame:
    """Fit the model with and without game fixed effects to show confounding by game."""
    features = materialize(model_features(reviews).drop("recommendationid"))
    pooled_model, fixed_effects_model = run_concurrently(
        features.sparkSession,
        lambda: fit_recommend_model(features, fixed_effects=False),
        lambda: fit_recommend_model(features),
    )
    return build_odds_ratio_table(
        features.sparkSession, odds_pooled=pooled_model, odds_fixed=fixed_effects_model
    )


def compute_single_feature_auc(reviews: DataFrame) -> DataFrame:
    """Compute each feature's univariate ROC AUC for separating positive and negative reviews."""
    scores = stack(
        "feature", {name: {"score": col(name).cast("double")} for name in FEATURES}
    )
    unpivoted = model_features(reviews).select("label", scores)
    auc_by_feature = roc_auc(unpivoted, col("score"), col("label") == 1, ["feature"])
    filled = fill_missing_labels(
        auc_by_feature, {"feature": FEATURES}, zero=["n_pos", "n_neg"]
    )
    return filled.withColumn(
        "baseline", _majority_class_share(col("n_pos"), col("n_neg"))
    )


def encode_deliveries(reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Apply the scaling and one-hot game indices fitted on ``reviews`` to labelled deliveries."""
    train_df = model_features(reviews)
    scales, game_indices = run_concurrently(
        reviews.sparkSession,
        lambda: fit_scales(train_df, list(FEATURES)),
        lambda: fit_one_hot_indices(train_df, "app_id", "game_index"),
    )
    delivery_features = build_delivery_features(
        deliveries.filter("voted_up is not null")
    )
    return lookup(delivery_features, game_indices, "app_id", "left").select(
        "delivery_id",
        "app_id",
        *(
            scales[name].apply(name).alias(f"z_{short_name}")
            for name, short_name in FEATURES.items()
        ),
        col("game_index").cast("int"),
        lit(game_indices.count()).cast("int").alias("n_indicators"),
    )


def fit_playtime_slope_by_game(
    reviews: DataFrame, min_per_class: int = MIN_PER_SIDE
) -> DataFrame:
    """Fit a logistic regression on log playtime for each game with enough reviews in both classes."""
    valid_reviews = reviews.filter("voted_up is not null and playtime_at_review >= 0")
    eligible_games = materialize(
        vote_counts(valid_reviews, "app_id")
        .selectExpr("app_id", "n_up as n_pos", "n_voted - n_up as n_neg")
        .filter(least("n_pos", "n_neg") >= min_per_class)
    )
    train_df = lookup(
        valid_reviews.select("app_id", "playtime_at_review", "voted_up"),
        eligible_games,
        "app_id",
        "left_semi",
    )
    counts = count_values(
        train_df, ["app_id"], col("playtime_at_review"), n_pos=col("voted_up")
    )
    coefficients = fit_group_slopes(
        materialize(counts.selectExpr("app_id", "log1p(value) as x", "n", "n_pos")),
        "app_id",
    )
    log_odds_at_refund_limit = col("intercept") + col("slope") * math.log1p(
        REFUND_WINDOW_MINUTES
    )
    return eligible_games.join(coefficients, "app_id").select(
        *eligible_games.columns,
        exp("slope").alias("odds_ratio"),
        (100 * sigmoid(log_odds_at_refund_limit)).alias("rate_at_two_hours"),
    )


def estimate_language_effects(reviews: DataFrame) -> DataFrame:
    """Return each language's recommendation rate, both raw and adjusted for its mix of games."""
    counts = materialize(
        vote_counts(reviews.filter("voted_up is not null"), "app_id", "language")
    )
    outcomes = counts.selectExpr(
        "app_id", "language", "n_voted as n", "100D * n_up as total"
    )
    overall_rate = counts.agg(percent(F.sum("n_up"), F.sum("n_voted"))).scalar()
    language_counts = counts.groupBy("language").agg(
        *(F.sum(c).alias(c) for c in ("n_voted", "n_up"))
    )
    return language_counts.join(
        level_effects(outcomes, "app_id", "language"), "language"
    ).select(
        "language",
        col("n_voted").alias("n_reviews"),
        recommend_rate().alias("raw_rate"),
        (overall_rate + col("effect")).alias("adjusted_rate"),
    )
