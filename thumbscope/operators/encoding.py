"""Feature scaling and one-hot encoding, fitted on training data and applicable to any dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize


@dataclass(frozen=True)
class FeatureScale:
    """A feature's training mean and population standard deviation; None without training rows."""

    mean: float | None
    deviation: float | None

    def apply(self, feature: str) -> Column:
        """Return the z-score of the column ``feature``."""
        if self.mean is None:
            return lit(None).cast("double")
        return (col(feature) - self.mean) / self.deviation


def fit_scales(train_df: DataFrame, features: Sequence[str]) -> dict[str, FeatureScale]:
    """Fit every feature's scale in one pass. A constant feature gets a z-score of exactly 0."""
    stats = train_df.selectExpr(
        *(f"array(avg({x}), stddev_pop({x}), min({x}), max({x}))" for x in features)
    ).first()
    scales = {}
    for feature, (mean, stddev, min_value, max_value) in zip(features, stats):
        is_constant = mean is not None and min_value == max_value
        scales[feature] = (
            FeatureScale(min_value, 1.0) if is_constant else FeatureScale(mean, stddev)
        )
    return scales


def fit_one_hot_indices(
    train_df: DataFrame, group_col: str, index_col: str
) -> DataFrame:
    """Assign each training group a 0-based one-hot index, ordered by its id cast to string.

    The index is the sparse form of a one-hot vector. It is returned as a lookup table to join on,
    because there may be too many groups for a model object to hold.
    """
    groups = train_df.select(group_col).dropna().distinct()
    numbered_df = number_rows(groups, [col(group_col).cast("string")], index_col)
    return materialize(numbered_df.withColumn(index_col, col(index_col) - 1))
