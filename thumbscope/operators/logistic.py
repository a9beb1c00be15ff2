"""Penalized logistic regression with any number of group effects, fitted by Newton's method.

MLlib would hold one weight per group in a local vector and send it to every task in each of about
a hundred iterations. Here the group effects stay in a DataFrame. Their block of the Hessian is
diagonal, so one aggregation per step eliminates them, and the driver only solves a system the size
of the feature set. The fit converges in a few steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, zeroifnull

from thumbscope.functions.rates import sigmoid, softplus
from thumbscope.operators.encoding import FeatureScale, fit_scales
from thumbscope.operators.joins import lookup, repeated_lookup
from thumbscope.runtime import materialize

MAX_STEPS = 100
# Once a step's predicted loss reduction is below this, so is the error remaining after that step.
TOLERANCE = 1e-7
# A relative loss increase up to this is treated as rounding error, not a failed step.
LOSS_TOLERANCE = 1e-11

# Clip effect updates so that a small group cannot diverge, which the total loss would not reveal.
_MAX_EFFECT_STEP = 2.0


class ConvergenceError(RuntimeError):
    """The fit did not converge within the maximum number of steps."""


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. Weights are per standard deviation; ``effects`` has a row per ``group``."""

    scales: dict[str, FeatureScale]
    intercept: float
    weights: dict[str, float]
    group: str | None = None
    effects: DataFrame | None = None

    def odds_ratios(self) -> dict[str, float]:
        """Return each feature's odds ratio for an increase of one standard deviation."""
        return {feature: math.exp(weight) for feature, weight in self.weights.items()}

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``probability`` and ``known_group``. Unseen groups have zero effect."""
        if self.effects is None:
            joined = rows.withColumn("effect", lit(None).cast("double"))
        else:
            joined = lookup(rows, self.effects, self.group, "left")
        terms = (self.scales[x].apply(x) * weight for x, weight in self.weights.items())
        log_odds = sum(terms, zeroifnull("effect") + self.intercept)
        return joined.select(
            *rows.columns,
            col("effect").isNotNull().alias("known_group"),
            log_odds.alias("log_odds"),
            sigmoid(log_odds).alias("probability"),
        )


def fit_logistic(
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
    group: str | None = None,
    penalty: float = 1.0,
) -> LogisticModel | None:
    """Fit a 0/1 ``label`` on standardized ``features``, an intercept and an effect per ``group``.

    Minimizes the summed log loss plus ``penalty`` / 2 times the squared weights and effects; the
    intercept is not penalized. Returns None if either label is absent, as no optimum exists.
    ``train_df`` is read once per step, so pass a materialized table without nulls.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the optimum to be unique")
    scales = fit_scales(train_df, [label, *features])
    positive_rate = scales.pop(label).mean
    if positive_rate is None or not 0 < positive_rate < 1:
        return None
    group_cols = [group] if group else []
    design = train_df.select(
        *group_cols,
        col(label).cast("double").alias("y"),
        lit(1.0).alias("x0"),
        *(scales[x].apply(x).alias(f"x{i}") for i, x in enumerate(features, start=1)),
    )
    initial_beta = np.zeros(len(features) + 1)
    initial_beta[0] = math.log(positive_rate / (1 - positive_rate))

    if group is None:
        beta, effects = _run_newton(
            lambda _: design.withColumn("effect", lit(0.0)), None, initial_beta, penalty
        )
    else:
        # Initialize from each group's log odds, shrunk to the overall value to mimic the penalty.
        prior = penalty / (1 - positive_rate), penalty / positive_rate
        log_odds = log((F.sum("y") + prior[0]) / (F.sum(1 - col("y")) + prior[1]))
        effects = materialize(
            design.groupBy(group).agg(
                (log_odds - float(initial_beta[0])).alias("effect")
            )
        )
        with repeated_lookup(design, effects, group) as join_effects:
            beta, effects = _run_newton(join_effects, effects, initial_beta, penalty)
    intercept, *weights = beta.tolist()
    return LogisticModel(
        scales, intercept, dict(zip(features, weights)), group, effects
    )


def _dot(coefficients: np.ndarray, prefix: str) -> str:
    return " + ".join(
        f"{c!r}D * {prefix}{i}" for i, c in enumerate(coefficients.tolist())
    )


def _run_newton(
    join_effects: Callable[[DataFrame | None], DataFrame],
    effects: DataFrame | None,
    beta: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, DataFrame | None]:
    """Run Newton's method from ``beta`` and ``effects``, halving the step if the loss increases."""
    group_cols = [] if effects is None else effects.columns[:1]
    accepted, step_size = None, 1.0
    for _ in range(MAX_STEPS):
        candidate = _NewtonStep(join_effects(effects), group_cols, beta, penalty)
        if accepted is None or candidate.loss <= accepted.loss * (1 + LOSS_TOLERANCE):
            accepted, step_size = candidate, 1.0
        else:
            step_size /= 2
        beta, effects = accepted.take(step_size)
        if accepted.promised_gain < TOLERANCE:
            return beta, effects
    raise ConvergenceError(f"the logistic fit did not converge in {MAX_STEPS} steps")


def _term_pairs(n_terms: int) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(n_terms), 2))


def _derivatives(rows: DataFrame, group_cols: list[str], beta: np.ndarray) -> DataFrame:
    """Sum, per group, the log ``loss`` and its gradient ``g<i>`` and Hessian ``h<i>_<j>`` by term.

    Term 0 is the intercept, so within a group its derivatives equal those of the group's effect.
    """
    sums = {
        "loss": "loss",
        **{f"g{i}": f"(p - y) * x{i}" for i in range(len(beta))},
        **{
            f"h{i}_{j}": f"p * (1 - p) * x{i} * x{j}" for i, j in _term_pairs(len(beta))
        },
    }
    return (
        rows.withColumn("eta", expr(f"effect + {_dot(beta, 'x')}"))
        .withColumns(
            {"p": sigmoid(col("eta")), "loss": softplus(expr("eta * (1 - 2 * y)"))}
        )
        .groupBy(*group_cols)
        .agg(
            expr("max(effect) as effect"),
            *(expr(f"sum({term}) as {name}") for name, term in sums.items()),
        )
    )


def _eliminate_effects(per_group: DataFrame, n_terms: int, penalty: float) -> DataFrame:
    """Sum per-group derivatives into one row, eliminating the effects via the Schur complement."""
    return per_group.selectExpr(
        f"sum(loss + {penalty}D * effect * effect / 2) as loss",
        "sum(slope * slope / curvature) as gain",
        *(f"sum(g{i} - h0_{i} * slope / curvature) as g{i}" for i in range(n_terms)),
        *(
            f"sum(h{i}_{j} - h0_{i} * h0_{j} / curvature) as h{i}_{j}"
            for i, j in _term_pairs(n_terms)
        ),
    )


class _NewtonStep:
    """The penalized loss and Newton step at the given parameters, computed in one pass."""

    def __init__(
        self, rows: DataFrame, group_cols: list[str], beta: np.ndarray, penalty: float
    ):
        self._groups = group_cols
        self._beta = beta
        self._per_group = None
        sums = _derivatives(rows, group_cols, beta)
        if group_cols:
            effect_exprs = (
                f"g0 + {penalty}D * effect as slope",
                f"h0_0 + {penalty}D as curvature",
            )
            self._per_group = materialize(sums.selectExpr("*", *effect_exprs))
            sums = _eliminate_effects(self._per_group, len(beta), penalty)
        self._sums = sums.first().asDict()
        self._ridge = np.array([0.0] + [penalty] * (len(beta) - 1))
        self._gradient = self._ridge * beta + [
            self._sums[f"g{i}"] for i in range(len(beta))
        ]
        self.loss = self._sums["loss"] + self._ridge @ beta**2 / 2

    @cached_property
    def _direction(self) -> np.ndarray:
        hessian = np.zeros((len(self._beta), len(self._beta)))
        for i, j in _term_pairs(len(self._beta)):
            hessian[i, j] = hessian[j, i] = self._sums[f"h{i}_{j}"]
        return -np.linalg.solve(hessian + np.diag(self._ridge), self._gradient)

    @property
    def promised_gain(self) -> float:
        """The loss reduction that the quadratic approximation predicts for a full step."""
        return (self._sums.get("gain", 0.0) - self._gradient @ self._direction) / 2

    def take(self, step_size: float) -> tuple[np.ndarray, DataFrame | None]:
        """Return the weights and effects after a Newton step scaled by ``step_size``."""
        beta = self._beta + step_size * self._direction
        if self._per_group is None:
            return beta, None
        delta = f"-{step_size}D * (slope + {_dot(self._direction, 'h0_')}) / curvature"
        clipped = f"greatest(-{_MAX_EFFECT_STEP}D, least({_MAX_EFFECT_STEP}D, {delta}))"
        return beta, self._per_group.selectExpr(
            *self._groups, f"effect + {clipped} as effect"
        )
