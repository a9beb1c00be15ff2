"""Per-group logistic regression on a single feature, with all groups fitted at once.

Each Newton iteration updates all active groups in one aggregation, and converged groups are
excluded from later iterations. No group's data has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from thumbscope.functions.rates import sigmoid, softplus
from thumbscope.operators.joins import repeated_lookup
from thumbscope.operators.logistic import (
    LOSS_TOLERANCE,
    MAX_STEPS,
    TOLERANCE,
    ConvergenceError,
)
from thumbscope.operators.summaries import union_all
from thumbscope.runtime import materialize


def fit_group_slopes(counts: DataFrame, group: str, penalty: float = 1.0) -> DataFrame:
    """Fit a logistic regression per group and return its ``intercept`` and ``slope``.

    ``counts`` is a materialized table with the row count ``n`` and positive count ``n_pos`` per
    group and ``x``. Every group must contain both labels. Each fit minimizes its summed log loss
    plus half the ``penalty`` times the squared slope.
    """
    # Parameterize as level + slope * (x - centre) to keep the two parameters nearly independent.
    active = materialize(
        counts.groupBy(group)
        .agg(
            expr("sum(n * x) / sum(n) as centre"),
            expr("ln(sum(n_pos) / sum(n - n_pos)) as level"),
        )
        .selectExpr(
            "*",
            "0D as slope",
            "level as best_level",
            "0D as best_slope",
            "double('inf') as best_loss",
        )
    )
    state_cols, converged_dfs = active.columns, []
    with repeated_lookup(counts, active, group) as join_state:
        for _ in range(MAX_STEPS):
            updated = materialize(
                _newton_update(join_state(active), state_cols, penalty)
            )
            converged_dfs.append(updated.filter("converged"))
            active = updated.filter("not converged").select(*state_cols)
            if active.isEmpty():
                return union_all(converged_dfs).selectExpr(
                    group, "level - slope * centre as intercept", "slope"
                )
    raise ConvergenceError(f"some groups' fits did not converge in {MAX_STEPS} steps")


def _newton_update(df: DataFrame, state_cols: list[str], penalty: float) -> DataFrame:
    """Take a Newton step per group if its loss fell, else backtrack halfway to its best fit."""
    group, *passthrough_cols = state_cols
    eta = col("eta")
    return (
        df.selectExpr("*", "x - centre as dx", "level + slope * (x - centre) as eta")
        .withColumns(
            {"p": sigmoid(eta), "if_neg": softplus(eta), "if_pos": softplus(-eta)}
        )
        .groupBy(group)
        .agg(
            *(expr(f"max({name}) as {name}") for name in passthrough_cols),
            expr("sum(n_pos * if_pos + (n - n_pos) * if_neg) as log_loss"),
            expr("sum(n * p - n_pos) as g0"),
            expr(f"sum((n * p - n_pos) * dx) + {penalty}D * max(slope) as g1"),
            expr("sum(n * p * (1 - p)) as h00"),
            expr("sum(n * p * (1 - p) * dx) as h01"),
            expr(f"sum(n * p * (1 - p) * dx * dx) + {penalty}D as h11"),
        )
        .selectExpr(
            "*",
            f"log_loss + {penalty}D * slope * slope / 2 as loss",
            "try_divide(h01 * g1 - h11 * g0, h00 * h11 - h01 * h01) as d_level",
            "try_divide(h01 * g0 - h00 * g1, h00 * h11 - h01 * h01) as d_slope",
        )
        .selectExpr(
            "*",
            f"loss <= best_loss * (1 + {LOSS_TOLERANCE}D) and d_slope is not null as fell",
        )
        .selectExpr(
            group,
            "centre",
            "if(fell, level + d_level, (level + best_level) / 2) as level",
            "if(fell, slope + d_slope, (slope + best_slope) / 2) as slope",
            "if(fell, level, best_level) as best_level",
            "if(fell, slope, best_slope) as best_slope",
            "if(fell, loss, best_loss) as best_loss",
            f"fell and -(g0 * d_level + g1 * d_slope) / 2 < {TOLERANCE}D as converged",
        )
    )
