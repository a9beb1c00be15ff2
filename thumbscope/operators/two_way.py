"""Least-squares effects of one factor's levels, controlling for group fixed effects.

The model is ``outcome = group effect + level effect``. Eliminating the group effects leaves the
system ``A e = b``, where ``b`` sums each level's deviations from its groups' means and ``A`` is
the Laplacian of the graph that connects levels sharing a group.

With few levels, ``A`` is accumulated in one pass and the system is solved directly. With many,
conjugate gradients solve it without forming ``A``. Groups are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, struct

from thumbscope.operators.joins import repeated_lookup
from thumbscope.operators.logistic import ConvergenceError
from thumbscope.runtime import materialize, materialize_all

MAX_DIRECT_LEVELS = 512
MAX_GRADIENT_STEPS = 2000
_RELATIVE_RESIDUAL = 1e-10


def level_effects(
    cells: DataFrame,
    group_col: str,
    level_col: str,
    max_direct_levels: int = MAX_DIRECT_LEVELS,
) -> DataFrame:
    """Estimate the ``effect`` of each level in ``level_col``.

    ``cells`` is a materialized table with one row per group and level, holding its row count ``n``
    and the ``total`` of its outcomes. Effects have a row-weighted mean of 0 within each connected
    component of levels.
    """
    cells = cells.selectExpr(
        f"{group_col} as grp",
        f"{level_col} as lvl",
        "double(n) n",
        "double(total) total",
    )
    levels = (
        cells.select("lvl")
        .distinct()
        .orderBy("lvl")
        .limit(max_direct_levels + 1)
        .toArrow()
    )
    if 0 < levels.num_rows <= max_direct_levels:
        effects = _solve_directly(cells, levels)
    else:
        effects = _solve_conjugate_gradient(cells)
    return effects.select(col("lvl").alias(level_col), "effect")


def _solve_directly(cells: DataFrame, levels: pa.Table) -> DataFrame:
    spark = cells.sparkSession
    n_levels = levels.num_rows

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the level adjacency matrix over a partition's groups; an extra column holds ``b``."""
        sums = np.zeros((n_levels, n_levels + 1))
        for batch in batches:
            cell_lists = batch.column("cells")
            level_idx, n, total = (
                np.asarray(field) for field in cell_lists.flatten().flatten()
            )
            row = np.repeat(
                np.arange(len(cell_lists)), np.asarray(cell_lists.value_lengths())
            )
            counts = np.zeros((len(cell_lists), n_levels))
            counts[row, level_idx] = n
            group_n = counts.sum(axis=1)
            sums[:, :n_levels] += counts.T @ (counts / group_n[:, None])
            group_mean = np.bincount(row, total, len(cell_lists)) / group_n
            sums[:, n_levels] += np.bincount(
                level_idx, total - n * group_mean[row], n_levels
            )
        i, j = sums.nonzero()
        yield pa.record_batch({"i": i, "j": j, "value": sums[i, j]})

    level_indices = spark.createDataFrame(
        levels.append_column("at", pa.array(range(n_levels)))
    )
    entries = (
        cells.join(broadcast(level_indices), "lvl")
        .groupBy("grp")
        .agg(collect_list(struct("at", "n", "total")).alias("cells"))
        .select("cells")
        .mapInArrow(accumulate, "i bigint, j bigint, value double")
        .groupBy("i", "j")
        .sum("value")
        .toArrow()
    )
    system = np.zeros((n_levels, n_levels + 1))
    i, j, value = (column.to_numpy() for column in entries.columns)
    system[i, j] = value
    effects = _solve_laplacian(system[:, :n_levels], system[:, n_levels])
    return spark.createDataFrame(levels.append_column("effect", pa.array(effects)))


def _solve_laplacian(adjacency: np.ndarray, deviations: np.ndarray) -> np.ndarray:
    """Solve for the effects; a zero-mean constraint per component makes the system nonsingular."""
    row_counts = adjacency.sum(axis=1)
    reachable = (adjacency > 0).astype(float)
    for _ in range(len(row_counts).bit_length()):
        reachable = np.sign(reachable @ reachable)
    component_weights = reachable * row_counts / (reachable @ row_counts)[:, None]
    laplacian = np.eye(len(row_counts)) - adjacency / row_counts[:, None]
    return np.linalg.solve(laplacian + component_weights, deviations / row_counts)


def _solve_conjugate_gradient(cells: DataFrame) -> DataFrame:
    """Run conjugate gradients from zero, preconditioned by the levels' row counts.

    With that preconditioner every iterate has a weighted mean of 0 in each connected component, so
    the components do not need to be computed.
    """
    group_means, level_counts = materialize_all(
        cells.groupBy("grp").agg(F.expr("sum(total) / sum(n) as mean")),
        cells.groupBy("lvl").agg(F.expr("sum(n) as rows")),
    )
    with (
        repeated_lookup(cells, group_means, "grp") as join_on_group,
        repeated_lookup(cells, level_counts, "lvl") as join_on_level,
    ):
        state = materialize(
            join_on_group(group_means)
            .groupBy("lvl")
            .agg(F.expr("sum(n) as rows"), F.expr("sum(total - n * mean) as residual"))
            .selectExpr("*", "residual / rows as direction", "0D as effect")
        )
        tolerance = _RELATIVE_RESIDUAL**2 * _sum(cells, "total * total / n")
        norm = _sum(state, "residual * residual / rows")
        for _ in range(MAX_GRADIENT_STEPS):
            if norm <= tolerance:
                return state
            means = materialize(
                join_on_level(state.select("lvl", "direction"))
                .groupBy("grp")
                .agg(F.expr("sum(n * direction) / sum(n) as mean"))
            )
            absorbed = (
                join_on_group(means)
                .groupBy("lvl")
                .agg(F.expr("sum(n * mean) as absorbed"))
            )
            state = materialize(
                state.join(absorbed, "lvl").selectExpr(
                    "*", "rows * direction - absorbed as image"
                )
            )
            step_size = norm / _sum(state, "direction * image")
            residual = f"(residual - {step_size!r}D * image)"
            norm, previous_norm = _sum(state, f"{residual} * {residual} / rows"), norm
            state = state.selectExpr(
                "lvl",
                "rows",
                f"{residual} as residual",
                f"{residual} / rows + {norm / previous_norm!r}D * direction as direction",
                f"effect + {step_size!r}D * direction as effect",
            )
    raise ConvergenceError(
        f"the level effects did not converge in {MAX_GRADIENT_STEPS} steps"
    )


def _sum(df: DataFrame, expr: str) -> float:
    return df.selectExpr(f"sum({expr})").first()[0] or 0.0
