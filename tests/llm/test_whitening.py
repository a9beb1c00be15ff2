"""Tests for whitening, compared with a NumPy reference on the full matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.mllib.linalg.distributed import BlockMatrix

from tests.llm.corpus import VECTORS_SCHEMA, create_documents_df
from tests.support import collect_by_key, create_df, collect_dicts
from thumbscope.llm.whitening import (
    BlockLayout,
    WhiteningModel,
    whiten,
    whitening_report,
)
from thumbscope.sources.store import TableStore

INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def whiten_with_svd(
    train: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whiten ``points`` using an SVD of ``train``, without computing the covariance matrix."""
    mean = train.mean(axis=0)
    _, stddevs, axes = np.linalg.svd(
        (train - mean) / math.sqrt(len(train)), full_matrices=False
    )
    axes *= np.sign(np.take_along_axis(axes, np.abs(axes).argmax(axis=1)[:, None], 1))
    return (points - mean) @ axes.T / stddevs, stddevs**2


def whitened_in_id_order(df) -> np.ndarray:
    return np.array(
        [row["whitened"] for _, row in sorted(collect_by_key(df, "vec_id").items())]
    )


def test_blockwise_whitening_matches_full_matrix_svd(spark, monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(330, 7)) @ rng.normal(size=(7, 7)) + 1e6
    train, holdout = points[:301], points[301:]
    layout = BlockLayout(block_rows=16, block_columns=3, task_values=250)
    multiply, products = BlockMatrix.multiply, []

    def multiply_spy(left: BlockMatrix, right: BlockMatrix) -> BlockMatrix:
        products.append(multiply(left, right))
        return products[-1]

    monkeypatch.setattr(BlockMatrix, "multiply", multiply_spy)
    whitened_df, model = whiten(
        create_df(spark, enumerate(train.tolist()), VECTORS_SCHEMA), layout=layout
    )
    expected, variances = whiten_with_svd(train, train)
    np.testing.assert_allclose(whitened_in_id_order(whitened_df), expected, atol=1e-6)
    np.testing.assert_allclose(model.explained, variances / variances.sum(), rtol=1e-8)

    # Both products span multiple tasks. For the scatter matrix, each of nine tasks computes
    # a partial result covering all 3 x 3 blocks.
    scatter, projection = (
        product.blocks.glom().map(len).collect() for product in products
    )
    assert scatter == [9] * 9
    assert sum(projection) == 19 and max(projection) <= 2

    holdout_df = model.apply(
        create_df(spark, enumerate(holdout.tolist()), VECTORS_SCHEMA), 2, layout
    )
    expected, _ = whiten_with_svd(train, holdout)
    np.testing.assert_allclose(
        whitened_in_id_order(holdout_df), expected[:, :2], atol=1e-6
    )


def test_handles_irregular_vectors_and_tied_or_zero_variance(spark):
    valid_rows = [
        (1, [1.0, 0, 0]),
        (2, [-1.0]),
        (None, [0, 1.0]),
        (4, [0, -1.0, 0]),
    ] * 2
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [math.nan]), (8, [-math.inf, 0])]
    vectors = create_documents_df(
        spark,
        valid_rows + invalid_rows,
        "whitened",
        "row",
        "row_no",
        schema=VECTORS_SCHEMA,
    )
    whitened_df, model = whiten(vectors)
    assert whitened_df.columns == vectors.columns and model.n_rows == 8
    result = collect_dicts(whitened_df)
    assert sorted(row["vec_id"] or 0 for row in result) == [0, 0, 1, 1, 2, 2, 4, 4]
    assert {(row["row"], row["row_no"]) for row in result} == {("extra", "extra")}
    whitened = np.array([row["whitened"] for row in result])
    np.testing.assert_allclose(whitened.T @ whitened / 8, np.eye(2), atol=1e-12)


@pytest.mark.parametrize("vector, count", [([], 0), ([], 2), ([0.1, 1e9 / 3], 7)])
def test_zero_variance_yields_no_components(spark, vector, count):
    whitened_df, model = whiten(
        create_df(spark, [(n, vector) for n in range(count)], VECTORS_SCHEMA)
    )
    assert [row["whitened"] for row in collect_dicts(whitened_df)] == [[]] * count
    assert not len(model.explained)


@pytest.mark.parametrize(
    "sums, n_axes", [((2**70 + 1, -3), 2), ((0.1, 1 / 3), 1), ((), 0)]
)
def test_model_save_and_load_round_trips_exactly(spark, tmp_path, sums, n_axes):
    rng = np.random.default_rng(3)
    model = WhiteningModel(
        5, sums, rng.normal(size=(len(sums), n_axes)), rng.random(n_axes), 2 / 3
    )
    model.save(TableStore(spark, tmp_path))
    loaded = WhiteningModel.load(TableStore(spark, tmp_path))
    assert repr((loaded.n_rows, loaded.sums, loaded.total_variance)) == repr(
        (5, sums, 2 / 3)
    )
    np.testing.assert_array_equal(loaded.axes, model.axes, strict=True)
    np.testing.assert_array_equal(loaded.variances, model.variances, strict=True)


def test_report_has_exact_deviations_and_small_identity_error(spark):
    points = np.random.default_rng(2).integers(-500, 500, size=(40, 5)) + 10**9
    report = collect_dicts(
        whitening_report(
            create_df(spark, enumerate(points.tolist()), INTEGER_VECTORS_SCHEMA), 3
        )
    )
    expected, variances = whiten_with_svd(points.astype(float), points.astype(float))
    deviations = np.square(40 * points - points.sum(axis=0)).sum(axis=1)
    assert (
        len({(row["vec_id"], row["component"]) for row in report}) == len(report) == 120
    )
    for row in report:
        component_idx = row["component"] - 1
        assert (row["n"], row["deviation"]) == (40, deviations[row["vec_id"]])
        assert row["whitened"] == pytest.approx(
            expected[row["vec_id"], component_idx], abs=1e-7
        )
        assert row["explained"] == pytest.approx(
            variances[component_idx] / variances.sum()
        )
        assert 0 < row["identity_error"] < 1e-10


def test_report_handles_deviation_overflow_and_empty_input(spark):
    overflow_df = create_df(
        spark, [(1, [0]), (2, [2**40]), (3, [2**41])], INTEGER_VECTORS_SCHEMA
    )
    report = collect_by_key(whitening_report(overflow_df), "vec_id")
    assert [report[n]["deviation"] for n in (1, 2, 3)] == [None, 0, None]
    assert whitening_report(create_df(spark, [], INTEGER_VECTORS_SCHEMA)).count() == 0
