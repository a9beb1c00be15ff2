"""PCA whitening of embeddings using MLlib's distributed block matrices.

Raw embeddings share an offset and vary mostly along a few directions, which distorts distances
between them. Whitening centres them, projects them onto their principal axes and scales each axis
to unit variance.

1. The rows are numbered, centred and packed into the blocks of a tall matrix ``X``.
2. ``X.transpose().multiply(X)`` gives the scatter matrix, whose size depends only on the dimension.
3. Its eigenvectors, each divided by its standard deviation, form the whitening matrix ``W``.
4. ``X.multiply(W)`` projects all rows.

A BlockMatrix product runs at most one task per output block, and the scatter matrix is a single
block. For parallelism, the blocks of ``X`` are therefore distributed across column *stripes* of a
wider, otherwise empty matrix. Striping the two factors differently turns the product into a grid of
partial scatter matrices, each from an equal share of the rows, which are summed with
``treeReduce``. Each product copies ``X`` into shuffle files, which are cleaned up as soon as its
result is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    get,
    lit,
    posexplode,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, StructType

from thumbscope.llm.arrays import matrix_column
from thumbscope.llm.batches import Columns, map_groups
from thumbscope.llm.vectors import is_bounded_embedding, matrix
from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize, get_shuffle_partitions
from thumbscope.sources.store import TableStore

# Variances below this fraction of the largest are indistinguishable from rounding error.
VARIANCE_TOLERANCE = 1e-11

Tile = tuple[tuple[int, int], DenseMatrix]

_TILE_SCHEMA = (
    StructType().add("row", "long").add("column", "long").add("tile", MatrixUDT())
)
_VARIANCE_SCHEMA = "n_rows long, variances array<double>, total_variance double"


@dataclass(frozen=True)
class BlockLayout:
    """Maximum block dimensions, and the approximate number of values per factor in one task."""

    block_rows: int = 1_024
    block_columns: int = 512
    task_values: int = 1 << 22


@dataclass(frozen=True)
class WhiteningModel:
    """Per-dimension ``sums``, principal axes and variances fitted on ``n_rows`` vectors.

    The columns of ``axes`` are unit eigenvectors of the population covariance (divisor ``n_rows``).
    They are sorted by descending ``variances``, and each one's largest-magnitude entry is positive.
    Zero-variance axes are dropped. Integer sums are exact.
    """

    n_rows: int
    sums: tuple[int | float, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / (self.total_variance or 1.0)

    def matrix(self, components: int | None = None) -> np.ndarray:
        """Return the matrix that whitens centred rows, optionally limited to ``components``."""
        return (self.axes / np.sqrt(self.variances))[:, :components]

    def apply(
        self,
        vectors: DataFrame,
        components: int | None = None,
        layout: BlockLayout = BlockLayout(),
    ) -> DataFrame:
        """Apply the transform fitted by :func:`whiten` to new vectors, ignoring extra dimensions."""
        numbered_df = _with_row_numbers(vectors)
        blocks = _CentredBlocks(
            numbered_df, numbered_df.count(), _mean(self.sums, self.n_rows), layout
        )
        return blocks.projected(self.matrix(components))

    def save(self, store: TableStore) -> None:
        """Save the model atomically and losslessly, so later jobs can apply the same transform."""
        is_exact = all(isinstance(total, int) for total in self.sums)
        sql_type, python_type = (
            ("decimal(38)", Decimal) if is_exact else ("double", float)
        )
        rows = [
            (dim, python_type(total), self.axes[dim].tolist())
            for dim, total in enumerate(self.sums)
        ]
        variance_row = self.n_rows, self.variances.tolist(), self.total_variance
        tables = {
            "dimensions": (
                rows,
                f"dimension int, sum {sql_type}, loadings array<double>",
            ),
            "spread": ([variance_row], _VARIANCE_SCHEMA),
        }
        store.write(
            {name: store.spark.createDataFrame(*args) for name, args in tables.items()}
        )

    @classmethod
    def load(cls, store: TableStore) -> WhiteningModel:
        """Load the most recently saved model."""
        n_rows, variances, total_variance = store.read("spread").first()
        rows = sorted(store.read("dimensions").collect())
        sums = tuple(
            int(total) if isinstance(total, Decimal) else total for _, total, _ in rows
        )
        axes = np.reshape([row.loadings for row in rows], (len(rows), len(variances)))
        return cls(n_rows, sums, axes, np.array(variances), total_variance)


class WhiteningResult(NamedTuple):
    """The input ``rows`` with their whitened vectors, and the fitted ``model``."""

    rows: DataFrame
    model: WhiteningModel


def _with_row_numbers(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(is_bounded_embedding(math.inf))
    return number_rows(valid_df.select(struct("*").alias("row")), [], "row_no")


def _sums(df: DataFrame) -> tuple[int | float, ...]:
    values = df.select(posexplode("row.embedding").alias("dimension", "value"))
    is_exact = isinstance(values.schema["value"].dataType, IntegralType)
    sql_type, python_type = ("decimal(38)", int) if is_exact else ("double", float)
    totals = values.groupBy("dimension").agg(F.sum(col("value").cast(sql_type)))
    return tuple(python_type(total) for _, total in sorted(totals.collect()))


def _mean(sums: tuple[int | float, ...], n_rows: int) -> np.ndarray:
    return np.array([total / n_rows for total in sums])


def _split_into_tiles(values: np.ndarray, height: int, width: int, top: int) -> Columns:
    """Split a local matrix into indexed, zero-padded tiles in MatrixUDT's struct format."""
    padded = np.pad(values, [(0, -len(values) % height), (0, -values.shape[1] % width)])
    n_row_blocks = len(padded) // height
    n_col_blocks = padded.shape[1] // width
    column_major = padded.reshape(n_row_blocks, height, n_col_blocks, width).transpose(
        0, 2, 3, 1
    )
    tile_values = matrix_column(column_major.reshape(n_row_blocks * n_col_blocks, -1))
    names = MatrixUDT.sqlType().names
    metadata = {"type": 1, "numRows": height, "numCols": width, "isTransposed": False}
    fields = [
        tile_values if n == "values" else pa.repeat(metadata.get(n), len(tile_values))
        for n in names
    ]
    rows, columns = np.divmod(np.arange(len(tile_values)), n_col_blocks)
    return top + rows, columns, pa.StructArray.from_arrays(fields, names)


def _block_matrix(
    tiles: DataFrame, col_offset: str, block_shape: tuple, shape: tuple
) -> BlockMatrix:
    """Build a BlockMatrix from a DataFrame of tiles, adding ``col_offset`` to each column index.

    Calls the JVM directly, because BlockMatrix's constructor would first serialize every value
    through Python, and do so again on each pass over the matrix.
    """
    shifted_df = tiles.selectExpr(f"struct(row, column + {col_offset})", "tile")
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", shifted_df, *block_shape, *shape),
        *block_shape,
    )


class _CentredBlocks:
    """Numbered, mean-centred rows, stored as the blocks of a distributed matrix."""

    def __init__(
        self, rows: DataFrame, n_rows: int, mean: np.ndarray, layout: BlockLayout
    ):
        self._rows = rows
        self._width = len(mean)
        self._height = layout.block_rows
        self._n_blocks = math.ceil(n_rows / self._height) if self._width else 0
        if self._n_blocks:
            self._across = math.ceil(self._width / layout.block_columns)
            self._tile_width = math.ceil(self._width / self._across)
            min_tasks = min(self._n_blocks, get_shuffle_partitions(rows.sparkSession))
            n_tasks = max(min_tasks, n_rows * self._width / layout.task_values)
            self._stripes = math.ceil(math.sqrt(n_tasks))
            self._packed = materialize(self._pack(mean))

    def _pack(self, mean: np.ndarray) -> DataFrame:
        tile_shape = self._height, self._tile_width

        def pack_block(block: pa.Table) -> Columns:
            centred = matrix(block.sort_by("row_no")["embedding"], len(mean)) - mean
            return _split_into_tiles(
                centred, *tile_shape, top=block["block"][0].as_py()
            )

        block_id = expr(f"(row_no - 1) div {self._height} as block")
        indexed_df = self._rows.select(block_id, "row_no", "row.embedding")
        # The factors' partition count determines the number of tasks in a multiplication.
        return map_groups(
            indexed_df, ["block"], pack_block, _TILE_SCHEMA, tasks=self._stripes**2
        )

    def _dealt(self, stripe_expr: str) -> BlockMatrix:
        """Return the matrix with each block ``row`` shifted to the stripe given by ``stripe_expr``."""
        shape = (
            self._n_blocks * self._height,
            self._stripes * self._across * self._tile_width,
        )
        col_offset = f"({stripe_expr}) % {self._stripes} * {self._across}"
        return _block_matrix(
            self._packed, col_offset, (self._height, self._tile_width), shape
        )

    def scatter(self) -> np.ndarray:
        """Return the scatter matrix: the sum of each row's outer product with itself."""
        if not self._n_blocks:
            return np.zeros((self._width, self._width))
        n_stripes = self._stripes
        n_col_blocks = self._across
        tile_width = self._tile_width

        def sum_partition(tiles: Iterator[Tile]) -> Iterator[np.ndarray]:
            total = np.zeros((n_col_blocks, tile_width, n_col_blocks, tile_width))
            for (row, column), tile in tiles:
                total[row % n_col_blocks, :, column % n_col_blocks] += tile.toArray()
            yield total.reshape(n_col_blocks * tile_width, -1)

        left = self._dealt("row")
        right = self._dealt(f"row div {n_stripes}")
        partial_sums = (
            left.transpose().multiply(right).blocks.mapPartitions(sum_partition)
        )
        total = partial_sums.treeReduce(np.add, depth=3)
        partial_sums.cleanShuffleDependencies(blocking=True)
        return total[: self._width, : self._width]

    def projected(
        self, projection: np.ndarray, passthrough: Column | None = None
    ) -> DataFrame:
        """Return the input rows plus ``whitened``, the centred vector times ``projection``.

        If given, ``passthrough`` is a struct derived from ``row`` that replaces it before the shuffle.
        """

        def with_whitened(df: DataFrame, product: Column) -> DataFrame:
            row = col("row").withField("whitened", product)
            return materialize(df.select(row.alias("row")).select("row.*"))

        df = (
            self._rows
            if passthrough is None
            else self._rows.withColumn("row", passthrough)
        )
        if not (self._n_blocks and projection.size):
            return with_whitened(df, array().cast("array<double>"))
        product_rdd = self._times(projection)
        schema = "row_no long, product array<double>"
        product_df = df.sparkSession.createDataFrame(
            product_rdd, schema, verifySchema=False
        )
        result_df = with_whitened(df.join(product_df, "row_no"), col("product"))
        product_rdd.cleanShuffleDependencies()
        return result_df

    def _times(self, projection: np.ndarray) -> RDD[tuple[int, list[float]]]:
        spark = self._rows.sparkSession
        components = projection.shape[1]
        n_stripes = self._stripes
        n_col_blocks = self._across
        tile_width = self._tile_width
        height = self._height

        def tile_projection(stripe: pa.Table) -> Columns:
            return _split_into_tiles(
                projection,
                tile_width,
                components,
                top=stripe["id"][0].as_py() * n_col_blocks,
            )

        def unpack_tile(tile: Tile) -> Iterator[tuple[int, list[float]]]:
            (block_id, _), values = tile
            return enumerate(values.toArray().tolist(), block_id * height + 1)

        striped = self._dealt("row")
        replicas = map_groups(
            spark.range(n_stripes),
            ["id"],
            tile_projection,
            _TILE_SCHEMA,
            tasks=n_stripes,
        )
        shape = striped.numCols(), n_stripes * components
        diagonal = _block_matrix(
            materialize(replicas),
            f"row div {n_col_blocks}",
            (tile_width, components),
            shape,
        )
        return striped.multiply(diagonal).blocks.flatMap(unpack_tile)


def _principal_axes(
    covariance: np.ndarray, mean: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    noise_floor = (
        VARIANCE_TOLERANCE * variances.max(initial=0)
        + np.square(VARIANCE_TOLERANCE * mean).sum()
    )
    descending_indices = np.flatnonzero(variances > noise_floor)[::-1]
    signs = [
        np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[descending_indices]
    ]
    return axes[:, descending_indices] * signs, variances[descending_indices]


def _fit(
    vectors: DataFrame, components: int | None, layout: BlockLayout
) -> tuple[_CentredBlocks, WhiteningModel]:
    if components is not None and components < 1:
        raise ValueError("at least one component is needed")
    numbered_df = _with_row_numbers(vectors)
    n_rows = numbered_df.count()
    sums = _sums(numbered_df)
    mean = _mean(sums, n_rows)
    blocks = _CentredBlocks(numbered_df, n_rows, mean, layout)
    covariance = blocks.scatter() / max(n_rows, 1)
    axes_and_variances = _principal_axes(covariance, mean)
    return blocks, WhiteningModel(
        n_rows, sums, *axes_and_variances, float(covariance.trace())
    )


def whiten(
    vectors: DataFrame,
    components: int | None = None,
    layout: BlockLayout = BlockLayout(),
) -> WhiteningResult:
    """Fit a whitening model and add ``whitened``: each row's first ``components`` (default: all).

    The output has zero mean and identity covariance. It has fewer components if the vectors span
    fewer directions, and none if all are equal. The choice among axes of equal variance is
    arbitrary, but consistent across rows.

    A row is dropped if its vector is null or has a null or non-finite entry. Short vectors are
    zero-padded. Ids are ignored: rows are not deduplicated, and null ids pass through like all
    other columns. An existing ``whitened`` column is overwritten. Empty input gives empty output
    and a model with no axes.
    """
    blocks, model = _fit(vectors, components, layout)
    return WhiteningResult(blocks.projected(model.matrix(components)), model)


def identity_error(rows: DataFrame, components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity."""
    if not components:
        return 0.0
    means = rows.selectExpr(*(f"avg(whitened[{i}])" for i in range(components))).first()
    centred_df = rows.selectExpr(
        *(f"whitened[{i}] - {m!r}D as c{i}" for i, m in enumerate(means))
    )
    error_exprs = (
        f"abs(sum(c{i} * c{j}) / count(*) - {int(i == j)})"
        for i in range(components)
        for j in range(i + 1)
    )
    return max(centred_df.selectExpr(*error_exprs).first())


def _deviation(vector: Column, model: WhiteningModel) -> Column:
    """Sum ``(n * x - sum) ** 2`` over the dimensions, with no term larger than the result."""
    n = lit(model.n_rows).cast("bigint")
    mean_parts = [divmod(int(total), model.n_rows) for total in model.sums]
    quotients, remainders = (
        lit([pair[i] for pair in mean_parts]).cast("array<bigint>") for i in (0, 1)
    )

    def scaled_difference(quotient: Column, dim: Column) -> Column:
        delta = try_subtract(zeroifnull(get(vector, dim)), quotient)
        return try_subtract(try_multiply(n, delta), remainders[dim])

    return aggregate(
        transform(quotients, scaled_difference),
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def whitening_report(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten integer vectors and return one row per ``vec_id`` and 1-based ``component``.

    Each row has the ``whitened`` value, the component's ``explained`` variance ratio, the vector
    count ``n`` and the :func:`identity_error` of the whole result. ``deviation`` is the vector's
    squared distance from the mean times ``n ** 2``: an exact integer, or null on bigint overflow.
    Invalid rows and other edge cases are handled as in :func:`whiten`.
    """
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("exact deviations need vectors of integers")
    blocks, model = _fit(
        vectors.select("vec_id", "embedding"), components, BlockLayout()
    )
    deviation = _deviation(col("row.embedding"), model).alias("deviation")
    whitened_df = blocks.projected(
        model.matrix(components), struct("row.vec_id", deviation)
    )
    explained = model.explained[:components].tolist()
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.n_rows).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(explained).cast("array<double>")[col("pos")].alias("explained"),
        lit(identity_error(whitened_df, len(explained))).alias("identity_error"),
    )
