"""A deterministic stratified train/test split that preserves the class balance exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from thumbscope.operators.joins import lookup
from thumbscope.operators.ordering import running_totals
from thumbscope.runtime import materialize

# Default test set fraction and random seed.
TEST_SHARE = 0.25
SEED = 42

_BUCKET_BITS = 16
_BLOCK_BITS = 8


def stratified_split(
    df: DataFrame,
    stratum: str,
    row_id: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for ``test_share`` of each stratum, rounded to the nearest row.

    Each row's unique ``row_id`` is hashed with the seed, and the lowest hashes in each stratum form
    the test set, so the split does not depend on row order or storage layout. There is no full
    sort: counts per hash bucket locate the cutoff, and only the bucket containing it is ranked.
    Rows with a null stratum are dropped.
    """
    row_hash = xxhash64(lit(seed).cast("bigint"), row_id)
    hashed = df.filter(col(stratum).isNotNull()).withColumns(
        {
            "_ticket": struct(row_hash.alias("draw"), col(row_id).alias("row_id")),
            "_bucket": shiftright(row_hash, 64 - _BUCKET_BITS),
        }
    )
    bucket_counts = hashed.groupBy(stratum, "_bucket").agg(count("*").alias("n"))
    with_blocks = bucket_counts.withColumn("_block", shiftright("_bucket", _BLOCK_BITS))
    n_remaining = floor(col("n_total") * test_share + 0.5) - col("n_before")
    cutoff_buckets = (
        running_totals(with_blocks, [stratum], "_block", "_bucket", ["n"])
        .filter(n_remaining.between(1, col("n")))
        .select(stratum, "_bucket", n_remaining.alias("_needed"))
    )
    sort_keys = hashed.select(stratum, "_bucket", "_ticket")
    row_number = F.row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy("_ticket")
    )
    cutoffs = (
        lookup(sort_keys, materialize(cutoff_buckets), [stratum, "_bucket"])
        .withColumn("_place", row_number)
        .filter("_place = _needed")
        .select(stratum, col("_ticket").alias("_cut"))
    )
    is_test = coalesce(col("_ticket") <= col("_cut"), lit(False))
    joined = lookup(hashed, materialize(cutoffs), stratum, "left")
    return joined.select(*df.columns, is_test.alias("is_test"))
