"""Skew-aware joins that stay parallel when one key accounts for a large share of the rows.

A dimension is broadcast only after its size has been measured against the session's
``spark.sql.autoBroadcastJoinThreshold``. If it is too large, the subset that the facts reference
may still fit, as it does for a small batch. Otherwise, the facts' hot keys are salted and only
their dimension rows are replicated. For joins that act as filters, a Bloom filter of bounded size
drops non-matching rows before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from thumbscope.functions.rates import total
from thumbscope.operators.bloom import BloomFilter
from thumbscope.runtime import materialize, get_shuffle_partitions

SLICES_PER_PARTITION = 4
_FIELD_BYTES = 8


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _row_bytes(df: DataFrame) -> Column:
    size = lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is within the session's broadcast threshold."""
    limit = _broadcast_limit(df.sparkSession)
    return limit >= 0 and df.agg(total(_row_bytes(df))).first()[0] <= limit


def _count_rows_per_key(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count("*").alias("_rows"))


class _HotKeys:
    """The skewed keys of a fact table and the number of slices (salt buckets) for each.

    A key is hot if it has more than one task's share of the rows. With a budget of ``s`` slices,
    only the ``s`` most frequent keys are considered, which bounds the data collected and broadcast.
    Any other key has at most ``1 / s`` of the rows.
    """

    def __init__(self, key_counts: DataFrame, keys: list[str]):
        spark = key_counts.sparkSession
        budget = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        self._key = xxhash64(*keys)
        hashed = key_counts.select(self._key, "_rows")
        top_keys = hashed.orderBy(desc("_rows")).limit(budget).collect()
        top_total = sum(count for _, count in top_keys)
        hot_keys = {
            key: n for key, count in top_keys if (n := count * budget // top_total) > 1
        }
        self.join_keys, self._slices = keys, None
        if hot_keys:
            slice_counts = pa.table(
                {"_key": list(hot_keys), "_slices": list(hot_keys.values())}
            )
            self.join_keys = [*keys, "_slice"]
            self._slices = spark.createDataFrame(slice_counts)

    def slice(self, facts: DataFrame) -> DataFrame:
        """Salt each row with a hash of its content, so that task retries are deterministic.

        Identical rows get the same salt; adaptive query execution handles that remaining skew.
        """
        return self._with_slice(facts, pmod(xxhash64(*facts.columns), col("_slices")))

    def join(
        self, salted_facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted facts to a dimension, replicating its hot-key rows for every salt value."""
        all_salts = explode(sequence(lit(0), col("_slices") - 1))
        # The hint stops Spark from broadcasting an oversized dimension based on a low estimate.
        replicated = self._with_slice(dimension, all_salts).hint("merge")
        return salted_facts.join(replicated, self.join_keys, how).drop("_slice")

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._slices is None:
            return df
        joined = df.withColumn("_key", self._key).join(
            broadcast(self._slices), "_key", "left"
        )
        return joined.fillna({"_slices": 1}).select(*df.columns, salt.alias("_slice"))


class Lookup:
    """A dimension that is measured once and can then be joined to any number of fact tables.

    The dimension is read more than once, so pass a stored or materialized table.
    """

    def __init__(self, dimension: DataFrame, on: str | Sequence[str]):
        self._dimension = dimension
        self._keys = [on] if isinstance(on, str) else list(on)
        self._is_small = fits_broadcast(dimension)

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self._dimension.select(*self._keys))

    def join(
        self, facts: DataFrame, how: str = "inner", same_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts``, on the left, to the dimension: inner, left, left_semi or left_anti.

        A large dimension requires an extra scan of the facts' join keys. Pass ``same_keys`` to
        read the same key columns from a cheaper source.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot do a {how} join")
        if self._is_small:
            return facts.join(broadcast(self._dimension), self._keys, how)
        key_counts = materialize(
            _count_rows_per_key(facts if same_keys is None else same_keys, self._keys)
        )
        dimension = self._dimension
        fact_keys = key_counts.select(*self._keys)
        if fits_broadcast(fact_keys):
            dimension = materialize(
                dimension.join(broadcast(fact_keys), self._keys, "left_semi")
            )
            if fits_broadcast(dimension):
                return facts.join(broadcast(dimension), self._keys, how)
        hot_keys = _HotKeys(key_counts, self._keys)
        candidates = self._filter.keep(facts) if how == "left_semi" else facts
        return hot_keys.join(hot_keys.slice(candidates), dimension, how)


def lookup(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a stored or materialized ``dimension`` of any size."""
    return Lookup(dimension, on).join(facts, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it fits. Use for join keys that are not skewed."""
    return broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop all or nearly all rows whose key is not in the stored ``keys_df``, without a shuffle.

    This avoids expensive work on wide rows that a later exact join would discard anyway.
    """
    keys = keys_df.select(key)
    if fits_broadcast(keys):
        return df.join(broadcast(keys), key, "left_semi")
    return BloomFilter(keys).keep(df)


def prefiltered_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a wide ``df`` to a stored table on a unique key, prefiltering to reduce the shuffle."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key)
    return prefilter_by_keys(df, lookup_df, key).join(lookup_df.hint("merge"), key)


def prefiltered_anti_join(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Drop rows of a wide ``df`` whose key is in a stored table, shuffling few of the other rows.

    If the keys are too large to broadcast, ``df`` is scanned twice: rows that the Bloom filter
    rules out skip the shuffle, and only possible matches are joined.
    """
    keys = excluded_df.select(key)
    if fits_broadcast(keys):
        return df.join(broadcast(keys), key, "left_anti").select(*df.columns)
    bloom_filter = BloomFilter(keys)
    false_positives = bloom_filter.keep(df).join(keys.hint("merge"), key, "left_anti")
    return bloom_filter.drop(df).unionByName(false_positives)


def drop_existing_keys(
    batch: DataFrame, history: DataFrame, key: str, buckets: int | None = None
) -> DataFrame:
    """Return the rows of ``batch`` whose unique ``key`` is not in ``history``.

    A small batch's keys are broadcast and matched against the history. The matches are a subset of
    the measured keys, so they can be broadcast too. A large batch is repartitioned to match the
    history's ``buckets``; the history is then shuffled only if it is not bucketed.
    """
    existing = history.select(key)
    batch_keys = batch.select(key)
    if fits_broadcast(batch_keys):
        existing = broadcast(
            existing.join(broadcast(batch_keys), key, "left_semi").distinct()
        )
    elif buckets is not None:
        # The optimizer would push an anti-join below the repartition and shuffle both sides.
        bucketed = batch.repartition(buckets, key)
        renamed = existing.toDF("_known").hint("merge")
        joined = bucketed.join(renamed, col(key) == col("_known"), "left")
        return joined.filter("_known is null").select(*batch.columns)
    return batch.join(existing, key, "left_anti").select(*batch.columns)


@contextmanager
def repeated_lookup(
    facts: DataFrame, first_dimension: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same facts to successive dimensions.

    No later dimension may be larger than the first. If the first is too large to broadcast, the
    facts are salted, repartitioned and cached once, so each join shuffles only the dimension.
    """
    if fits_broadcast(first_dimension):
        yield lambda dimension: facts.join(broadcast(dimension), on)
        return
    hot_keys = _HotKeys(_count_rows_per_key(facts, [on]), [on])
    partitioned_facts = (
        hot_keys.slice(facts)
        .repartition(get_shuffle_partitions(facts.sparkSession), *hot_keys.join_keys)
        .sortWithinPartitions(*hot_keys.join_keys)
        .persist()
    )
    try:
        yield partial(hot_keys.join, partitioned_facts)
    finally:
        partitioned_facts.unpersist()
