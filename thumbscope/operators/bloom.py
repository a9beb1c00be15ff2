"""A DataFrame-backed Bloom filter, for semi- and anti-joins with too many keys to broadcast.

This is the split-block filter of Putze, Sanders and Singler (2007). A key's hash selects one block
of eight words and one bit in each. Each block is a row, so building the filter is one aggregation
and probing it is one broadcast join, both using codegen. It uses two bytes per key, regardless of
key length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from thumbscope.runtime import materialize

WORDS_PER_BLOCK = 8
# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the bitset at 64 MiB. Past the cap, the false positive rate rises: 10% at 100 million keys.
MAX_BLOCKS = 1 << 20


class BloomFilter:
    """A size-bounded Bloom filter over all columns of the materialized DataFrame ``keys``."""

    def __init__(self, keys: DataFrame, max_blocks: int = MAX_BLOCKS):
        # Hashes are type-dependent, so cast probe-side keys to the build-side types.
        key_hash = xxhash64(*(col(name).try_cast(dtype) for name, dtype in keys.dtypes))
        self.n_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, max_blocks)
        self._block = pmod(key_hash, lit(self.n_blocks))
        self._bits = {
            f"_word{i}": _bit_mask(xxhash64(key_hash), i)
            for i in range(WORDS_PER_BLOCK)
        }
        word_aggs = (
            bit_or(mask).alias(word_col) for word_col, mask in self._bits.items()
        )
        self._blocks = materialize(
            keys.groupBy(self._block.alias("_block")).agg(*word_aggs)
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus some false positives, without a shuffle."""
        return self._probe(df, "left_semi")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`keep`: rows whose key is definitely not in the filter."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        bit_checks = [
            col(word_col).bitwiseAND(mask) != 0 for word_col, mask in self._bits.items()
        ]
        join_conditions = [self._block == col("_block"), *bit_checks]
        return df.join(broadcast(self._blocks), join_conditions, how)


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    bit_position = shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
