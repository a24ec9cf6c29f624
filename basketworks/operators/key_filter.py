"""Bloom filters for pre-filtering a wide table by key without a shuffle.

A filter is a table of at most 2^20 64-bit words, so it can be broadcast regardless of the number
of keys. It has no false negatives, but its false positive rate grows as it fills, so matching rows
still need an exact check. Null is treated as a regular key value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from basketworks.operators.joins import join_on
from basketworks.sources.scratch import Measured, checkpoint

_WORD_BITS = 20
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter, checkpointed as ``words``, on ``keys`` whose data types must not change."""

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter containing every key in ``df``."""
        return cls(_build_bloom_filter(df, _hash_sql(keys)), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "KeyFilter":
        """Build a filter of the duplicate keys in ``df``. Only key hashes are shuffled."""
        hash_counts = df.groupBy(expr(_hash_sql(keys)).alias("hash")).count()
        return cls(
            _build_bloom_filter(hash_counts.where(col("count") > 1), "hash"), keys
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        return df.join(
            broadcast(self.words), expr(might_contain_sql(self.keys)), "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(
            broadcast(self.words), expr(might_contain_sql(self.keys)), "left_anti"
        )


def filter_by_keys(
    df: DataFrame, key_table: Measured, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows whose key is in ``key_table``, shuffling few non-matching rows."""
    types_match = df.select(*keys).dtypes == key_table.frame.select(*keys).dtypes
    if types_match and not key_table.fits:
        df = KeyFilter.of(key_table.frame, keys).passing(df)
    return join_on(df, key_table.lookup.select(*keys), keys, "left_semi")


def bloom_filter_sql(source: str, keys: Sequence[str]) -> str:
    """Return a SQL query that builds a Bloom filter of a table's keys, for use in views."""
    word_index = _word_index_sql(_hash_sql(keys))
    bit_mask = _bit_mask_sql(_hash_sql(keys))
    return f"SELECT {word_index} AS _word, bit_or({bit_mask}) AS _bits FROM {source} GROUP BY {word_index}"


def might_contain_sql(keys: Sequence[str]) -> str:
    """Return the SQL join condition that tests a row's key against a Bloom filter."""
    word_index = _word_index_sql(_hash_sql(keys))
    bit_mask = _bit_mask_sql(_hash_sql(keys))
    return f"_word = {word_index} AND (~_bits & {bit_mask}) = 0"


def _build_bloom_filter(df: DataFrame, hash_expr: str) -> DataFrame:
    by_word = df.groupBy(expr(_word_index_sql(hash_expr)).alias("_word"))
    return checkpoint(by_word.agg(expr(f"bit_or({_bit_mask_sql(hash_expr)}) AS _bits")))


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _word_index_sql(hash_expr: str) -> str:
    return f"shiftrightunsigned({hash_expr}, {64 - _WORD_BITS})"


def _bit_mask_sql(hash_expr: str) -> str:
    bit_positions = (
        f"int(shiftright({hash_expr}, {6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    return f"({' | '.join(f'shiftleft(1L, {position})' for position in bit_positions)})"
