"""Skew-aware joins with lookup tables that may be too large to broadcast.

Lookup rows for hot keys are broadcast, and only the remaining keys use a shuffle join, so no
single task receives all rows for a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, desc, struct

from basketworks.sources.scratch import Measured, get_broadcast_threshold, measure


def join_hot_keys_first(
    df: DataFrame, hot_table: Measured, table: Measured, key: str
) -> DataFrame:
    """Inner join ``df`` to ``table``, joining hot keys separately via the subset ``hot_table``.

    ``df`` should be materialized or cheap to recompute.
    """
    hot_joined = df.join(hot_table.lookup, key)
    if hot_table.rows == table.rows:
        return hot_joined
    cold_rows = df.join(hot_table.lookup.select(key), key, "left_anti")
    return hot_joined.unionByName(cold_rows.join(table.lookup, key))


def join_partitioned_by_group(
    df: DataFrame,
    table: Measured,
    key: str,
    group_col: str,
    num_partitions: int,
    row_bytes: int,
) -> DataFrame:
    """Inner join ``df`` to ``table``, producing ``num_partitions`` partitions by ``group_col``.

    ``table`` has one row of up to ``row_bytes`` per key. Hot keys are joined after repartitioning
    to avoid shuffling their values with every row. ``df`` should be materialized or cheap to
    recompute.
    """
    if table.fits:
        return df.repartition(num_partitions, group_col).join(table.lookup, key)
    packed_values = table.select(
        key, struct(*table.frame.drop(key).columns).alias("_values")
    )
    key_counts = df.groupBy(key).count().orderBy(desc("count"), key)
    hot_keys = key_counts.limit(get_broadcast_threshold(df.sparkSession) // row_bytes)
    hot_table = measure(table.frame.join(broadcast(hot_keys), key, "left_semi"))
    cold_joined = df.join(hot_table.lookup, key, "left_anti").join(
        packed_values.lookup, key
    )
    hot_rows = df.join(hot_table.lookup, key, "left_semi")
    partitioned = hot_rows.unionByName(
        cold_joined, allowMissingColumns=True
    ).repartition(num_partitions, group_col)
    coalesced_cols = {
        name: coalesce(name, f"_values.{name}")
        for name in table.frame.drop(key).columns
    }
    return (
        partitioned.join(hot_table.lookup, key, "left")
        .withColumns(coalesced_cols)
        .drop("_values")
    )
