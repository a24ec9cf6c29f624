"""Ranking, running total and lag operators that scale to groups of any size.

A plain window sorts a whole group in one task. These operators either drop rows before the
shuffle, or split the rows into balanced range partitions and carry one summary row per partition
across partition boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from basketworks.operators.joins import join_on
from basketworks.sources.scratch import Measured, checkpoint, measure

SortOrder = Sequence[Column | str]

_RANGE_ID_COLUMN = "_slice"


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies this limit before the shuffle (``WindowGroupLimit``), so a skewed group
    shuffles at most ``k`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def mode_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value (smallest on ties), or null if it has none."""
    counts = df.groupBy(key_col, value_col).count()
    order_by = [isnull(value_col), desc("count"), value_col]
    return first_per_group(counts, [key_col], order_by).drop("count")


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> Measured:
    """Add a zero-based global row number. ``order_by`` should produce no ties."""
    ordered = measure(
        df.orderBy(*order_by).withColumns(
            {
                _RANGE_ID_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    range_stats = sorted(
        ordered.frame.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(output_col), count("*"))
        .collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=0)
    offset_by_range = {
        range_id: start - min_id
        for (range_id, min_id, _), start in zip(range_stats, starts)
    }
    offsets = [
        offset_by_range.get(range_id, 0)
        for range_id in range(max(offset_by_range, default=0) + 1)
    ]
    offset = array(*(lit(value).cast("long") for value in offsets))[
        col(_RANGE_ID_COLUMN)
    ]
    numbered = ordered.frame.withColumn(output_col, col(output_col) + offset).drop(
        _RANGE_ID_COLUMN
    )
    return Measured(numbered, ordered.rows, ordered.size_bytes, {})


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    total_col: str,
) -> DataFrame:
    """Add the running total (``output_col``) and group total (``total_col``) of ``value_col``."""
    partitioned = _partition_by_range(df, group_cols, order_by)
    keys = [*group_cols, _RANGE_ID_COLUMN]
    range_sums = partitioned.groupBy(*keys).agg(F.sum(value_col).alias("_sum"))
    group_window = Window.partitionBy(*group_cols)
    offsets = range_sums.select(
        *keys,
        (
            F.sum("_sum").over(group_window.orderBy(_RANGE_ID_COLUMN)) - col("_sum")
        ).alias("_carried"),
        F.sum("_sum").over(group_window).alias(total_col),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_on(partitioned, offsets, keys)
        .withColumn(output_col, col("_carried") + F.sum(value_col).over(running_window))
        .drop(_RANGE_ID_COLUMN, "_carried")
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value`` per group in ascending order, or null for the first row.

    ``value`` itself must not be null, so wrap nullable columns in a struct.
    """
    partitioned = _partition_by_range(df, group_cols, order_by)
    keys = [*group_cols, _RANGE_ID_COLUMN]
    last_values = partitioned.groupBy(*keys).agg(
        max_by(value, struct(*order_by)).alias("_last")
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_RANGE_ID_COLUMN)
    boundary_values = last_values.select(
        *keys, lag("_last").over(group_window).alias("_carried")
    )
    local_lag = lag(value).over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        join_on(partitioned, boundary_values, keys)
        .withColumn(output_col, coalesce(local_lag, "_carried"))
        .drop(_RANGE_ID_COLUMN, "_carried")
    )


def _partition_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition the rows and add their partition ID.

    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    return checkpoint(partitioned.withColumn(_RANGE_ID_COLUMN, spark_partition_id()))
