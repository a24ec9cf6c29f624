"""Generate pairs of values within each group, in blocks of bounded size.

Callers first filter out values and groups that cannot contribute to their result. Large groups
are then split into tiles, with one row per pair of tiles, so no task holds an entire group or
generates all of its pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from basketworks.operators.joins import join_on
from basketworks.sources.scratch import measure

TILE_SIZE = 256


def explode_pairs(
    df: DataFrame, array_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Explode an array of bounded size into rows pairing each element with every later one."""
    later_elements = F.slice(array_col, col("_place") + 2, size(array_col))
    return (
        df.select("*", posexplode(array_col).alias("_place", first_col))
        .withColumn(second_col, explode(later_elements))
        .drop(array_col, "_place")
    )


def with_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Hash each member to a ``tile``, one of its group's ``n_tiles`` of about ``tile_size``."""
    large_groups = measure(
        df.groupBy(*group_cols).count().where(col("count") > tile_size)
    )
    n_tiles = coalesce(ceil(col("count") / tile_size), lit(1))
    return (
        join_on(df, large_groups.lookup, group_cols, "left")
        .withColumns(
            {
                "n_tiles": n_tiles,
                "tile": pmod(xxhash64(*group_cols, member_col), n_tiles),
            }
        )
        .drop("count")
    )


def generate_pairs_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return one row ``(a, b)``, with a < b, for each pair of distinct members in each group.

    ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    tile, other_tile = col("tile"), col("other")
    tile_pairs = (
        with_tiles(df, group_cols, member_col, tile_size)
        .withColumn("other", explode(sequence(lit(0).cast("long"), col("n_tiles") - 1)))
        .groupBy(
            *group_cols,
            least(tile, other_tile).alias("low"),
            greatest(tile, other_tile).alias("high")
        )
        .agg(
            collect_list(when(tile <= other_tile, col(member_col))).alias(
                "low_members"
            ),
            collect_list(when(tile > other_tile, col(member_col))).alias(
                "high_members"
            ),
        )
    )
    later_in_tile = F.slice("low_members", col("place") + 2, size("low_members"))
    paired_members = when(col("low") == col("high"), later_in_tile).otherwise(
        col("high_members")
    )
    return (
        tile_pairs.select("*", posexplode("low_members").alias("place", "one"))
        .select("one", explode(paired_members).alias("another"))
        .select(
            least("one", "another").alias("a"), greatest("one", "another").alias("b")
        )
    )
