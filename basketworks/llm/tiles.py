"""Split all-pairs comparisons within buckets of any size into cells of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    greatest,
    ifnull,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from basketworks.sources.scratch import measure


def assign_cells(
    members: DataFrame, bucket_col: str, member_col: str, tile_size: int
) -> DataFrame:
    """Add a ``cell`` column such that every pair of rows in a bucket shares at least one cell.

    A bucket of up to ``tile_size`` rows is a single cell. A larger bucket is hash-partitioned into
    tiles of about that size, with one cell per tile and one per pair of tiles. Each row is
    replicated to every cell of its ``tile``; ``facing`` is the cell's other tile, or the row's own
    tile in a single-tile cell.
    """
    tile_count = ceil(count("*") / tile_size).alias("tiles")
    oversized_buckets = measure(
        members.groupBy(bucket_col).agg(tile_count).where("tiles > 1")
    )
    effective_tile_count = ifnull("tiles", lit(1))
    cell_id = xxhash64(bucket_col, least("tile", "facing"), greatest("tile", "facing"))
    return (
        members.join(oversized_buckets.lookup, bucket_col, "left")
        .withColumn("tile", pmod(xxhash64(member_col), effective_tile_count))
        .withColumn("facing", explode(sequence(lit(0), effective_tile_count - 1)))
        .withColumn("cell", cell_id)
        .drop("tiles")
    )
