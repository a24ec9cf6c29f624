"""Two-pass shuffle of a corpus into training shards, using only DataFrame functions.

The first pass assigns records by seeded hash to buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of all records (Sanders, 1998), which is then split into shards balanced by row count.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from basketworks.operators.ordering import with_running_total
from basketworks.sources.scratch import checkpoint, measure

# Memory overhead per record in bytes, in addition to its reported size.
_RECORD_OVERHEAD = 256


def shuffle_into_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    key: str = "doc_id",
    seed: int = 0,
    bucket_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Shard row counts differ by at most one. ``size`` is a record's size in bytes, with null treated
    as zero. The order depends on the keys, the total size and the seed, but not on partitioning.
    Any number of rows with duplicate or null keys are distributed like other rows; the order
    depends on the input layout only when such rows are present.
    """
    row_count, total_bytes = records.agg(
        count("*"), F.sum(zeroifnull(size) + _RECORD_OVERHEAD)
    ).first()
    num_buckets = max(shards, math.ceil((total_bytes or 0) / bucket_bytes))
    bucketed = _with_shuffle_key(records, key, seed).withColumn(
        "bucket", pmod("draw", num_buckets).cast("int")
    )
    counts = bucketed.groupBy("bucket").count()
    cumulative_counts = with_running_total(
        counts, [], ["bucket"], "count", "end", "all"
    )
    offsets = measure(
        cumulative_counts.select("bucket", (col("end") - col("count")).alias("offset"))
    )

    # Sorting first makes a bucket independent of the order in which its rows were fetched.
    entries = array_sort(collect_list(struct("draw", "record")), _compare_shuffle_keys)
    buckets = (
        bucketed.join(offsets.lookup, "bucket")
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket", "offset")
        .agg(entries.alias("entries"))
    )
    swaps = transform(
        sequence(lit(0), F.size("entries") - 1),
        lambda step: pmod(xxhash64(lit(seed), "bucket", step), step + 1).cast("int"),
    )
    shuffled = arrays_zip("entries", fisher_yates_positions(swaps).alias("place"))
    with_positions = buckets.select("offset", inline(shuffled)).select(
        "entries.record", (col("offset") + col("place")).alias("position")
    )
    shard_expr = f"(position * {shards} div {max(row_count, 1)})"
    slot_expr = f"position - ({shard_expr} * {row_count} + {shards - 1}) div {shards}"
    record = col("record").withField("shard", expr(shard_expr).cast("int"))
    return with_positions.select(
        record.withField("slot", expr(slot_expr)).alias("record")
    ).select("record.*")


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory and read it back.

    Reading a shard's files in part-number order yields its records in ``slot`` order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates_positions(swaps: Column) -> Column:
    """Return each item's final position when step i swaps positions i and ``swaps[i]`` (<= i).

    Spark arrays are immutable, so the swaps are traced instead, in O(n log n) steps (Shun et al.,
    2015). Step i creates two placements: 2i puts the displaced item at position i, and 2i + 1 puts
    item i at ``swaps[i]``. An item remains there until a later step t selects its position and
    moves it to placement 2t. Pointer doubling follows each chain to its final placement.
    """

    def build_placements(swap: Column, step: Column) -> Column:
        displaced = struct(step.alias("place"), (2 * step).alias("stay"))
        return array(
            displaced, struct(swap.alias("place"), (2 * step + 1).alias("stay"))
        )

    def find_successors(sorted_placements: Column) -> Column:
        def link_to_successor(current: Column, index: Column) -> Column:
            following = get(sorted_placements, index + 1)
            successor = when(
                following["place"] == current["place"], following["stay"] - 1
            ).otherwise(current["stay"])
            return struct(current["stay"].alias("stay"), successor.alias("then"))

        return sort_array(transform(sorted_placements, link_to_successor))["then"]

    def resolve_positions(swaps: Column) -> Column:
        final_placements = aggregate(
            sequence(lit(0), ceil(log2(F.size(swaps))).cast("int")),
            _let(
                sort_array(flatten(transform(swaps, build_placements))), find_successors
            ),
            lambda successors, _: transform(
                successors, lambda placement: successors[placement]
            ),
        )
        return transform(
            F.filter(
                final_placements,
                lambda _, initial_placement: initial_placement % 2 == 1,
            ),
            lambda placement: when(
                placement % 2 == 1, swaps[shiftright(placement, 1)]
            ).otherwise(shiftright(placement, 1)),
        )

    return _let(swaps, resolve_positions)


def _with_shuffle_key(records: DataFrame, key: str, seed: int) -> DataFrame:
    """Give each ``record`` a shuffle key (``draw``), salting duplicates to avoid bucket skew."""
    keyed = records.select(
        xxhash64(lit(seed), key).alias("draw"), struct("*").alias("record")
    )
    duplicate_keys = measure(
        keyed.groupBy("draw").count().where("count > 1").drop("count")
    )
    if not duplicate_keys.rows:
        return keyed
    # Generated row ids can change on task retry, so checkpoint the salted keys.
    salted_key = xxhash64("draw", monotonically_increasing_id())
    salted = checkpoint(
        keyed.join(duplicate_keys.lookup, "draw", "left_semi").withColumn(
            "draw", salted_key
        )
    )
    return keyed.join(duplicate_keys.lookup, "draw", "left_anti").union(salted)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often the lambdas in ``body`` reference it."""
    return transform(array(value), body)[0]


def _compare_shuffle_keys(one: Column, other: Column) -> Column:
    return (one["draw"] > other["draw"]).cast("int") - (
        one["draw"] < other["draw"]
    ).cast("int")
