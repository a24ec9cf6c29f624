"""Set similarity joins on a Jaccard threshold that avoid comparing all pairs.

A set is a row with a numeric ``id`` and an array of distinct ``members``. A candidate pair or an
edge is a row with the set ids ``a`` and ``b``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketworks.operators.pairs import explode_pairs
from basketworks.sources.scratch import (
    Measured,
    checkpoint,
    measure,
    ensure_min_partitions,
)

# Blocks (sets sharing a signature) larger than this are never expanded into all pairs.
LARGE_BLOCK_THRESHOLD = 64

# Subsets are enumerated for sets that can drop at most this many members and still match.
_MAX_ENUMERATED_DELETIONS = 2


@dataclass(frozen=True)
class MinHashSearch:
    """MinHash LSH settings: ``bands`` bands of ``band_size`` hashes each.

    Sets that collide in any band are candidates. A pair with similarity s is missed with
    probability (1 - s^band_size)^bands: by default 0.8% at s = 0.8, and never at s = 1.
    ``crowd`` is the large-block threshold and only affects performance.
    """

    bands: int = 16
    band_size: int = 6
    crowd: int = LARGE_BLOCK_THRESHOLD


def find_similar_sets(
    sets: Measured, threshold: Fraction, lsh_config: MinHashSearch
) -> DataFrame:
    """Find matching pairs of sets and their ``similarity``. LSH may miss a few pairs."""
    signatures = checkpoint(
        _compute_band_signatures(ensure_min_partitions(sets.frame), lsh_config)
    )
    large_blocks = measure(
        signatures.groupBy("signature").count().where(col("count") > lsh_config.crowd)
    )
    small_blocks = (
        signatures.join(large_blocks.lookup, "signature", "left_anti")
        .groupBy("signature")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    candidates = explode_pairs(small_blocks.select("ids"), "ids", "a", "b")
    if large_blocks.rows:
        large_block_sets = signatures.join(
            large_blocks.lookup, "signature", "left_semi"
        ).join(sets.lookup, "id")
        prefix_index = _build_prefix_index(
            large_block_sets, threshold, ["signature"]
        ).frame
        candidates = candidates.unionByName(
            _join_on_shared_member(prefix_index, prefix_index, ["signature"])
        )
    return _verify_candidates(candidates, sets, threshold)


def find_connecting_edges(
    sets: DataFrame, threshold: Fraction, max_block_size: int = LARGE_BLOCK_THRESHOLD
) -> DataFrame:
    """Find enough edges to put every matching pair of sets in the same connected component.

    A cluster of near-duplicates produces roughly one edge per set instead of one per pair.
    """
    return _find_short_set_edges(sets, threshold).unionByName(
        _find_long_set_edges(sets, threshold, max_block_size)
    )


def _compute_band_signatures(sets: DataFrame, lsh_config: MinHashSearch) -> DataFrame:
    """Return one (``id``, ``signature``) row per LSH band for each non-empty set."""
    minhash_exprs = [
        f"min(xxhash64(member, {seed}))"
        for seed in range(lsh_config.bands * lsh_config.band_size)
    ]
    bands = (
        ", ".join(minhash_exprs[band :: lsh_config.bands])
        for band in range(lsh_config.bands)
    )
    return (
        sets.select("id", explode("members").alias("member"))
        .withColumn("member", xxhash64("member"))
        .groupBy("id")
        .agg(array(*(expr(f"xxhash64({band})") for band in bands)).alias("signatures"))
        .select("id", explode("signatures").alias("signature"))
    )


def _max_unshared_members(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's members that can be missing from a matching set."""
    max_distance = 1 - threshold
    return floor(size * max_distance.numerator / max_distance.denominator).cast("int")


def _find_short_set_edges(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find connecting edges between short sets using deletion neighborhoods.

    Each set emits every subset (``core``) within its allowed number of deletions. Among sets
    sharing a subset, any set that matches another also matches the smallest, so a single edge to
    the smallest is enough.
    """
    size = F.size("members")
    first_pos = col("first")
    second_pos = col("second")
    max_deletions = _max_unshared_members(size, threshold)
    # Deletion positions are 1-based; 0 means no deletion.
    subsets = checkpoint(
        sets.where(max_deletions <= _MAX_ENUMERATED_DELETIONS)
        .withColumn(
            "first",
            explode(sequence(lit(0), when(max_deletions > 0, size).otherwise(0))),
        )
        .withColumn(
            "last",
            when(max_deletions > 1, greatest(first_pos - 1, lit(0))).otherwise(0),
        )
        .withColumn("second", explode(sequence(lit(0), "last")))
        .select(
            "id",
            size.alias("size"),
            F.filter(
                "members", lambda _, index: ~(index + 1).isin(first_pos, second_pos)
            ).alias("core"),
        )
    )
    subset_stats = subsets.groupBy("core").agg(
        F.min(struct("size", "id")).alias("smallest"), count("*").alias("n_sets")
    )
    union_size = col("size") + col("smallest.size") - F.size("core")
    return (
        subsets.join(measure(subset_stats.where(col("n_sets") > 1)).lookup, "core")
        .where(
            (F.size("core") / union_size >= float(threshold))
            & (col("id") != col("smallest.id"))
        )
        .select(col("id").alias("a"), col("smallest.id").alias("b"))
    )


def _find_long_set_edges(
    sets: DataFrame, threshold: Fraction, max_block_size: int
) -> DataFrame:
    """Find connecting edges that involve a set too long for subset enumeration.

    Sets in a large block are first compared with a pivot chosen by hash. Those that match the
    pivot are connected through it, so they only need to be compared with those that do not.
    """
    min_long_size = (
        (_MAX_ENUMERATED_DELETIONS + 1) / (1 - threshold)
        if threshold < 1
        else float("inf")
    )
    long_sets = measure(
        sets.where(F.size("members") >= float(min_long_size * threshold))
    )
    prefix_index = _build_prefix_index(long_sets.frame, threshold)

    def verify_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, long_sets, threshold).select("a", "b")

    if (prefix_index.metrics["most_holders"] or 0) <= max_block_size:
        return verify_edges(
            _join_on_shared_member(prefix_index.frame, prefix_index.frame)
        )
    pivots = prefix_index.frame.groupBy("member").agg(
        min_by("id", xxhash64("id")).alias("b")
    )
    pivot_pairs = prefix_index.frame.join(measure(pivots).lookup, "member").withColumn(
        "a", col("id")
    )
    pivot_edges = measure(verify_edges(pivot_pairs.select("a", "b")))
    matched, unmatched = (
        pivot_pairs.join(pivot_edges.lookup, ["a", "b"], how)
        for how in ("semi", "anti")
    )
    remaining_pairs = _join_on_shared_member(unmatched, prefix_index.frame).unionByName(
        _join_on_shared_member(matched, unmatched)
    )
    return pivot_edges.frame.unionByName(verify_edges(remaining_pairs))


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, block_cols: Sequence[str] = ()
) -> Measured:
    """Index each set's least frequent members within its ``block_cols`` group for prefix filtering.

    A set's prefix always overlaps the shorter prefix, flagged ``is_foremost``, of any smaller set
    it matches (Xiao, Wang, Lin and Yu, 2008). Members common to most sets sort last, which keeps
    them from generating candidates.
    """
    join_keys = [*block_cols, "member"]
    size = col("size")
    position = col("place")
    members = sets.select(
        *block_cols,
        "id",
        F.size("members").alias("size"),
        explode("members").alias("member"),
    )
    frequency_window = Window.partitionBy(*block_cols, "id").orderBy("count", "member")
    return measure(
        members.join(measure(members.groupBy(*join_keys).count()).lookup, join_keys)
        .withColumn("place", row_number().over(frequency_window) - 1)
        .where(
            (position <= _max_unshared_members(size, threshold)) & (col("count") > 1)
        )
        .withColumn(
            "is_foremost",
            position <= _max_unshared_members(size, 2 * threshold / (1 + threshold)),
        ),
        most_holders=F.max("count"),
    )


def _join_on_shared_member(
    larger: DataFrame, smaller: DataFrame, block_cols: Sequence[str] = ()
) -> DataFrame:
    """Join two subsets of ``_build_prefix_index`` into candidate pairs, breaking size ties by id."""
    join_keys = [*block_cols, "member"]
    sort_key = struct("size", "id")
    index_prefixes = measure(
        smaller.where("is_foremost").select(*join_keys, sort_key.alias("other"))
    )
    return (
        larger.join(index_prefixes.lookup, join_keys)
        .where(col("other") < sort_key)
        .select(
            least("id", "other.id").alias("a"), greatest("id", "other.id").alias("b")
        )
    )


def _verify_candidates(
    candidates: DataFrame, sets: Measured, threshold: Fraction
) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` and keep the pairs that meet ``threshold``."""
    members = sets.lookup.select("id", "members")
    intersection_size = F.size(array_intersect("members_a", "members_b"))
    similarity = intersection_size / (
        F.size("members_a") + F.size("members_b") - intersection_size
    )
    return (
        candidates.distinct()
        .join(members.toDF("a", "members_a"), "a")
        .join(members.toDF("b", "members_b"), "b")
        .select("a", "b", similarity.alias("similarity"))
        .where(col("similarity") >= float(threshold))
    )
