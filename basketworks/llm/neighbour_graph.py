"""An inner-product nearest-neighbour graph, built with NN-descent (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour. Each iteration joins
a node's candidate group (``circle``) with the members' vectors and scores them pairwise. Groups are
processed in shards of bounded size, and a shard receives each vector once, however many of its
groups contain it.

An iteration shuffles each vector dozens of times. Vectors are therefore quantized, and shards are
processed in sequential batches (waves), each of which frees its shuffle files before the next.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_repeat,
    array_union,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    ifnull,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from basketworks.llm.arrays import run_ids, positions_in_runs, find_runs
from basketworks.llm.batches import to_list_array, prepare_workers, with_arrow_columns
from basketworks.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    merge_candidates,
    init_neighbour_lists,
    clear_fresh_flags,
    admission_threshold,
)
from basketworks.llm.vectors import (
    as_matrix,
    is_valid_vector,
    quantize_vectors,
    dequantize_vectors,
)
from basketworks.operators.ordering import add_global_row_number, top_per_group
from basketworks.sources.scratch import Workspace, trigger_garbage_collection, written

_MIN_SHARDS = 16
_MAX_BATCHES = 8
_PAIR_BATCH_SIZE = 1 << 20
_NUM_RANDOM_GROUPINGS = 2
_RANDOM_GROUP_SIZE_FACTOR = 4
_NUM_SHORTCUT_EDGES = 4


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index with one node per distinct vector, numbered from 0 in ``vec_id`` order.

    ``nodes`` has columns id and vector, ``links`` has id and neighbours, and ``members`` maps
    each node id to its ``vec_id`` values.
    """

    nodes: DataFrame
    links: DataFrame
    members: DataFrame
    size: int
    dimensions: int


def compute_num_shards(num_vectors: int, dimensions: int, shard_bytes: int) -> int:
    """Return a shard count that limits each shard to ``shard_bytes`` of float64 vectors."""
    return max(
        _MIN_SHARDS,
        math.ceil(num_vectors * dimensions * np.double().itemsize / shard_bytes),
    )


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return valid ``vec_id`` and ``vector`` rows, keeping the minimum vector for duplicate ids."""
    valid = embeddings.where(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    by_id = valid.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("vector"))


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    min_change: float = 0.35,
    max_steps: int = 12,
    shard_bytes: int = 128 * 1024 * 1024,
    seed: int = 0,
    wave_bytes: int = 1024 * 1024 * 1024,
) -> NeighbourGraph:
    """Index ``vec_id`` and ``embedding`` rows, linking each node to its top ``degree`` neighbours.

    NN-descent stops once an iteration replaces at most a ``min_change`` fraction of the edges.
    Rows are skipped if their id or vector is null, or the vector is zero or contains a null or
    non-finite value. Identical vectors share a node, and shorter vectors are zero-padded.
    ``shard_bytes`` limits the vector data per task, regardless of dimensionality. Each iteration
    runs one batch per ``wave_bytes`` of vector data across all tasks, up to eight batches.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    nodes, members, size, dimensions = _index_nodes(embeddings)
    shards = compute_num_shards(size * 2 * degree, dimensions, shard_bytes)
    vector_bytes = size * dimensions * np.double().itemsize
    lists_workspace = Workspace(spark, keep=1)

    def refine_neighbours(
        circles: DataFrame, lists: DataFrame, replication: int
    ) -> tuple[DataFrame, int]:
        num_batches = (
            min(_MAX_BATCHES, math.ceil(replication * vector_bytes / wave_bytes)) or 1
        )
        fresh_count = zeroifnull(F.sum(F.size(array_remove("fresh", False))))
        for batch in range(num_batches):
            batch_groups = circles.where(col("circle") % shards % num_batches == batch)
            candidates = _local_join(batch_groups, lists, shards, dimensions, degree)
            merged = lists_workspace.measure(
                merge_candidates(lists, candidates, degree), fresh=fresh_count
            )
            lists = merged.frame
            trigger_garbage_collection(spark)
        return lists, merged.metrics["fresh"]

    random_groups = _build_random_groups(
        nodes, size // (_RANDOM_GROUP_SIZE_FACTOR * degree) or 1, seed
    )
    quantized = with_arrow_columns(
        nodes,
        lambda vectors: [quantize_vectors(as_matrix(vectors, dimensions))],
        ["vector"],
        "vector binary",
    )
    with lists_workspace, Workspace(spark) as workspace:
        lists, num_changed = refine_neighbours(
            random_groups, init_neighbour_lists(quantized), _NUM_RANDOM_GROUPINGS
        )
        # Keep a few initial long-range edges per node so that a search can traverse the graph.
        shortcuts = workspace.written(
            lists.select(
                "id", F.slice("neighbours", 1, _NUM_SHORTCUT_EDGES).alias("far")
            )
        )
        for _ in range(max_steps):
            if num_changed <= min_change * size * degree:
                break
            with Workspace(spark) as step_workspace:
                circles = step_workspace.written(_build_candidate_groups(lists, degree))
                lists, num_changed = refine_neighbours(
                    circles, clear_fresh_flags(lists), 2 * degree
                )
        adjacency = (
            _build_candidate_groups(lists, degree)
            .withColumnRenamed("circle", "id")
            .join(shortcuts, "id")
        )
        links = written(
            adjacency.select("id", array_union("members", "far").alias("neighbours"))
        )
    return NeighbourGraph(nodes, links, members, size, dimensions)


def _index_nodes(embeddings: DataFrame) -> tuple[DataFrame, DataFrame, int, int]:
    """Return the materialized nodes and members, the node count and the vector dimensions."""
    with Workspace(embeddings.sparkSession) as workspace:
        valid = workspace.measure(
            select_valid_vectors(embeddings), dimensions=F.max(F.size("vector"))
        )
        distinct = valid.frame.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
        numbered = add_global_row_number(
            workspace.written(distinct.select("vec_id")), ["vec_id"], "id"
        )
        nodes = written(
            valid.frame.join(numbered.lookup, "vec_id").select("id", "vector")
        )
        members = written(valid.frame.join(nodes, "vector").select("id", "vec_id"))
    return nodes, members, numbered.rows, valid.metrics["dimensions"] or 0


def _build_random_groups(nodes: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Hash the nodes into ``num_groups`` groups several times, so that the groups overlap."""
    group_ids = (
        pmod(xxhash64("id", lit(seed), lit(grouping)), num_groups)
        + grouping * num_groups
        for grouping in range(_NUM_RANDOM_GROUPINGS)
    )
    assignments = nodes.select("id", explode(array(*group_ids)).alias("circle"))
    circles = assignments.groupBy("circle").agg(collect_list("id").alias("members"))
    return circles.withColumn("fresh", array_repeat(lit(True), F.size("members")))


def _build_candidate_groups(lists: DataFrame, degree: int) -> DataFrame:
    """Combine each node's neighbours with its top ``degree`` additional reverse neighbours."""
    edges = lists.select("id", inline(arrays_zip("neighbours", "scores", "fresh")))
    reverse_neighbours = (
        top_per_group(edges, ["neighbours"], [desc("scores"), "id"], 2 * degree, "rank")
        .groupBy(col("neighbours").alias("circle"))
        .agg(sort_array(collect_list(struct("rank", "id", "fresh"))).alias("others"))
    )
    reverse_only = F.filter(
        "others", lambda other: ~array_contains("neighbours", other["id"])
    )
    return (
        lists.select(col("id").alias("circle"), "neighbours", "fresh")
        .join(reverse_neighbours, "circle", "left")
        .withColumn("others", ifnull(F.slice(reverse_only, 1, degree), array()))
        .select(
            "circle",
            concat("neighbours", "others.id").alias("members"),
            concat("fresh", "others.fresh").alias("fresh"),
        )
    )


def _local_join(
    circles: DataFrame, lists: DataFrame, shards: int, dimensions: int, degree: int
) -> DataFrame:
    """Generate candidates within each group, limiting hub nodes to their top-scoring shards."""
    sharded_groups = circles.withColumn("shard", col("circle") % shards)
    shard_members = sharded_groups.select(
        col("shard").alias("wanted_in"), explode("members").alias("id")
    )
    shard_vectors = shard_members.distinct().join(
        lists.select("id", "vector", admission_threshold(degree)), "id"
    )
    candidates = (
        sharded_groups.groupBy("shard")
        .cogroup(shard_vectors.groupBy("wanted_in"))
        .applyInArrow(
            lambda groups, nodes: _score_candidate_pairs(
                groups, nodes, dimensions, degree
            ),
            CANDIDATES_SCHEMA,
        )
    )
    order_by = [col("scores")[0].desc(), "neighbours"]
    return top_per_group(candidates, ["id"], order_by, 2 * degree, "rank")


def _score_candidate_pairs(
    circles: pa.Table, shard_nodes: pa.Table, dimensions: int, degree: int
) -> pa.Table:
    """Return the top within-group pairs that have a fresh member and meet the admission threshold."""
    nodes = shard_nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    thresholds = nodes["floor"].to_numpy()
    vectors = dequantize_vectors(nodes["vector"], dimensions)
    member_matrix, fresh = _build_member_matrix(circles, ids)
    pairs = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    batch_size = max(1, _PAIR_BATCH_SIZE // max(1, member_matrix.shape[1] ** 2))
    for start in range(0, len(member_matrix), batch_size):
        members = member_matrix[start : start + batch_size]
        is_fresh = fresh[start : start + batch_size]
        member_vectors = vectors[members]
        products = member_vectors @ member_vectors.transpose(0, 2, 1)
        sources = members[:, :, None]
        targets = members[:, None, :]
        is_candidate = (products >= thresholds[sources]) & (
            is_fresh[:, :, None] | is_fresh[:, None, :]
        )
        is_candidate &= (sources >= 0) & (targets >= 0) & (sources != targets)
        group, source, target = np.nonzero(is_candidate)
        pairs.append(members[group, source] * len(ids) + members[group, target])
        scores.append(products[is_candidate])
    return _select_top_candidates(
        ids, np.concatenate(pairs), np.concatenate(scores), degree
    )


def _build_member_matrix(
    circles: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of indices into ``ids`` per group, padded with -1, and matching fresh flags."""
    members = circles["members"].combine_chunks()
    flags = circles["fresh"].combine_chunks()
    sizes = members.value_lengths().to_numpy()
    member_matrix = np.full((len(sizes), sizes.max(initial=0)), -1)
    fresh = np.zeros(member_matrix.shape, bool)
    positions = run_ids(sizes), positions_in_runs(sizes)
    member_matrix[positions] = np.searchsorted(ids, members.flatten().to_numpy())
    fresh[positions] = flags.flatten().to_numpy(zero_copy_only=False)
    return member_matrix, fresh


def _select_top_candidates(
    ids: np.ndarray, pairs: np.ndarray, scores: np.ndarray, degree: int
) -> pa.Table:
    unique_pairs, first_indices = np.unique(pairs, return_index=True)
    sources, targets = np.divmod(unique_pairs, len(ids))
    starts, sizes = find_runs(sources)
    top_k = np.lexsort((-scores[first_indices], sources))[
        positions_in_runs(sizes) < degree
    ]
    lengths = np.minimum(sizes, degree)
    return pa.table(
        {
            "id": ids[sources[starts]],
            "neighbours": to_list_array(ids[targets[top_k]], lengths),
            "scores": to_list_array(scores[first_indices[top_k]], lengths),
        }
    )
