"""Approximate nearest neighbours using greedy beam search over a neighbour graph.

Queries traverse the graph in lockstep. Each hop joins the new nodes in a query's beam with their
adjacency lists, and sends the query once to each shard that holds any of the adjacent nodes.
Node i belongs to shard ``i % shards``. Shards are as large as memory allows, to keep their count
low. Neither the graph nor the queries are broadcast. Query vectors are deduplicated, and skewed
shards, such as one containing a hub, are salted and replicated across tasks. Large query sets or
wide beams run in batches, so a hop never shuffles more than a few times the size of the graph.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    arrays_zip,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    ifnull,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from basketworks.llm.arrays import find_runs
from basketworks.llm.batches import Columns, list_rows, map_batches
from basketworks.llm.neighbour_graph import (
    NeighbourGraph,
    compute_num_shards,
    select_valid_vectors,
)
from basketworks.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    merge_candidates,
    init_neighbour_lists,
    clear_fresh_flags,
    admission_threshold,
)
from basketworks.llm.vectors import as_matrix
from basketworks.operators.joins import union_all
from basketworks.operators.ordering import top_per_group
from basketworks.sources.scratch import (
    Measured,
    Workspace,
    measure,
    measure_via_parquet,
    trigger_garbage_collection,
    written,
)

_NUM_ENTRY_NODES = 64
_SAMPLES_PER_TASK = 64
_BATCH_SLOTS_PER_NODE = 4


@dataclass(frozen=True)
class SearchResult:
    """Neighbours (query_id, rank, vec_id, score), measured ``recall`` and final ``beam`` width."""

    neighbours: DataFrame
    recall: float
    beam: int


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    min_recall: float = 0.93,
    recall_sample_size: int = 100,
    queries_per_task: int = 16_384,
    shard_bytes: int = 32 * 1024 * 1024,
    wave_places: int = 1 << 19,
) -> SearchResult:
    """Find the approximate top ``k`` rows by inner product for each ``vec_id`` and ``embedding``.

    Ranks start at 1, ties are broken by lowest id, and a query's own id is excluded. Scores are
    exact, in double precision. Queries are validated by the same rules as indexed rows.

    Each search tracks the ``beam`` best nodes seen so far, and stops when a hop leaves the top
    quarter unchanged. Up to ``recall_sample_size`` queries are also answered by one full scan,
    only to measure recall. Until recall reaches ``min_recall``, the beam width is doubled for all
    queries and the search resumes. ``queries_per_task`` and ``shard_bytes`` limit memory per task.
    ``wave_places`` is the approximate total number of beam slots per batch, with a minimum of four
    per graph node. These last three settings do not affect the results.
    """
    spark = queries.sparkSession
    valid_queries = written(
        select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    )
    unique_queries = measure_via_parquet(
        valid_queries.groupBy("vector").agg(F.min("query_id").alias("id"))
    )
    query_mapping = valid_queries.join(unique_queries.frame, "vector").select(
        col("id").alias("walk"), "query_id"
    )
    recall_sample = unique_queries.frame.orderBy(xxhash64("id")).limit(
        recall_sample_size
    )
    ground_truth = _find_exact_neighbours(graph, recall_sample.toArrow(), k + 1)
    shards, beam = compute_num_shards(graph.size, graph.dimensions, shard_bytes), max(
        beam, k + 1
    )
    batch_slots = max(wave_places, _BATCH_SLOTS_PER_NODE * graph.size)
    result_workspace = Workspace(spark)

    def search_in_batches(steps: DataFrame, beam: int) -> DataFrame:
        num_batches = math.ceil(unique_queries.rows * beam / batch_slots) or 1
        beams = []
        for batch_id in range(num_batches):
            in_batch = pmod(xxhash64("id", lit(beam)), num_batches) == batch_id
            batch_queries = unique_queries.frame.where(in_batch)
            entry_nodes = steps.where(in_batch)
            with Workspace(spark, keep=1) as hop_workspace:
                batch_beams = _walk(
                    graph,
                    shards,
                    queries_per_task,
                    hop_workspace,
                    batch_queries,
                    entry_nodes,
                    beam,
                )
                beams.append(
                    result_workspace.written(
                        batch_beams.select("id", "neighbours", "scores")
                    )
                )
        return union_all(beams)

    with result_workspace:
        beams = search_in_batches(
            _select_entry_nodes(graph, unique_queries.frame), beam
        )
        while (
            recall := _compute_recall(beams, ground_truth)
        ) < min_recall and beam < graph.size:
            beam *= 2
            restart_nodes = concat("neighbours", _evenly_spaced_nodes(graph, beam))
            beams = search_in_batches(
                beams.select("id", restart_nodes.alias("next")), beam
            )
        return SearchResult(
            _rank_results(graph, beams, written(query_mapping), k), recall, beam
        )


def _evenly_spaced_nodes(graph: NeighbourGraph, count: int) -> Column:
    """Return at least ``count`` evenly spaced node ids, or all ids if the graph has fewer."""
    node_ids = sequence(lit(0), lit(graph.size), lit(graph.size // count or 1))
    return array_remove(node_ids.cast("array<long>"), graph.size)


def _select_entry_nodes(graph: NeighbourGraph, asked: DataFrame) -> DataFrame:
    """Select the node matching each query vector and its neighbours, else evenly spaced nodes."""
    neighbourhood = array_append("neighbours", col("id")).alias("home")
    neighbourhoods = graph.nodes.join(graph.links, "id").select(neighbourhood, "vector")
    entry_nodes = ifnull("home", _evenly_spaced_nodes(graph, _NUM_ENTRY_NODES))
    return asked.join(neighbourhoods, "vector", "left").select(
        "id", entry_nodes.alias("next")
    )


def _walk(
    graph: NeighbourGraph,
    shards: int,
    queries_per_task: int,
    latest: Workspace,
    asked: DataFrame,
    steps: DataFrame,
    beam: int,
) -> DataFrame:
    """Run beam search from each query's ``next`` nodes, expanding nodes that enter its beam."""
    adjacency = graph.links.toDF("node", "linked")
    is_active = array_contains(F.slice("fresh", 1, math.ceil(beam / 4)), True)
    beams = init_neighbour_lists(asked)
    num_active = asked.count()
    while num_active:
        active_queries = beams.select(
            "id", "vector", "neighbours", admission_threshold(beam)
        ).join(steps, "id")
        skewed_shards = _find_skewed_shards(steps, num_active, shards, queries_per_task)
        candidates = _score_candidates(
            graph, shards, active_queries, skewed_shards, beam
        )
        updated_beams = merge_candidates(clear_fresh_flags(beams), candidates, beam)
        materialized = latest.measure(updated_beams, moving=count_if(is_active))
        beams = materialized.frame
        num_active = materialized.metrics["moving"]
        trigger_garbage_collection(beams.sparkSession)
        unexpanded = F.filter("neighbours", lambda _, i: col("fresh")[i])
        frontier = beams.where(is_active).select(
            "id", explode(unexpanded).alias("node")
        )
        edges_by_query = frontier.join(adjacency, "node").groupBy("id")
        steps = edges_by_query.agg(flatten(collect_list("linked")).alias("next"))
    return beams


def _find_skewed_shards(
    steps: DataFrame, walks: int, shards: int, queries_per_task: int
) -> Measured | None:
    """Return each skewed ``shard`` and its salt count (``parts``), estimated from sampled queries.

    Return None if the number of active queries (``walks``) fits in a single task.
    """
    if walks <= queries_per_task:
        return None
    sample_interval = max(1, queries_per_task // _SAMPLES_PER_TASK)
    target_shards = array_distinct(transform("next", lambda node: node % shards))
    visits = steps.where(F.hash("id") % sample_interval == 0).select(
        explode(target_shards).alias("shard")
    )
    salt_count = ceil(F.count("*") * sample_interval / queries_per_task).alias("parts")
    return measure(visits.groupBy("shard").agg(salt_count).where("parts > 1"))


def _with_salt_counts(
    rows: DataFrame, shard: str, crowded: Measured | None
) -> DataFrame:
    """Add ``parts``, the salt count of each row's shard (1 unless the shard is skewed)."""
    default_count = lit(1).cast("long")
    if crowded is None:
        return rows.withColumn("parts", default_count)
    joined = rows.join(crowded.lookup.toDF(shard, "parts"), shard, "left")
    return joined.withColumn("parts", ifnull("parts", default_count))


def _score_candidates(
    graph: NeighbourGraph,
    shards: int,
    walks: DataFrame,
    crowded: Measured | None,
    beam: int,
) -> DataFrame:
    dimensions = graph.dimensions
    vector_type = dict(walks.dtypes)["vector"]
    schema = (
        f"shard long, id long, query {vector_type}, floor double, nodes array<long>"
    )
    requests = (
        map_batches(walks, partial(_build_shard_requests, shards), schema)
        .transform(_with_salt_counts, "shard", crowded)
        .withColumn("part", pmod(xxhash64("id"), "parts"))
    )
    replicated_nodes = (
        graph.nodes.select(col("id").alias("node"), "vector")
        .withColumn("home", col("node") % shards)
        .transform(_with_salt_counts, "home", crowded)
        .withColumn("copy", explode(sequence(lit(0), col("parts") - 1)))
    )
    return (
        requests.groupBy("shard", "part")
        .cogroup(replicated_nodes.groupBy("home", "copy"))
        .applyInArrow(
            lambda left, right: _score_shard_requests(
                left, right, shards, dimensions, beam
            ),
            CANDIDATES_SCHEMA,
        )
    )


def _build_shard_requests(shards: int, walks: pa.RecordBatch) -> Columns:
    """Group each query's next nodes by shard, excluding those already in its beam."""
    rows, target_shards, nodes = [], [], []
    for row, (candidates, beam_nodes) in enumerate(
        zip(*map(list_rows, (walks["next"], walks["neighbours"])))
    ):
        candidates = np.sort(candidates)
        candidates = candidates[find_runs(candidates)[0]]
        candidates = candidates[~np.isin(candidates, beam_nodes, assume_unique=True)]
        candidates = candidates[np.argsort(candidates % shards, kind="stable")]
        for start, size in zip(*find_runs(candidates % shards)):
            rows.append(row)
            target_shards.append(candidates[start] % shards)
            nodes.append(candidates[start : start + size])
    queries = walks.select(["id", "vector", "floor"]).take(np.array(rows, np.int64))
    return target_shards, *queries.columns, nodes


def _score_shard_requests(
    requests: pa.Table, shard_nodes: pa.Table, shards: int, dimensions: int, beam: int
) -> pa.Table:
    vectors = as_matrix(shard_nodes.sort_by("node")["vector"], dimensions)
    queries = as_matrix(requests["query"], dimensions)
    thresholds = requests["floor"].to_numpy()
    neighbours, scores = [], []
    for query, threshold, nodes in zip(
        queries, thresholds, list_rows(requests["nodes"].combine_chunks())
    ):
        products = np.einsum("ij,j->i", vectors[nodes // shards], query)
        eligible = np.flatnonzero(products >= threshold)
        top_indices = eligible[np.argsort(-products[eligible], kind="stable")[:beam]]
        neighbours.append(nodes[top_indices])
        scores.append(products[top_indices])
    return pa.table(
        {
            "id": requests["id"],
            "neighbours": pa.array(neighbours, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
    )


def _find_exact_neighbours(
    graph: NeighbourGraph, query_sample: pa.Table, k: int
) -> DataFrame:
    """Return the exact top ``k`` nodes for a small query sample, as rows of ``id`` and ``node``."""
    dimensions = graph.dimensions
    ids = query_sample["id"].to_numpy()
    queries = as_matrix(query_sample["vector"], dimensions)

    def find_batch_top_k(batch: pa.RecordBatch) -> Columns:
        nodes = batch.sort_by("id")
        products = queries @ as_matrix(nodes["vector"], dimensions).T
        top_indices = np.argsort(-products, axis=1, kind="stable")[:, :k]
        scores = np.take_along_axis(products, top_indices, axis=1)
        return (
            np.repeat(ids, top_indices.shape[1]),
            nodes["id"].take(top_indices.ravel()),
            scores.ravel(),
        )

    candidates = map_batches(
        graph.nodes, find_batch_top_k, "id long, node long, score double"
    )
    return written(
        top_per_group(candidates, ["id"], [desc("score"), "node"], k, "rank")
    )


def _compute_recall(beams: DataFrame, ground_truth: DataFrame) -> float:
    is_found = array_contains("neighbours", col("node")).cast("double")
    return (
        ground_truth.join(beams, "id").agg(ifnull(avg(is_found), lit(1.0))).first()[0]
    )


def _rank_results(
    graph: NeighbourGraph, beams: DataFrame, query_mapping: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to indexed rows and return the top ``k`` for each query.

    Keeping ``k + 1`` candidates is enough, because only the self-match is filtered out.
    """
    order = [desc("score"), "vec_id"]
    top_neighbours = F.slice(arrays_zip("neighbours", "scores"), 1, k + 1)
    nodes = beams.select("id", inline(top_neighbours)).toDF("walk", "id", "score")
    members = top_per_group(graph.members, ["id"], ["vec_id"], k + 1, "copy")
    candidates = top_per_group(
        nodes.join(members, "id"), ["walk"], order, k + 1, "rank"
    )
    matches = query_mapping.join(
        written(candidates.select("walk", "vec_id", "score")), "walk"
    )
    ranked = top_per_group(
        matches.where("vec_id != query_id"), ["query_id"], order, k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
