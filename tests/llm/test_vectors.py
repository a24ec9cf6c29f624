"""Tests for nearest-neighbour search and embedding deduplication against full dot-product matrices."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from basketworks.llm import graph_search, neighbour_graph
from basketworks.llm.embedding_dedup import find_near_duplicate_vectors
from basketworks.llm.graph_search import search_graph
from basketworks.llm.neighbour_graph import build_graph, compute_num_shards
from basketworks.llm.projection_forest import ProjectionForest
from basketworks.llm.vectors import quantize_vectors, dequantize_vectors
from tests.llm.corpus import (
    make_embeddings_df,
    label_connected_components,
    with_conflicting_columns,
)
from tests.support.running import collect_tuples, list_scratch_tables

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosines, rng):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def recall_at_k(rows, scores_by_query, k):
    """Verify the reported scores and return recall@k, counting ties with the true k-th score as hits."""
    thresholds = {
        query_id: np.sort(scores)[-k] - 1e-9
        for query_id, scores in scores_by_query.items()
    }
    assert all(
        score == pytest.approx(scores_by_query[query_id][neighbour_id])
        for query_id, _, neighbour_id, score in rows
    )
    return sum(score >= thresholds[query_id] for query_id, _, _, score in rows) / (
        k * len(scores_by_query)
    )


@pytest.fixture(scope="module")
def indexed(spark):
    """Return vectors of varying norms and their graph; a third are duplicates and a sixth near-duplicates."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.7, 1.3, (3000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(size=(500, 16)) * 0.01
    return vectors, build_graph(
        make_embeddings_df(spark, vectors), degree=12, min_change=0.1
    )


def test_nn_descent_links_nodes_to_true_nearest_neighbours(indexed):
    _, graph = indexed
    vectors = np.array([vector for _, vector in sorted(collect_tuples(graph.nodes))])
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    hits = [
        dot_products[node].argmax() in neighbours
        for node, neighbours in collect_tuples(graph.links)
    ]
    assert len(hits) == graph.size == 2001 and np.mean(hits) > 0.85


def test_indexed_queries_meet_recall_target(spark, indexed):
    vectors, graph = indexed
    result = search_graph(
        graph, make_embeddings_df(spark, vectors).where("vec_id % 20 = 0"), k=20
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    scores_by_query = {
        query_id: dot_products[query_id] for query_id in range(0, len(vectors), 20)
    }
    assert recall_at_k(collect_tuples(result.neighbours), scores_by_query, 20) >= 0.95


def test_shard_count_scales_with_vector_dimension():
    assert [
        compute_num_shards(2**24, dim, shard_bytes=2**25) for dim in (64, 1024)
    ] == [256, 4096]


def test_shard_size_and_hot_shard_replication_do_not_change_results(spark, indexed):
    vectors, graph = indexed
    queries_df = make_embeddings_df(spark, vectors).where("vec_id % 20 = 0")
    baseline, resharded = (
        sorted(collect_tuples(search_graph(graph, queries_df, 5, **options).neighbours))
        for options in (
            {"queries_per_task": 10_000},
            {"queries_per_task": 20, "shard_bytes": 9000},
        )
    )
    assert baseline == resharded and len(baseline) == 5 * 150


def test_nn_descent_runs_local_join_in_batches(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 4))
    batch_sizes = []
    local_join = neighbour_graph._local_join

    def local_join_spy(neighbourhoods_df, *args):
        batch_sizes.append(neighbourhoods_df.count())
        return local_join(neighbourhoods_df, *args)

    with patch.object(neighbour_graph, "_local_join", local_join_spy):
        graph = build_graph(
            make_embeddings_df(spark, vectors),
            degree=8,
            min_change=0.1,
            wave_bytes=80_000,
        )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    hits = [
        dot_products[node].argmax() in neighbours
        for node, neighbours in collect_tuples(graph.links)
    ]
    assert set(batch_sizes[1:]) == {150} and np.mean(hits) > 0.85


def test_batched_search_matches_unbatched_search(spark):
    df = make_embeddings_df(spark, np.random.default_rng(4).normal(size=(40, 4)))
    graph = build_graph(df)
    with patch.object(graph_search, "_walk", wraps=graph_search._walk) as walk_spy:
        unbatched, batched = (
            sorted(
                collect_tuples(
                    search_graph(
                        graph, df, 3, beam=8, wave_places=batch_capacity
                    ).neighbours
                )
            )
            for batch_capacity in (320, 160)
        )
    assert (
        walk_spy.call_count == 1 + 2
        and unbatched == batched
        and len(unbatched) == 3 * 40
    )


def test_quantized_vectors_are_compact_and_accurate_at_any_scale():
    scales = np.array([[1e-200], [1.0], [1e200]])
    vectors = np.random.default_rng(5).uniform(-1, 1, (3, 64))
    quantized = quantize_vectors(vectors * scales)
    assert {len(vector) for vector in quantized} == {136}
    assert np.allclose(
        dequantize_vectors(pa.array(quantized), 64) / scales, vectors, rtol=0, atol=2e-5
    )


def test_identical_queries_match_each_other_but_not_themselves(spark):
    df = make_embeddings_df(spark, [[2.0, 0.0]] * 5 + [[1.0, 1.0]])
    tables_before = list_scratch_tables(spark)
    neighbours_df = search_graph(
        build_graph(df), df.where("vec_id < 5"), k=2
    ).neighbours
    expected_ids = {0: (1, 2), 1: (0, 2), 2: (0, 1), 3: (0, 1), 4: (0, 1)}
    expected = [
        (query_id, rank, neighbour_id, 4.0)
        for query_id in expected_ids
        for rank, neighbour_id in enumerate(expected_ids[query_id], 1)
    ]
    assert sorted(collect_tuples(neighbours_df)) == expected
    assert list_scratch_tables(spark) == tables_before


def test_beam_width_grows_to_meet_recall_for_unseen_queries(spark, indexed):
    vectors, graph = indexed
    ids = range(-40, 0)
    queries = np.random.default_rng(1).normal(size=(40, 16))
    result = search_graph(
        graph, make_embeddings_df(spark, queries, ids), 10, beam=11, min_recall=0.995
    )
    assert result.beam > 11 and result.recall >= 0.995
    assert (
        recall_at_k(
            collect_tuples(result.neighbours), dict(zip(ids, queries @ vectors.T)), 10
        )
        >= 0.9
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = [[1.0, 0.0], [1.0, 0.0], [1.0, 2.0], [1.0, 0.0], [-1.0], [9.0, 9.0]]
    ids = [5, 5, 3, 2, 1, None, *range(10, 16)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, valid_vectors + INVALID_VECTORS, ids)
    )
    neighbours_df = search_graph(
        build_graph(df), df.where("vec_id >= 5"), k=20
    ).neighbours
    assert sorted(collect_tuples(neighbours_df)) == [
        (5, 1, 2, 1.0),
        (5, 2, 3, 1.0),
        (5, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    df = make_embeddings_df(spark, [])
    assert search_graph(build_graph(df), df, k=3).neighbours.count() == 0
    assert find_near_duplicate_vectors(df).count() == 0


def test_link_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(800, 32)))
    near_vectors = rotate_to_cosine(
        base_vectors[:300], rng.uniform(0.91, 0.96, 300), rng
    )
    chained_vectors = rotate_to_cosine(near_vectors[:100], np.full(100, 0.935), rng)
    dense_cluster = rotate_to_cosine(
        np.tile(base_vectors[-1], (600, 1)), rng.uniform(0.95, 1, 600), rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            near_vectors,
            chained_vectors,
            dense_cluster,
            dense_cluster[:50],
            dense_cluster[:50],
        ]
    )
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = label_connected_components(adjacency)

    df = make_embeddings_df(spark, vectors * 3).withColumn("label", col("vec_id") % 2)
    result_df = find_near_duplicate_vectors(
        df, within="label", forest=ProjectionForest(leaf_size=48)
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in enumerate(roots)
    ]
    assert sorted(collect_tuples(result_df)) == expected


def test_invalid_vectors_and_null_labels_have_no_matches(spark):
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e200, 1e199],
        [1e-200],
        [1.0, 0.0],
        [1.0, 0.0],
    ]
    ids = [2, 2, 1, 3, 98, 99, *range(10, 22)]
    df = with_conflicting_columns(
        make_embeddings_df(spark, valid_vectors + INVALID_VECTORS * 2, ids)
    )
    df = df.withColumn("label", when(col("vec_id") < 98, "same"))
    matched_rows = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    expected = matched_rows + [(vec_id, 0, vec_id, True) for vec_id in sorted(ids[4:])]
    assert (
        sorted(collect_tuples(find_near_duplicate_vectors(df, within="label")))
        == expected
    )
