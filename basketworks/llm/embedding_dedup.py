"""Near-duplicate embedding detection within the leaves of a random projection forest.

Identical vectors are deduplicated before comparison. Each leaf's edges are verified, counted and
reduced to a spanning forest locally, so the pairs of a large cluster are never materialized.
A pair that shares several leaves is counted only in the leaf with the smallest id.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from basketworks.llm.arrays import run_ids, find_runs, find_component_roots
from basketworks.llm.batches import Columns, map_grouped_batches
from basketworks.llm.projection_forest import ProjectionForest
from basketworks.llm.tiles import assign_cells
from basketworks.llm.vectors import as_matrix, is_valid_vector, normalize_rows
from basketworks.operators.graphs import connected_components
from basketworks.sources.scratch import measure, measure_via_parquet, written

_LEAVES_PER_TILE = 2


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    forest: ProjectionForest = ProjectionForest(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows are linked if their cosine similarity is at least ``threshold`` and, when ``within``
    is set, they have the same non-null value in that column. ``component_id`` is the smallest id
    in the connected component, and the row with that id is kept. Null vectors, zero vectors and
    vectors with null or non-finite elements are never linked. Shorter vectors are zero-padded.
    Duplicate rows are linked to each other. A row with a null id is kept only if every id in its
    component is null.
    """
    scope = col(within) if within else lit(0)
    vectors_df = embeddings_df.select(
        "vec_id", scope.alias("scope"), col("embedding").alias("vector")
    )
    is_eligible = col("scope").isNotNull() & is_valid_vector("vector")
    points = measure_via_parquet(
        vectors_df.where(is_eligible)
        .groupBy("scope", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("point", monotonically_increasing_id()),
        dimensions=F.max(F.size("vector")),
    )
    matches_df = _find_verified_edges(
        points.frame, points.metrics["dimensions"], threshold, forest
    )
    results_df = _build_dedup_results(points.frame, matches_df)
    ineligible_df = vectors_df.where(~is_eligible).select("vec_id", lit(0), "vec_id")
    return (
        vectors_df.where(is_eligible)
        .join(results_df, ["scope", "vector"])
        .select("vec_id", "n_links", "component_id")
        .union(ineligible_df)
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _find_verified_edges(
    points_df: DataFrame, dimensions: int, threshold: float, forest: ProjectionForest
) -> DataFrame:
    """Return the matching row count (``links``) and local ``root`` of each ``point`` per cell."""
    leaf_members_df = forest.leaves(
        points_df, dimensions, distance=max(0, 2 - 2 * threshold) ** 0.5
    )
    point_leaves_df = leaf_members_df.groupBy("point").agg(
        collect_list("leaf").alias("leaves")
    )
    enriched_df = points_df.select("point", "vector", "copies").join(
        point_leaves_df, "point"
    )
    cells_df = assign_cells(
        leaf_members_df, "leaf", "point", _LEAVES_PER_TILE * forest.leaf_size
    )
    compare = partial(_compare_cells, dimensions, threshold)
    schema = "point long, links long, root long"
    return written(
        map_grouped_batches(
            cells_df.join(enriched_df, "point"), "cell", compare, schema
        )
    )


def _build_dedup_results(points_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    degrees = measure(matches_df.groupBy("point").agg(F.sum("links").alias("links")))
    edges_df = (
        matches_df.where("point != root")
        .selectExpr("root AS a", "point AS b")
        .distinct()
    )
    groups_df = connected_components(edges_df).toDF("point", "group")
    min_ids_df = (
        groups_df.join(points_df, "point")
        .groupBy("group")
        .agg(F.min("least_id").alias("reached"))
    )
    components = measure(groups_df.join(min_ids_df, "group"))
    return (
        points_df.join(degrees.lookup, "point", "left")
        .join(components.lookup, "point", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .withColumn("component_id", coalesce("reached", "least_id"))
    )


def _compare_cells(dimensions: int, threshold: float, cells: pa.RecordBatch) -> Columns:
    vectors = normalize_rows(as_matrix(cells["vector"], dimensions))
    point_ids, row_counts, leaf, tile, paired_tile = (
        cells[name].to_numpy() for name in ("point", "copies", "leaf", "tile", "facing")
    )
    degrees = np.zeros(len(cells), np.int64)
    roots = point_ids.copy()
    for start, size in zip(*find_runs(cells["cell"].to_numpy())):
        cell = slice(start, start + size)
        adjacency = (vectors[cell] @ vectors[cell].T >= threshold) & (
            paired_tile[cell, None] == tile[cell]
        )
        np.fill_diagonal(adjacency, False)
        linked_indices = np.flatnonzero(adjacency.any(axis=1))
        if len(linked_indices):
            rows = start + linked_indices
            already_compared = _shares_earlier_leaf(
                cells["leaves"].take(rows), leaf[start]
            )
            new_edges = (
                adjacency[np.ix_(linked_indices, linked_indices)] & ~already_compared
            )
            degrees[rows] = new_edges @ row_counts[rows]
            roots[rows] = point_ids[
                rows[find_component_roots(len(rows), *np.nonzero(np.triu(new_edges)))]
            ]
    return point_ids[degrees > 0], degrees[degrees > 0], roots[degrees > 0]


def _shares_earlier_leaf(leaves: pa.ListArray, current_leaf: int) -> np.ndarray:
    """Return a pairwise mask of points that share a leaf with an id below ``current_leaf``."""
    leaf_ids = leaves.flatten().to_numpy()
    point_indices = run_ids(leaves.value_lengths().to_numpy())
    earlier_leaves, column_indices = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(leaves), len(earlier_leaves)), np.float32)
    membership[point_indices[leaf_ids < current_leaf], column_indices] = 1
    return membership @ membership.T > 0
