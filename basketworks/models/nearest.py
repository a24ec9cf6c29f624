"""Approximate nearest neighbour search over unit vectors, using k-means cells (an IVF index).

Each vector is assigned to the cell of its nearest centroid and probes several nearby cells. Large
cells are split into tiles, so task size stays bounded as the data grows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    pandas_udf,
    posexplode,
    xxhash64,
)

from basketworks.operators.ordering import top_per_group
from basketworks.sources.scratch import Measured, checkpoint, measure
from basketworks.sources.shipping import distribute_package

# Centroids are fitted on a sample of at most _MAX_CELLS * _SAMPLES_PER_CELL vectors.
_MAX_CELLS = 4096
_SAMPLES_PER_CELL = 40
_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024


def find_nearest_vectors(
    points: Measured, k: int, probe_factor: float, tile_size: int
) -> DataFrame:
    """Return each ``product``'s top ``k`` matches by ``vector``: ``other``, ``similarity``, ``neighbour_rank``."""
    distribute_package(points.frame.sparkSession)
    centroids = _fit_centroids(points)
    n_probes = max(k + 1, math.ceil(probe_factor * math.sqrt(len(centroids))))

    @pandas_udf("array<int>")
    def find_nearest_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(_find_nearest_indices(np.stack(vectors), centroids, n_probes))
        )

    points_with_cells = checkpoint(
        points.frame.withColumn("at", find_nearest_cells("vector"))
    )
    probes = points_with_cells.select(
        "product", "vector", posexplode("at").alias("probe", "cell")
    )
    tile_counts = measure(
        probes.groupBy("cell").agg(
            ceil(count("*") / tile_size).alias("asker_tiles"),
            ceil(count_if(col("probe") == 0) / tile_size).alias("member_tiles"),
        )
    )
    valid_probes = probes.join(tile_counts.lookup, "cell").where("member_tiles > 0")

    def assign_tiles(df: DataFrame, role: str, other_role: str) -> DataFrame:
        return df.selectExpr(
            "cell",
            "product",
            "vector",
            f"'{role}' AS role",
            f"pmod(xxhash64(product), {role}_tiles) AS {role}_tile",
            f"explode(sequence(0L, {other_role}_tiles - 1)) AS {other_role}_tile",
        )

    candidates = (
        assign_tiles(valid_probes, "asker", "member")
        .unionByName(assign_tiles(valid_probes.where("probe = 0"), "member", "asker"))
        .groupBy("cell", "asker_tile", "member_tile")
        .applyInPandas(
            lambda tile: _search_tile(tile, k),
            "product long, other long, similarity double",
        )
    )
    return top_per_group(
        candidates, ["product"], [desc("similarity"), "other"], k, "neighbour_rank"
    )


def _fit_centroids(points: Measured) -> np.ndarray:
    n_cells = min(_MAX_CELLS, math.isqrt(points.rows))
    sampled_points = points.frame.orderBy(xxhash64("product")).limit(
        n_cells * _SAMPLES_PER_CELL
    )
    sample = np.array(sampled_points.select("vector").toArrow()["vector"].to_pylist())
    centroids = sample[:n_cells]
    for _ in range(_KMEANS_ITERATIONS if n_cells else 0):
        cell_sums = (
            pd.DataFrame(sample)
            .groupby(_find_nearest_indices(sample, centroids, 1)[:, 0])
            .sum()
            .to_numpy()
        )
        centroids = cell_sums / np.linalg.norm(cell_sums, axis=1, keepdims=True).clip(
            min=1e-300
        )
    return centroids


def _find_nearest_indices(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates for each query, nearest first."""
    k, batch_results = min(k, len(candidates)), []
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        distances = -queries[start : start + _ROW_BATCH_SIZE] @ candidates.T
        top_indices = np.argpartition(distances, k - 1, axis=1)[:, :k]
        sort_order = np.argsort(
            np.take_along_axis(distances, top_indices, axis=1), axis=1
        )
        batch_results.append(np.take_along_axis(top_indices, sort_order, axis=1))
    return np.concatenate(batch_results)


def _search_tile(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    queries = tile[tile["role"] == "asker"]
    candidates = tile[tile["role"] == "member"]
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries["vector"])
    candidate_vectors = np.stack(candidates["vector"])
    top_indices = _find_nearest_indices(query_vectors, candidate_vectors, k + 1)
    pairs = pd.DataFrame(
        {
            "product": queries["product"].to_numpy().repeat(top_indices.shape[1]),
            "other": candidates["product"].to_numpy()[top_indices].ravel(),
            "similarity": np.einsum(
                "ij,ikj->ik", query_vectors, candidate_vectors[top_indices]
            )
            .clip(-1, 1)
            .ravel(),
        }
    )
    return pairs[pairs["product"] != pairs["other"]]
