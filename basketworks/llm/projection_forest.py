"""A forest of random-projection spill trees (Dasgupta and Freund, 2008; Liu et al., 2004).

All trees are built together, one level per Spark job. Nodes at the same level of a tree share a
random direction, so vectors are projected once. Only the projections are carried forward, and
each is dropped after the level that uses it.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    when,
    xxhash64,
)

from basketworks.llm.batches import Columns, to_list_array, with_arrow_columns
from basketworks.llm.vectors import as_matrix, normalize_rows
from basketworks.sources.scratch import Workspace, measure

# Points within this fraction of the distance threshold from a split go to both children.
_SPILL_FRACTION = 1 / 3
# A split separates close pairs in proportion to the density around it, so avoid splitting dense
# regions: neither child may receive more than this fraction of the node's points.
_MAX_CHILD_FRACTION = 0.62
# A split through uniformly distributed points separates 4.5% of the pairs at the distance
# threshold. The tree count assumes a higher rate as a safety margin.
_PAIR_SEPARATION_RATE = 0.07


@dataclass(frozen=True)
class ProjectionForest:
    """A forest whose nodes are split down to ``leaf_size`` points.

    The tree count is chosen so that, for vectors spread over the unit sphere, a pair exactly at
    the distance threshold shares no leaf with probability ``miss_rate``.
    """

    leaf_size: int = 256
    miss_rate: float = 1e-4
    seed: int = 0

    def leaves(self, points: DataFrame, dimensions: int, distance: float) -> DataFrame:
        """Return (point, leaf) assignments for rows of ``point``, ``vector`` and ``scope``.

        No leaf spans multiple scopes. ``distance`` is the match threshold between unit vectors.
        A cluster too dense to split remains a single leaf, regardless of its size.
        """
        max_scope_size = (
            points.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
        size_ratio = max(1.0, max_scope_size / self.leaf_size)
        num_levels = math.ceil(math.log(size_ratio, 1 / _MAX_CHILD_FRACTION))
        if not num_levels:
            return points.select("point", xxhash64("scope").alias("leaf"))
        tree_miss_rate = 1 - (1 - _PAIR_SEPARATION_RATE) ** math.ceil(
            math.log2(size_ratio)
        )
        num_trees = math.ceil(math.log(self.miss_rate, tree_miss_rate))
        workspace = Workspace(points.sparkSession, keep=1)
        members = workspace.written(
            self._roots(points, dimensions, num_trees, num_levels)
        )
        for _ in range(num_levels):
            members = self._split(members, _SPILL_FRACTION * distance, workspace)
        return members.select("point", col("node").alias("leaf"))

    def _roots(
        self, points: DataFrame, dimensions: int, num_trees: int, num_levels: int
    ) -> DataFrame:
        def project(vectors: pa.Array) -> Columns:
            directions = np.random.default_rng(self.seed).normal(
                size=(dimensions, num_trees * num_levels)
            )
            projections = normalize_rows(as_matrix(vectors, dimensions)) @ directions
            tree_projections = to_list_array(
                projections.ravel().astype(np.float32),
                [num_levels] * len(vectors) * num_trees,
            )
            return [to_list_array(tree_projections, [num_trees] * len(vectors))]

        projected = with_arrow_columns(
            points, project, ["vector"], "trees array<array<float>>"
        )
        by_tree = projected.select(
            "*", posexplode_outer("trees").alias("tree", "heights")
        )
        return by_tree.select(
            "point", "heights", xxhash64("scope", "tree").alias("node")
        )

    def _split(
        self, members: DataFrame, spill_margin: float, workspace: Workspace
    ) -> DataFrame:
        """Split oversized nodes on the first projection in ``heights`` and carry the rest forward."""
        projection = col("heights")[0]
        split_value = col("cut")
        remaining_projections = F.slice("heights", 2, size("heights")).alias("heights")
        quantiles = percentile_approx(
            projection, [1 - _MAX_CHILD_FRACTION, 0.5, _MAX_CHILD_FRACTION], 1000
        )
        is_splittable = (quantiles[0] < quantiles[1] - spill_margin) & (
            quantiles[2] > quantiles[1] + spill_margin
        )
        median = when((count("*") > self.leaf_size) & is_splittable, quantiles[1])
        splits = measure(members.groupBy("node").agg(median.alias("cut")).dropna())
        if not splits.rows:
            return members.select("point", remaining_projections, "node")
        children = array(
            when(split_value.isNull(), col("node")),
            when(projection <= split_value + spill_margin, xxhash64("node", lit(0))),
            when(projection >= split_value - spill_margin, xxhash64("node", lit(1))),
        )
        node = explode(array_compact(children)).alias("node")
        child_members = members.join(splits.lookup, "node", "left").select(
            "point", remaining_projections, node
        )
        return workspace.written(child_members)
