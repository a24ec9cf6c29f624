"""Centrality, community detection and connected components for undirected graphs in DataFrames.

Each iteration joins the edges to a per-node table and aggregates, so high-degree nodes are
partially aggregated instead of collected in one task. Each iteration's result is checkpointed
to the shared directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from basketworks.sources.scratch import (
    Measured,
    checkpoint,
    measure,
    measure_via_parquet,
)

_MAX_PAGE_RANK_ITERATIONS = 500


@dataclass(frozen=True)
class Graph:
    """A weighted graph, checkpointed for iterative algorithms.

    ``nodes`` has node, degree and strength (the total weight of the node's edges). ``edges`` has
    source, target, weight and the source's strength. Each node also has a zero-weight self-loop,
    which carries the node's own state through each iteration's join.
    """

    nodes: Measured
    edges: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "Graph":
        """Build a graph from (source, target, weight) rows listing each edge in both directions."""
        checkpointed_edges = checkpoint(edges.select("source", "target", "weight"))
        nodes = measure(
            checkpointed_edges.groupBy(col("source").alias("node")).agg(
                F.count("*").alias("degree"), F.sum("weight").alias("strength")
            ),
            strength=F.sum("strength"),
        )
        strengths = nodes.lookup.select(col("node").alias("source"), "strength")
        self_loops = nodes.frame.select(
            col("node").alias("source"),
            col("node").alias("target"),
            lit(0).alias("weight"),
            "strength",
        )
        all_edges = checkpointed_edges.join(strengths, "source").unionByName(self_loops)
        return cls(nodes, checkpoint(all_edges.hint("rebalance", "source")))

    @property
    def total_strength(self) -> float:
        """Twice the total edge weight, or 1 for an empty graph to avoid division by zero."""
        return float(self.nodes.metrics["strength"] or 1)


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` to a relative ``tolerance``.

    An undirected graph has real eigenvalues, so Chebyshev acceleration applies and needs well
    under half as many iterations as the power method. Once every residual is at most
    ``tolerance`` times the base score, every score's relative error is at most ``tolerance``.
    """
    base_score = (1 - damping) / max(graph.nodes.rows, 1)
    initial = base_score + damping * col("strength") / graph.total_strength
    state = measure(
        graph.nodes.frame.select(
            "node",
            col("strength").alias("outflow"),
            initial.alias("score"),
            initial.alias("before"),
        )
    )
    is_self_loop = col("source") == col("node")
    join_condition = col("target") == col("node")
    inflow = F.sum(col("score") * col("weight") / col("outflow"))
    agg_exprs = [
        (base_score + damping * inflow).alias("implied"),
        F.max(when(is_self_loop, col("score"))).alias("current"),
        F.max(when(is_self_loop, col("before"))).alias("earlier"),
    ]
    residual = F.max(F.abs(col("implied") - col("before")))
    omega = 1.0
    for iteration in range(_MAX_PAGE_RANK_ITERATIONS):
        if iteration:
            omega = 1 / (1 - damping**2 * (0.5 if iteration == 1 else omega / 4))
        state = measure(
            graph.edges.join(state.lookup, join_condition)
            .groupBy("source", "strength")
            .agg(*agg_exprs)
            .selectExpr(
                "source AS node",
                "strength AS outflow",
                f"earlier + double({omega}) * (implied - earlier) AS score",
                "current AS before",
                "implied",
            ),
            residual=residual,
        )
        if (state.metrics["residual"] or 0) <= tolerance * base_score:
            return state.frame.select("node", col("implied").alias("score"))
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}.")


def detect_communities(graph: Graph, min_gain: float = 0.02) -> DataFrame:
    """Assign each ``node`` to a ``community`` using Louvain modularity optimization.

    Alternates between moving nodes to better communities and collapsing the communities into a
    smaller graph, until the relative modularity gain falls below ``min_gain``.
    """
    levels, modularity = [], 0.0
    while True:
        labels, new_modularity = _optimize_modularity(graph, min_gain)
        levels.append(labels)
        if new_modularity <= modularity * (1 + min_gain):
            return _compose_labels(levels).toDF("node", "community")
        modularity = new_modularity
        graph = Graph.of(
            graph.edges.join(labels.lookup.toDF("source", "from"), "source")
            .join(labels.lookup.toDF("target", "to"), "target")
            .groupBy(col("from").alias("source"), col("to").alias("target"))
            .agg(F.sum("weight").alias("weight"))
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (a, b) edges with its ``component``, identified by a member node.

    Each iteration draws a new random order and contracts every node into whichever comes first
    among itself and its neighbours. This shrinks the graph by a constant factor, so even a long
    path takes O(log n) iterations (Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    remaining_edges = measure(edges.select("a", "b"))
    for iteration in count():
        endpoints = explode(array("a", "b"))
        representatives = measure_via_parquet(
            remaining_edges.frame.withColumn("node", endpoints)
            .withColumn("near", endpoints)
            .groupBy("node")
            .agg(min_by("near", xxhash64("near", lit(iteration))).alias("label"))
        )
        levels.append(representatives)
        remaining_edges = measure(
            remaining_edges.frame.join(representatives.lookup.toDF("a", "one"), "a")
            .join(representatives.lookup.toDF("b", "other"), "b")
            .where(col("one") != col("other"))
            .select(
                least("one", "other").alias("a"), greatest("one", "other").alias("b")
            )
            .distinct()
        )
        if not remaining_edges.rows:
            return _compose_labels(levels).toDF("node", "component")


def _optimize_modularity(graph: Graph, min_gain: float) -> tuple[Measured, float]:
    """Run local moves from singleton communities; return the best (node, label) and modularity."""
    state = measure(
        graph.nodes.frame.select("node", "strength", col("node").alias("label"))
    )
    best_state = state
    best_modularity = -1.0
    stalls = 0
    for iteration in count():
        next_state = _run_local_move_step(graph, state, iteration)
        modularity = next_state.metrics["modularity_before"] or 0.0
        stalls = (
            0
            if modularity > best_modularity + min_gain * abs(best_modularity)
            else stalls + 1
        )
        if modularity > best_modularity:
            best_state, best_modularity = state, modularity
        if stalls == 2 or not next_state.metrics["restless"]:
            return best_state.select("node", "label"), best_modularity
        state = next_state


def _run_local_move_step(graph: Graph, state: Measured, iteration: int) -> Measured:
    """Move each active node to the neighbouring community with the highest modularity gain."""
    volumes = measure(
        state.frame.groupBy("label").agg(F.sum("strength").alias("volume"))
    )
    is_self_loop = col("source") == col("target")
    candidate_moves = (
        graph.edges.join(
            state.lookup.select(col("node").alias("target"), "label"), "target"
        )
        .join(volumes.lookup, "label")
        .groupBy("source", "strength", "label", "volume")
        .agg(
            F.sum(when(is_self_loop, 0).otherwise(col("weight"))).alias("pull"),
            F.sum(when(is_self_loop, col("weight"))).alias("inner"),
        )
    )
    is_current = col("inner").isNotNull()
    strength = col("strength")
    volume = col("volume")
    strength_share = strength / graph.total_strength
    gain = col("pull") - strength_share * when(is_current, volume - strength).otherwise(
        volume
    )
    if iteration == 0:
        # While all communities are singletons, every node may move, but only in one direction.
        wins_tie = (volume == strength) & (col("label") < col("source"))
        is_larger = (volume > strength) | wins_tie
        gain = when(is_current | is_larger, gain)
        is_active = lit(True)
    else:
        is_active = ~_is_inactive(iteration)
    modularity_term = (
        col("pull") + col("inner") - strength_share * volume
    ) / graph.total_strength
    best_moves = candidate_moves.groupBy("source", "strength").agg(
        max_by("label", struct(gain, is_current, -col("label"))).alias("wanted"),
        F.max(when(is_current, col("label"))).alias("current"),
        F.sum(modularity_term).alias("excess"),
    )
    return measure_via_parquet(
        best_moves.select(
            col("source").alias("node"),
            "strength",
            when(is_active, col("wanted")).otherwise(col("current")).alias("label"),
            (col("wanted") != col("current")).alias("is_restless"),
            "excess",
        ),
        modularity_before=F.sum("excess"),
        restless=count_if("is_restless"),
    )


def _is_inactive(iteration: int) -> Column:
    """Flag a random quarter of the nodes to skip this iteration; none skips twice in a row.

    If all nodes moved simultaneously, neighbours would just swap communities.
    """
    current_bit, previous_bit = (
        xxhash64("source", lit(seed)) > 0 for seed in (iteration, iteration - 1)
    )
    return current_bit & ~previous_bit


def _compose_labels(levels: Sequence[Measured]) -> DataFrame:
    """Compose (node, label) mappings from finest to coarsest, leaving unmapped labels unchanged."""
    labels = levels[-1]
    for finer_labels in reversed(levels[:-1]):
        joined = finer_labels.frame.join(
            labels.lookup.toDF("label", "coarser"), "label", "left"
        )
        labels = measure(
            joined.select("node", coalesce("coarser", "label").alias("label"))
        )
    return labels.frame
