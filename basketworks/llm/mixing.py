"""Sample a corpus to match target token shares using iterative proportional fitting (raking).

Token counts are aggregated into cells, one per combination of margin values. Raking scales the
cells' sampling probabilities until the expected token counts match every margin's targets (Deming
and Stephan, 1940). All steps are DataFrame operations, so margin columns can have any
cardinality.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    ifnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from basketworks.llm.documents import unique_column_name
from basketworks.llm.sampling import uniform
from basketworks.sources.scratch import Measured, measure, measure_via_parquet

_log = logging.getLogger(__name__)

_CELL_BYTES_PER_TASK = 16 * 1024 * 1024


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column, treating null as its own value.

    Shares are proportional to ``weights``, and unlisted values get zero. Without weights, shares
    are proportional to each value's token count raised to ``exponent``: 1 preserves the existing
    distribution, and 0 makes it uniform.
    """

    column: str
    weights: Mapping[Any, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the weight of ``value`` given its token count."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        cases = (
            when(value.eqNullSafe(key), float(weight))
            for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """The sampling ``probability`` per ``cell``, and the maximum deviation from a target share."""

    margins: Sequence[Margin]
    cells: Measured
    error: float


def fit_mixture(
    documents: DataFrame,
    margins: Sequence[Margin],
    token_count_col: str = "n_tokens",
    share: float = 0.5,
    tolerance: float = 1e-3,
    max_iterations: int = 25,
) -> Mixture:
    """Fit sampling probabilities that keep ``share`` of all tokens and match the margin targets.

    Sampling is without replacement: a value with too few tokens for its target is kept in full,
    and the shortfall is redistributed to the others. If targets conflict, the last margin takes
    priority and the remaining error is logged as a warning. Null token counts are treated as 0,
    and rows are not deduplicated.
    """
    token_count = greatest(col(token_count_col), lit(0)).cast("double").alias("tokens")
    cell_totals = (
        documents.select(_cell_key(margins).alias("cell"), token_count)
        .groupBy("cell")
        .sum("tokens")
    )
    cells = measure_via_parquet(
        cell_totals.toDF("cell", "tokens"), tokens=F.sum("tokens")
    )
    budget = share * (cells.metrics["tokens"] or 0.0)
    num_partitions = max(1, math.ceil(cells.size_bytes / _CELL_BYTES_PER_TASK))
    state = cells.frame.coalesce(num_partitions).withColumn(
        "probability", lit(min(1.0, float(share)))
    )
    targets = [
        _compute_targets(_with_margin_group(state, i), margin, budget)
        for i, margin in enumerate(margins)
    ]
    error = math.inf
    for _ in range(max_iterations):
        error, prev_error = 0.0, error
        for i, target in enumerate(targets):
            state, token_error = _fit_margin(_with_margin_group(state, i), target)
            error = max(error, token_error / (budget or 1))
        cells = measure_via_parquet(state.select("cell", "tokens", "probability"))
        state = cells.frame.coalesce(num_partitions)
        if error <= tolerance or abs(prev_error - error) <= tolerance / 100:
            break
    if error > tolerance:
        _log.warning("Raking ended with a target share missed by %.4f.", error)
    return Mixture(margins, cells.select("cell", "probability"), error)


def sample_mixture(
    documents: DataFrame, mixture: Mixture, key_col: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace each document's sampling ``probability`` and ``sampled`` flag.

    Sampling uses a seeded hash of ``key_col``, so rows with the same key (including null) get the
    same random value. Documents in cells not seen during fitting get probability 0.
    """
    cell_col = unique_column_name(documents, "cell")
    keyed_documents = documents.withColumn(cell_col, _cell_key(mixture.margins)).drop(
        "probability"
    )
    probability = ifnull("probability", lit(0.0))
    return (
        keyed_documents.join(
            mixture.cells.lookup.toDF(cell_col, "probability"), cell_col, "left"
        )
        .withColumns(
            {
                "probability": probability,
                "sampled": uniform(seed, key_col) < probability,
            }
        )
        .drop(cell_col)
    )


def _cell_key(margins: Sequence[Margin]) -> Column:
    """Build a null-safe join key from the margin columns; null struct fields compare as equal."""
    return struct(
        *(col(margin.column).alias(f"m{i}") for i, margin in enumerate(margins))
    )


def _with_margin_group(cells: DataFrame, margin_idx: int) -> DataFrame:
    return cells.withColumn("group", struct(col(f"cell.m{margin_idx}").alias("value")))


def _compute_targets(cells: DataFrame, margin: Margin, budget: float) -> Measured:
    """Compute each value's token ``target`` by weighted water-filling of the budget."""
    available = col("available")
    weight = when(
        available > 0, margin.weight(col("group.value"), available)
    ).otherwise(0.0)
    totals = cells.groupBy("group").agg(F.sum("tokens").alias("available"))
    groups = measure(totals.withColumn("weight", weight), weight=F.sum("weight"))
    scale = 0.0
    allocated = 0.0
    uncapped_weight = groups.metrics["weight"]
    while uncapped_weight and not math.isclose(allocated, budget):
        scale += (budget - allocated) / uncapped_weight
        requested = col("weight") * scale
        allocated, uncapped_weight = groups.frame.agg(
            F.sum(least(requested, available)),
            F.sum(when(requested < available, col("weight"))),
        ).first()
    return groups.select(
        "group", least(col("weight") * scale, available).alias("target")
    )


def _fit_margin(cells: DataFrame, targets: Measured) -> tuple[DataFrame, float]:
    """Return cells scaled to one margin's targets, and the maximum token error before scaling."""
    target = col("target")
    expected = col("expected")
    saturated = col("full")
    totals = cells.groupBy("group").agg(
        F.sum(col("tokens") * col("probability")).alias("expected"),
        F.sum(when(col("probability") >= 1, col("tokens")).otherwise(0.0)).alias(
            "full"
        ),
    )
    # Cells already at probability 1 cannot scale up, so the remaining cells must compensate.
    fixed_tokens = when(target > expected, saturated).otherwise(0.0)
    factor = ifnull(
        try_divide(target - fixed_tokens, expected - fixed_tokens), lit(1.0)
    )
    factors = measure(
        totals.join(targets.lookup, "group").withColumn("factor", factor),
        miss=F.max(F.abs(target - expected)),
    )
    scaled = least(col("probability") * col("factor"), lit(1.0)).alias("probability")
    fitted = cells.join(factors.lookup, "group").select("cell", "tokens", scaled)
    return fitted, factors.metrics["miss"] or 0.0
