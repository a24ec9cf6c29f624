"""Top-k neighbour lists, sorted by descending score, used in graph construction and search.

A neighbour list is a row of ``id``, ``vector`` and three parallel arrays: ``neighbours``, their
``scores`` and a ``fresh`` flag marking those not yet expanded. A candidate row has ``id``,
``neighbours`` and ``scores``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    collect_list,
    flatten,
    get,
    ifnull,
    lit,
    size,
    struct,
)

from basketworks.llm.batches import Columns, list_rows, with_arrow_columns

CANDIDATES_SCHEMA = "id long, neighbours array<long>, scores array<double>"

_ARRAY_COLUMN_TYPES = {
    "neighbours": "array<long>",
    "scores": "array<double>",
    "fresh": "array<boolean>",
}


def init_neighbour_lists(vectors: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each ``id`` and ``vector``."""
    empty_arrays = (
        array().cast(data_type).alias(name)
        for name, data_type in _ARRAY_COLUMN_TYPES.items()
    )
    return vectors.select("id", "vector", *empty_arrays)


def admission_threshold(length: int) -> Column:
    """Return the lowest score of a list with ``length`` entries, or -inf if it is not yet full."""
    return ifnull(get("scores", length - 1), lit(float("-inf"))).alias("floor")


def clear_fresh_flags(lists: DataFrame) -> DataFrame:
    """Set every ``fresh`` flag to false."""
    return lists.withColumn("fresh", array_repeat(lit(False), size("neighbours")))


def merge_candidates(lists: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Merge candidates into each list and keep the top ``length`` entries.

    Ties go to the lower node id. Existing entries keep their flags and new ones are marked fresh.
    """
    entries = collect_list(struct("neighbours", "scores"))
    candidates_by_id = candidates.groupBy("id").agg(
        flatten(entries["neighbours"]).alias("offered"),
        flatten(entries["scores"]).alias("offered_scores"),
    )
    merged = with_arrow_columns(
        lists.join(candidates_by_id, "id", "left"),
        partial(_keep_top_k, length),
        ["neighbours", "scores", "fresh", "offered", "offered_scores"],
        ", ".join(
            f"{name} {data_type}" for name, data_type in _ARRAY_COLUMN_TYPES.items()
        ),
    )
    return merged.select("id", "vector", *_ARRAY_COLUMN_TYPES)


def _keep_top_k(length: int, *columns: pa.Array) -> Columns:
    neighbours, scores, fresh = [], [], []
    for existing, existing_scores, was_fresh, candidates, candidate_scores in zip(
        *map(list_rows, columns)
    ):
        nodes, first_indices = np.unique(
            np.concatenate([existing, candidates]), return_index=True
        )
        node_scores = np.concatenate([existing_scores, candidate_scores])[first_indices]
        top_k = np.argsort(-node_scores, kind="stable")[:length]
        neighbours.append(nodes[top_k])
        scores.append(node_scores[top_k])
        fresh.append(
            np.concatenate([was_fresh, np.ones(len(candidates), bool)])[
                first_indices[top_k]
            ]
        )
    return neighbours, scores, fresh
