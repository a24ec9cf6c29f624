"""Helpers for null-safe joins and unions by column name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    strict: Sequence[str] = (),
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left join keys.

    ``strict`` lists additional join keys that are never null and can use cheaper plain equality.
    """
    if not join_keys:
        return left.join(right, list(strict), how)
    aliases = {key: f"_right_{key}" for key in (*join_keys, *strict)}
    conditions = (
        f"`{key}` {'=' if key in strict else '<=>'} `{aliases[key]}`" for key in aliases
    )
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
