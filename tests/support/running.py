"""Helpers for running queries and expressions and collecting their results."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from basketworks.queries.directory import Query
from basketworks.sources.files import list_names_descending
from basketworks.sources.literals import create_local_df
from basketworks.sources.scratch import get_scratch_dir
from tests.support.compare import arrow_to_rows


def run_on_datasets(
    spark: SparkSession, query: Query, data_dirs: Sequence[str]
) -> dict[str, pa.Table]:
    """Run the query on all data directories concurrently, each in its own Spark session."""
    with ThreadPoolExecutor(len(data_dirs)) as pool:
        results = pool.map(
            lambda data_dir: query(spark.newSession(), data_dir).toArrow(), data_dirs
        )
        return dict(zip(data_dirs, results))


def collect_on_datasets(
    spark: SparkSession, query: Query, data_dirs: Sequence[str]
) -> dict[str, list]:
    """Run the query on all data directories and return each result as a list of dictionaries."""
    return {
        data_dir: table.to_pylist()
        for data_dir, table in run_on_datasets(spark, query, data_dirs).items()
    }


def collect_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples, preserving row order."""
    return arrow_to_rows((df.select(*columns) if columns else df).toArrow())


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of the workspace tables currently in the shared scratch directory."""
    return set(list_names_descending(spark, get_scratch_dir(spark), "step-*"))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type="string"
) -> list:
    """Evaluate an expression over the ``value`` column and return one result per input value."""
    df = create_local_df(spark, zip(values), f"value {data_type}")
    return [row[0] for row in collect_tuples(df, expression.alias("result"))]
