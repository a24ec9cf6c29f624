"""Tests that a workspace deletes only its own scratch tables, once they are no longer needed."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from basketworks.sources.scratch import Workspace, written
from tests.support.running import collect_tuples, list_scratch_tables


def test_loop_retains_only_latest_state(spark):
    initial_tables = list_scratch_tables(spark)
    workspace = Workspace(spark, keep=1)
    state_df = spark.range(1)
    for _ in range(3):
        state_df = workspace.written(state_df.withColumn("id", col("id") + 1))
        assert len(list_scratch_tables(spark) - initial_tables) == 1
    assert collect_tuples(state_df) == [(3,)]


def test_failed_write_preserves_previous_state(spark):
    workspace = Workspace(spark, keep=1)
    state_df = workspace.written(spark.range(1))
    with pytest.raises(PySparkException, match="broken step"):
        workspace.written(state_df.where(raise_error("broken step").isNull()))
    assert collect_tuples(state_df) == [(0,)]


def test_workspace_exit_deletes_only_its_own_tables(spark):
    input_df = Workspace(spark).written(spark.range(2))
    initial_tables = list_scratch_tables(spark)
    with Workspace(spark) as workspace:
        measured_table = workspace.measure(input_df, total=F.sum("id"))
        result_df = written(workspace.written(measured_table.frame))
    assert list_scratch_tables(spark) == initial_tables and (
        measured_table.rows,
        measured_table.metrics,
    ) == (2, {"total": 1})
    assert (
        sorted(collect_tuples(result_df))
        == sorted(collect_tuples(input_df))
        == [(0,), (1,)]
    )
