"""Jobs that record and analyze the history of enrichment and mining runs."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators.run_history import (
    compare_thresholds,
    metric_changes,
    metric_rows,
)
from basketworks.plans.gold import build_gold
from basketworks.plans.ledger import GOLD_STAGE, LEDGER, Tracking
from basketworks.plans.silver import build_silver
from basketworks.sources.dataset import (
    TRACKING_RUNS,
    TRANSACTIONS,
    read_table,
    create_scratch_warehouse,
)


def run_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a Silver and a Gold run to a ledger of earlier runs, and return all of its metrics."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.overwrite(LEDGER, read_table(spark, data_dir, TRACKING_RUNS))
    build_silver(warehouse, tracking=Tracking(run_id="new_silver"), source=TRANSACTIONS)
    build_gold(warehouse, tracking=Tracking(run_id="new_gold"))
    metrics = metric_rows(warehouse.read(LEDGER))
    return metrics.select("run_id", "run_name", "metric", "metric_value")


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize past mining runs by thresholds: mean rule count, empty runs and the best run.

    Only finished runs are included. Thresholds are compared numerically, so '5e-3' equals '0.005'.
    """
    return compare_thresholds(
        read_table(spark, data_dir, TRACKING_RUNS), GOLD_STAGE.run_name
    )


def run_metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metric with the previous run of the same stage to detect drift.

    Runs are compared within their experiment. Unfinished runs and null or non-finite values are
    skipped.
    """
    return metric_changes(read_table(spark, data_dir, TRACKING_RUNS))
