"""Jobs that build, upsert into, refresh and export the medallion layers."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, raise_error

from basketworks.operators.itemsets import Thresholds
from basketworks.operators.joins import union_all
from basketworks.operators.run_history import FINISHED, last_value
from basketworks.plans.bronze import (
    MERGE_ACTION,
    ORDER_MONTH,
    add_by_order_month,
    load_bronze,
    merge_into_bronze,
)
from basketworks.plans.export import export_tables, layer_exports
from basketworks.plans.gold import build_gold, refresh_gold, search_support
from basketworks.plans.intake import ingest_notified_files, trace_intake
from basketworks.plans.layers import BRONZE, GOLD, LAYERS, SILVER
from basketworks.plans.ledger import GOLD_STAGE, LEDGER, SILVER_STAGE, Tracking
from basketworks.plans.medallion import (
    MedallionSettings,
    finished_layers,
    run_medallion,
)
from basketworks.plans.silver import build_silver, refresh_silver
from basketworks.schemas import EXTRACTED_COLUMNS, RETAIL_COLUMNS
from basketworks.sources.dataset import (
    LANDED_FILES,
    ARRIVAL_NOTICES,
    RESENDS,
    TRANSACTIONS,
    landed_before,
    read_landed_files,
    read_retail_lines,
    read_table,
    read_transactions,
    create_scratch_warehouse,
)
from basketworks.sources.literals import create_local_df
from basketworks.sources.retail_csv import scan_landed_csv
from basketworks.sources.scratch import checkpoint
from basketworks.sources.warehouse import Warehouse

SECOND_BATCH_START = "2025-01-01"
BACKFILL_START = "2025-10-01"


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into Bronze, and return the stored table."""
    lines_df = scan_landed_csv(read_landed_files(spark, data_dir))
    return load_bronze(Warehouse.scratch(spark), lines_df).table


def silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the raw order lines, record the run, and return the stored table."""
    return build_silver(
        create_scratch_warehouse(spark, data_dir), source=TRANSACTIONS
    ).table


def gold_mine_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the raw order lines, record the run, and return the stored rules.

    Items are the individual words of sub-category names; ``association_rules`` uses full names.
    """
    return build_gold(
        create_scratch_warehouse(spark, data_dir), source=TRANSACTIONS
    ).table


def gold_empty_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Gold and its run metrics after a normal run and a run that yields no rules.

    A run with no rules must leave an empty table with the full schema and no stale rules.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    runs = []
    for run_no, min_support in enumerate((0.005, 0.9), start=1):
        tracking = Tracking(run_id=f"run_{run_no}")
        gold_df = build_gold(
            warehouse, Thresholds(min_support), tracking, source=TRANSACTIONS
        ).table
        runs.append(
            (
                tracking.run_id,
                run_no,
                min_support,
                gold_df.count(),
                ",".join(gold_df.columns),
            )
        )
    schema = "run_id string, run_no int, min_support double, stored_rows long, stored_columns string"
    n_rules = last_value("metrics", "total_rules_discovered").cast("long")
    metrics_df = warehouse.read(LEDGER).select(
        "run_id",
        n_rules.alias("total_rules_discovered"),
        last_value("metrics", "max_lift_metric").alias("max_lift_metric"),
    )
    return (
        create_local_df(spark, runs, schema).join(metrics_df, "run_id").drop("run_id")
    )


def support_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve the support threshold until there are 2,000 rules, and list the thresholds tried."""
    steps = search_support(
        create_scratch_warehouse(spark, data_dir), source=TRANSACTIONS
    )
    return create_local_df(
        spark,
        [
            (round_no, *astuple(step), round_no == len(steps))
            for round_no, step in enumerate(steps, 1)
        ],
        "round_no int, min_support double, min_baskets long, total_rules_discovered long, "
        "is_chosen boolean",
    )


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export all layers from the landed CSV files, and return Gold."""
    warehouse = Warehouse.scratch(spark)
    reports = run_medallion(
        warehouse, scan_landed_csv(read_landed_files(spark, data_dir))
    )
    results = export_tables(warehouse, layer_exports())
    if export_errors := {
        result.export.stage: result.error for result in results if result.error
    }:
        raise RuntimeError(
            f"The layers are stored, but exports failed: {export_errors}"
        )
    return reports[GOLD].table


def medallion_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure into the Silver write, resume the run, and summarize each layer."""
    warehouse = Warehouse.scratch(spark)
    lines_df = read_retail_lines(spark, data_dir)
    run_key = "drill"
    failing_settings = MedallionSettings(tokenizer=_FailingTokenizer())
    with _expect_injected_failure():
        run_medallion(warehouse, lines_df, failing_settings, run_key, rescan=True)
    run_medallion(warehouse, lines_df, run_key=run_key, rescan=True)

    run_names = {SILVER: SILVER_STAGE.run_name, GOLD: GOLD_STAGE.run_name}
    finished_runs_df = warehouse.read(LEDGER).where(col("status") == FINISHED)
    return union_all(
        finished_runs_df.agg(
            lit(layer).alias("layer"),
            lit(warehouse.read(layer).count()).cast("long").alias("stored_rows"),
            lit(attempt).alias("built_in_attempt"),
            count_if(col("run_name") == run_names.get(layer)).alias("finished_runs"),
        )
        for layer, attempt in finished_layers(warehouse, run_key).items()
    )


def layers_survive_failed_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's metrics before a rebuild, after an injected failure, and after a retry.

    The rebuild adds the resent lines. A failed write must leave the existing table unchanged.
    """
    warehouse = Warehouse.scratch(spark)
    lines_df = read_retail_lines(spark, data_dir)
    run_medallion(warehouse, lines_df, rescan=True)
    all_lines_df = lines_df.unionByName(
        read_table(spark, data_dir, RESENDS).select(*RETAIL_COLUMNS)
    )
    builders = (
        partial(load_bronze, lines=all_lines_df, rescan=True),
        build_silver,
        build_gold,
    )

    def collect_layer_metrics(layer: str, phase: str) -> tuple:
        returned_count_expr = "count_if(returned_status = 'Yes')"
        max_lift_expr = "zeroifnull(max(lift))"
        metric_exprs = (
            ("NULL", max_lift_expr) if layer == GOLD else (returned_count_expr, "NULL")
        )
        return (
            layer,
            phase,
            *warehouse.read(layer).selectExpr("count(*)", *metric_exprs).first(),
        )

    layer_metrics = []
    for layer, build in zip(LAYERS, builders):
        layer_metrics.append(collect_layer_metrics(layer, "before"))
        with _expect_injected_failure():
            build(_FailingWarehouse(spark, warehouse.root, warehouse.namespace))
        layer_metrics.append(collect_layer_metrics(layer, "after_failure"))
        build(warehouse)
        layer_metrics.append(collect_layer_metrics(layer, "after_retry"))
    schema = "layer string, phase string, stored_rows long, returned_lines long, max_lift double"
    return create_local_df(spark, layer_metrics, schema)


def arrival_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert notified files into Bronze in two batches, keeping the latest file's row per key."""
    return _run_intake(spark, data_dir).read(BRONZE).select(*RETAIL_COLUMNS, "file_id")


def intake_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, and return each notification with its load counts or rejection reason."""
    return trace_intake(_run_intake(spark, data_dir))


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the resent lines into Bronze, and return the table with each row's merge action.

    A resent line replaces the stored one only if it landed strictly later. Nothing is deleted.
    """
    warehouse = Warehouse.scratch(spark)
    for source_table in (TRANSACTIONS, RESENDS):
        merge_into_bronze(warehouse, read_table(spark, data_dir, source_table))
    return warehouse.read(BRONZE).select(*RETAIL_COLUMNS, "landed_at", MERGE_ACTION)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return Silver after a Bronze upsert, enriching only the changed rows."""
    warehouse = Warehouse.scratch(spark)
    merge_into_bronze(warehouse, read_transactions(spark, data_dir))
    build_silver(warehouse)
    merge_into_bronze(warehouse, read_table(spark, data_dir, RESENDS))
    refresh_silver(warehouse)
    return warehouse.read(SILVER).select(*RETAIL_COLUMNS, *EXTRACTED_COLUMNS)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold after a Bronze upsert, and report new rules, dropped rules and metric changes."""
    warehouse = Warehouse.scratch(spark)
    merge_into_bronze(warehouse, read_transactions(spark, data_dir))
    refresh_gold(warehouse)
    merge_into_bronze(warehouse, read_table(spark, data_dir, RESENDS))
    return refresh_gold(warehouse)


def bronze_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lines landed from October 2025 on, and count rows per order month before and after.

    Only partitions with new rows are written. Lines without a parsable date go to 'unknown'.
    """
    warehouse = Warehouse.scratch(spark)
    lines_df = read_transactions(spark, data_dir)

    def count_rows_by_month(name: str) -> DataFrame:
        return warehouse.read(BRONZE).groupBy(ORDER_MONTH).agg(count("*").alias(name))

    add_by_order_month(warehouse, lines_df.where(landed_before(BACKFILL_START)))
    counts_before_df = checkpoint(count_rows_by_month("rows_before"))
    written_months = add_by_order_month(
        warehouse, lines_df.where(~landed_before(BACKFILL_START))
    )
    counts_df = (
        count_rows_by_month("rows_after")
        .join(counts_before_df, ORDER_MONTH, "left")
        .fillna(0)
    )
    is_rewritten = col(ORDER_MONTH).isin(written_months).alias("rewritten")
    return counts_df.select(ORDER_MONTH, "rows_before", "rows_after", is_rewritten)


def _run_intake(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    notifications_df = read_table(spark, data_dir, ARRIVAL_NOTICES)
    is_first_batch = col("received_at") < lit(SECOND_BATCH_START).cast("timestamp_ntz")
    # The second run gets all notifications and uses the stored tables to skip processed ones.
    for batch_df in (notifications_df.where(is_first_batch), notifications_df):
        ingest_notified_files(
            warehouse, batch_df, read_table(spark, data_dir, LANDED_FILES)
        )
    return warehouse


@contextmanager
def _expect_injected_failure() -> Iterator[None]:
    """Require the block to raise the injected failure, and propagate any other exception."""
    try:
        yield
    except Exception as error:
        if _FailingTokenizer.message not in str(error):
            raise
    else:
        raise RuntimeError("The planned outage went unreported.")


class _FailingWarehouse(Warehouse):
    """A warehouse in which the last task of every overwrite fails."""

    def overwrite(
        self, name: str, rows: DataFrame, *layout: str | None, **facts: Any
    ) -> DataFrame:
        failing_df = self.spark.range(0, 1, 1, 1).where(
            raise_error(_FailingTokenizer.message).cast("boolean")
        )
        with_failure_df = rows.unionByName(
            failing_df.select(), allowMissingColumns=True
        )
        return super().overwrite(name, with_failure_df, *layout, **facts)


class _FailingTokenizer:
    """A tokenizer that fails inside Spark tasks, after the write has started."""

    message = "Planned outage of the recovery drill"

    @property
    def library(self) -> str:
        """Raise when the run is recorded, since no task fails on empty input."""
        raise RuntimeError(self.message)

    def tokenize(self, text: Column) -> tuple[Column, Column]:
        return raise_error(self.message).cast("array<string>"), lit("outage")
