"""Landing store jobs: notification handling, file validation and CSV parsing."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import arrivals
from basketworks.operators.csv_checks import audit_headers
from basketworks.plans.intake import quarantine_lines
from basketworks.sources.dataset import (
    LANDED_FILES,
    ARRIVAL_NOTICES,
    read_landed_files,
    read_table,
)
from basketworks.sources.retail_csv import scan_landed_csv
from basketworks.sources.warehouse import Warehouse


def parse_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object referenced by the notifications, with its decoded key and URI.

    Redelivered notifications produce duplicate rows. A notification with no parseable records
    produces one row of nulls.
    """
    records = arrivals.parse_notification_records(
        read_table(spark, data_dir, ARRIVAL_NOTICES)
    )
    return records.select("notice_id", "record_pos", "bucket", "object_key", "uri")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's size, UTF-8 validity and leading content."""
    return arrivals.audit_files(read_table(spark, data_dir, LANDED_FILES)).drop(
        "landed_at"
    )


def arrival_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up and validate the first file in each notification, and return the response.

    The status is 200 for a valid UTF-8 file, 400 for a notification without records, and
    otherwise 500 with the error 'bad_payload', 'missing_file' or 'invalid_utf8'.
    """
    return arrivals.check_arrivals(*_read_notifications_and_files(spark, data_dir))


def notification_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for every record of each notification, so no referenced file is skipped."""
    return arrivals.check_arrivals(
        *_read_notifications_and_files(spark, data_dir), first_only=False
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify objects as handled, overlooked, missing a notification, or missing from storage.

    An object is overlooked if it is referenced but never in a notification's first record, the
    only one that ``arrival_check`` reads.
    """
    return arrivals.reconcile_landing(*_read_notifications_and_files(spark, data_dir))


def arrival_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bucket latency quantiles from file landing to first notification."""
    return arrivals.compute_arrival_latency(
        *_read_notifications_and_files(spark, data_dir)
    )


def duplicate_file_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find byte-identical duplicates of earlier files, which can be skipped when loading.

    The original is the copy that landed first, with ties broken by the lowest file ID.
    """
    return arrivals.find_duplicate_files(read_table(spark, data_dir, LANDED_FILES))


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV files with the retail schema; unparseable values become null."""
    return scan_landed_csv(read_landed_files(spark, data_dir), keep=["file_id"])


def csv_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and invalid CSV lines separately, and return the invalid ones with a reason.

    The rejection reason is the first that applies: repeated header, too few or too many fields,
    unparseable number, or missing key.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return quarantine_lines(warehouse, read_landed_files(spark, data_dir))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's normalized header and flag schema drift.

    The loader maps columns by position rather than by name, so it would not detect drift itself.
    """
    return audit_headers(read_table(spark, data_dir, LANDED_FILES))


def _read_notifications_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ARRIVAL_NOTICES), read_table(
        spark, data_dir, LANDED_FILES
    )
