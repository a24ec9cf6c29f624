"""Ingestion from the landing store: Bronze loads, their audit trail, and the quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    ifnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from basketworks.operators.arrivals import (
    OBJECT_KEY_COLUMNS,
    fetch_files,
    join_files,
    parse_object_references,
)
from basketworks.operators.csv_checks import LOADED, get_file_outcomes, validate_lines
from basketworks.operators.joins import union_all
from basketworks.plans.bronze import merge_into_bronze
from basketworks.plans.layers import BRONZE
from basketworks.schemas import RETAIL_COLUMNS
from basketworks.sources.retail_csv import scan_landed_csv
from basketworks.sources.scratch import checkpoint, measure
from basketworks.sources.warehouse import Warehouse

LOADED_FILES = "loaded_files"
NOTICE_ANSWERS = "notice_answers"
INTAKE_TRACE = "intake_trace"
ACCEPTED_LINES = "accepted_lines"
QUARANTINE = "quarantine"

_NOTIFICATION_KEY = ["received_at", "notice_id", "payload_hash"]
_FILE_VERSION_COLUMNS = ("landed_at", "file_id")


def ingest_notified_files(
    warehouse: Warehouse, notifications: DataFrame, files: DataFrame
) -> int:
    """Merge the valid CSV files referenced by the notifications into Bronze and return their count.

    A response is stored for every notification, including rejected ones. Each key takes its row
    from the latest file, so batch order does not matter. Files are marked as loaded only after
    their merge, and responses are written last, so an interrupted job can be retried with the
    same notifications.
    """
    hashed = notifications.withColumn("payload_hash", xxhash64("payload"))
    by_record = parse_object_references(hashed).groupBy(
        *_NOTIFICATION_KEY, *OBJECT_KEY_COLUMNS, "is_empty"
    )
    records = checkpoint(by_record.agg(count("*").alias("copies")))
    pending_keys = records.select(*OBJECT_KEY_COLUMNS).dropna().distinct()
    if warehouse.exists(LOADED_FILES):
        pending_keys = pending_keys.join(
            warehouse.read(LOADED_FILES), OBJECT_KEY_COLUMNS, "left_anti"
        )

    n_loaded = 0
    rejected = []
    is_valid = col("outcome") == LOADED
    for batch in fetch_files(files, pending_keys):
        outcomes = measure(
            get_file_outcomes(batch, [*OBJECT_KEY_COLUMNS, "file_id"]),
            sound=count_if(is_valid),
        )
        if outcomes.metrics["sound"] or not warehouse.exists(LOADED_FILES):
            lines = scan_landed_csv(batch, _FILE_VERSION_COLUMNS).select(
                *RETAIL_COLUMNS, *_FILE_VERSION_COLUMNS
            )
            merge_into_bronze(
                warehouse, lines, newest=_FILE_VERSION_COLUMNS, rescan=False
            )
            warehouse.append(LOADED_FILES, outcomes.frame.where(is_valid))
        n_loaded += outcomes.metrics["sound"]
        rejected.append(outcomes.frame.where(~is_valid))
    _upsert_notification_responses(
        warehouse, records, union_all([warehouse.read(LOADED_FILES), *rejected])
    )
    return n_loaded


def trace_intake(warehouse: Warehouse) -> DataFrame:
    """Write and return an audit trail of what each notification loaded or why it was rejected.

    A file's earliest notification is marked 'loaded', with counts of the lines read and the
    Bronze rows still sourced from that file. Its other notifications are 'already_loaded'.
    """
    responses = warehouse.read(NOTICE_ANSWERS)
    notification_key = struct(*_NOTIFICATION_KEY)
    is_accepted = col("outcome") == LOADED
    by_file = responses.where(is_accepted).groupBy(*OBJECT_KEY_COLUMNS, "file_id")
    first_notifications = by_file.agg(F.min(notification_key).alias("first"))
    file_stats = first_notifications.join(
        warehouse.read(BRONZE).groupBy("file_id").count(), "file_id", "left"
    )
    is_first = is_accepted & (notification_key == col("first")) & (col("copy") == 1)
    outcome = when(is_accepted & ~is_first, "already_loaded").otherwise(col("outcome"))
    trace = (
        join_files(responses, file_stats.drop("file_id"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "notice_id",
            "received_at",
            *OBJECT_KEY_COLUMNS,
            "file_id",
            outcome.alias("outcome"),
            zeroifnull(when(is_first, col("lines_read"))).alias("lines_read"),
            zeroifnull(when(is_first, col("count"))).alias("rows_kept"),
        )
    )
    return warehouse.overwrite(INTAKE_TRACE, trace)


def quarantine_lines(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Write valid lines as typed rows, then quarantine and return invalid lines as raw text."""
    is_valid = col("reason").isNull()
    lines = checkpoint(
        validate_lines(files).withColumn("raw_line", when(~is_valid, col("raw_line")))
    )
    warehouse.overwrite(
        ACCEPTED_LINES, lines.where(is_valid).select("file_id", *RETAIL_COLUMNS)
    )
    return warehouse.overwrite(QUARANTINE, lines.where(~is_valid).drop(*RETAIL_COLUMNS))


def _upsert_notification_responses(
    warehouse: Warehouse, records: DataFrame, outcomes: DataFrame
) -> None:
    unmatched_outcome = (
        when(col("is_empty"), "empty_records")
        .when(isnull("bucket"), "bad_payload")
        .otherwise("missing_file")
    )
    responses = join_files(records, outcomes).withColumn(
        "outcome", ifnull("outcome", unmatched_outcome)
    )
    if warehouse.exists(NOTICE_ANSWERS):
        warehouse.upsert(
            NOTICE_ANSWERS,
            responses.subtract(warehouse.read(NOTICE_ANSWERS)),
            _NOTIFICATION_KEY,
        )
    else:
        warehouse.overwrite(NOTICE_ANSWERS, responses)
