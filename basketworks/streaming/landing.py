"""Streaming jobs that audit landed files, ingest them and match them to their notices."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from basketworks.operators.arrivals import (
    OBJECT_KEY_COLUMNS,
    audit_files,
    get_notified_objects,
)
from basketworks.operators.cleaning import fill_defaults
from basketworks.operators.enrichment import enrich_products
from basketworks.operators.tokenizers import WORD_TOKENIZER, Tokenizer
from basketworks.plans.layers import BRONZE, SILVER
from basketworks.schemas import LINE_KEY_COLUMNS
from basketworks.sources.landing import list_overlooked, watch_landed_files
from basketworks.sources.retail_csv import scan_landed_csv
from basketworks.sources.scratch import measure, new_scratch_path
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming.runtime import (
    DEFAULT_WATERMARK_DELAY,
    start,
    drop_local_duplicates,
    with_event_time,
)

FILE_AUDIT = "file_audit"
NOTICE_MATCHES = "notice_matches"
OVERLOOKED_FILES = "overlooked_files"

# How long before or after a file lands its notice may arrive and still count as on time.
NOTICE_EARLY_TOLERANCE = timedelta(minutes=1)
NOTICE_TIMEOUT = timedelta(minutes=15)


def read_landing_stream(
    warehouse: Warehouse, folder: str, bucket: str | None = None
) -> DataFrame:
    """Return a stream of every file that lands in ``folder``.

    Long-running streams need ``start_overlooked_file_polling`` running alongside them to pick up
    new empty and hidden files.
    """
    _record_overlooked_files(warehouse, folder)
    overlooked_df = warehouse.read_stream(OVERLOOKED_FILES)
    return watch_landed_files(warehouse.spark, folder, overlooked_df, bucket)


def start_overlooked_file_polling(
    warehouse: Warehouse, folder: str, trigger_interval: str
) -> StreamingQuery:
    """Poll for new empty and hidden files and record them for ``read_landing_stream``."""
    ticks_df = warehouse.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    writer = ticks_df.writeStream.foreachBatch(
        lambda *_: _record_overlooked_files(warehouse, folder)
    )
    checkpoint_dir = new_scratch_path(warehouse.spark, "listing")
    return start(
        warehouse, writer.option("checkpointLocation", checkpoint_dir), trigger_interval
    )


def start_file_audit(
    warehouse: Warehouse, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a row to the audit table for each file in the stream, whether valid or not."""
    return start(
        warehouse,
        warehouse.stream_into(FILE_AUDIT, audit_files(files_df)),
        trigger_interval,
    )


def start_bronze(
    warehouse: Warehouse, files_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the order lines in a file stream by key and append them to Bronze.

    Duplicates can arrive at any time, so keys are kept in the state store indefinitely. The cost
    of a micro-batch therefore depends only on its own rows, and it never scans the table.
    """
    lines_df = drop_local_duplicates(
        scan_landed_csv(files_df), LINE_KEY_COLUMNS
    ).dropDuplicates(list(LINE_KEY_COLUMNS))
    return start(
        warehouse,
        warehouse.stream_into(BRONZE, fill_defaults(lines_df)),
        trigger_interval,
    )


def start_silver(
    warehouse: Warehouse,
    tokenizer: Tokenizer = WORD_TOKENIZER,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enrich the order lines written by ``start_bronze`` and append them to Silver."""
    enriched_df = enrich_products(warehouse.read_stream(BRONZE), tokenizer)
    return start(
        warehouse, warehouse.stream_into(SILVER, enriched_df), trigger_interval
    )


def start_notice_matching(
    warehouse: Warehouse,
    files_df: DataFrame,
    notices_df: DataFrame,
    clock_df: DataFrame | None = None,
    watermark_delay: str = DEFAULT_WATERMARK_DELAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write each file's on-time notices, or a row with a null notice if it times out unmatched.

    The join key includes the hour, which spreads a single object's notices across tasks.
    """
    landed = col("landed")
    received = col("received")
    window_start = landed - NOTICE_EARLY_TOLERANCE
    window_end = landed + NOTICE_TIMEOUT
    landed_df = with_event_time(
        files_df.select("file_id", *OBJECT_KEY_COLUMNS, "landed_at"),
        "landed_at",
        "landed",
        watermark_delay,
        clock_df,
    ).withColumn(
        "hour", explode(sequence(_hour_bucket(window_start), _hour_bucket(window_end)))
    )
    watermarked_df = with_event_time(
        drop_local_duplicates(notices_df),
        "received_at",
        "received",
        watermark_delay,
        clock_df,
    )
    notified_df = get_notified_objects(watermarked_df).withColumn(
        "hour", _hour_bucket(received)
    )
    key_conditions = [
        col(f"file.{name}") == col(f"notice.{name}")
        for name in (*OBJECT_KEY_COLUMNS, "hour")
    ]
    joined_df = landed_df.alias("file").join(
        notified_df.alias("notice"),
        [*key_conditions, received >= window_start, received <= window_end],
        "left",
    )
    matches_df = joined_df.select("file_id", "notice_id", "received_at")
    return start(
        warehouse, warehouse.stream_into(NOTICE_MATCHES, matches_df), trigger_interval
    )


def get_file_statuses(warehouse: Warehouse) -> DataFrame:
    """Label each resolved file as 'announced', with its earliest on-time notice, or 'overdue'."""
    notice = when(col("received_at").isNotNull(), struct("received_at", "notice_id"))
    earliest_df = (
        warehouse.read(NOTICE_MATCHES)
        .groupBy("file_id")
        .agg(F.min(notice).alias("first"))
    )
    status = when(col("first").isNull(), "overdue").otherwise("announced")
    return earliest_df.select(
        "file_id", status.alias("status"), "first.notice_id", "first.received_at"
    )


def _record_overlooked_files(warehouse: Warehouse, folder: str) -> None:
    listing_df = list_overlooked(warehouse.spark, folder)
    if not warehouse.exists(OVERLOOKED_FILES):
        warehouse.overwrite(OVERLOOKED_FILES, listing_df)
    elif (
        new_files := measure(
            listing_df.join(warehouse.read(OVERLOOKED_FILES), "path", "anti")
        )
    ).rows:
        warehouse.append(OVERLOOKED_FILES, new_files.frame)


def _hour_bucket(timestamp: Column) -> Column:
    return floor(unix_seconds(timestamp) / 3600)
