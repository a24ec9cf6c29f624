"""Audit and reconcile landed files and their arrival notifications.

Files have the columns file_id, bucket, object_key, landed_at and content; notifications have
notice_id, received_at and a JSON payload. File content is reduced to metadata during the scan
and is never shuffled.
"""

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    floor,
    from_json,
    ifnull,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    percentile_approx,
    posexplode_outer,
    schema_of_variant,
    sha2,
    size,
    struct,
    substring,
    to_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from basketworks.functions.parsing import decode_object_key
from basketworks.functions.times import to_epoch_micros
from basketworks.operators.ordering import with_running_total
from basketworks.sources.scratch import get_broadcast_threshold, checkpoint, measure

OBJECT_KEY_COLUMNS = ["bucket", "object_key"]
PREVIEW_LENGTH = 100

# Response status codes and bodies for notifications.
STATUS_OK = 200
BODY_OK = '"Data stream processing complete."'
STATUS_EMPTY, BODY_EMPTY = 400, "Empty records."
STATUS_FAILED = 500

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_NAME_OVERHEAD = 32
_MIN_CHUNK_SIZE = 1024
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_valid_utf8() -> Column:
    """Check whether a file's entire content is valid UTF-8."""
    return is_valid_utf8(col("content").cast("string"))


def audit_files(files: DataFrame, preview_length: int = PREVIEW_LENGTH) -> DataFrame:
    """Replace each file's content with its size, a UTF-8 validity flag and a text preview."""
    text = col("content").cast("string")
    audited = files.withColumns(
        {
            "size_bytes": octet_length("content").cast("long"),
            "valid_utf8": has_valid_utf8(),
        }
    )
    preview = when(col("valid_utf8"), substring(text, 1, preview_length))
    return audited.withColumn("preview", preview).drop("content")


def parse_notification_records(
    notifications: DataFrame, first_only: bool = False
) -> DataFrame:
    """Return one row per notification record with record_pos, bucket, decoded object_key and uri.

    A notification with no parseable records yields one row with nulls in these columns.
    ``is_empty`` distinguishes valid but empty notifications from malformed ones.
    """
    # Wrap the payload in an array so trailing text fails parsing instead of being ignored.
    wrapped_payload = concat(lit("["), "payload", lit("]"))
    documents = from_json(wrapped_payload, "array<string>", _STRICT_JSON_OPTIONS)
    is_object = (size(documents) == 1) & col("payload").rlike(r"(?s)\A\s*\{.*\}\s*\z")
    records_variant = from_json("payload", "Records variant", _STRICT_JSON_OPTIONS)[
        "Records"
    ]
    # Variants preserve JSON types, so a string containing JSON is not mistaken for a record.
    records = col("_listing").try_cast("array<variant>")
    selected_records = F.slice(records, 1, 1) if first_only else records
    is_absent = from_json("payload", "Records string", _STRICT_JSON_OPTIONS)[
        "Records"
    ].isNull()
    has_no_records = ifnull(
        to_json("_listing").isin("null", "[]", "{}", '""'), is_absent
    )
    return (
        notifications.withColumn("_is_object", is_object)
        .withColumn("_listing", when(col("_is_object"), records_variant))
        .withColumn("is_empty", (col("_is_object") & has_no_records).eqNullSafe(True))
        .select("*", posexplode_outer(selected_records).alias("record_pos", "_record"))
        .withColumns(
            {
                "bucket": _get_json_string("s3.bucket.name"),
                "_key": _get_json_string("s3.object.key"),
            }
        )
        .withColumn("object_key", decode_object_key(col("_key")))
        .withColumn("uri", concat(lit("s3://"), "bucket", lit("/"), "object_key"))
        .drop("payload", "_is_object", "_listing", "_record", "_key")
    )


def parse_object_references(
    notifications: DataFrame, first_only: bool = True
) -> DataFrame:
    """Parse notification records, setting both bucket and key to null if either is missing."""
    key_columns = {
        name: when(col("uri").isNotNull(), col(name)) for name in OBJECT_KEY_COLUMNS
    }
    return parse_notification_records(notifications, first_only).withColumns(
        key_columns
    )


def join_files(records: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Left join file metadata onto records, salting null join keys to avoid skew."""
    record_salt = when(
        isnull("bucket"), xxhash64("notice_id", "received_at")
    ).otherwise(0)
    file_salt = when(isnotnull("bucket"), lit(0).cast("long"))
    salted_metadata = file_metadata.withColumn("_salt", file_salt)
    return (
        records.withColumn("_salt", record_salt)
        .join(salted_metadata, [*OBJECT_KEY_COLUMNS, "_salt"], "left")
        .drop("_salt")
    )


def fetch_files(files: DataFrame, requested_keys: DataFrame) -> Iterator[DataFrame]:
    """Yield the requested files in one or more chunks without shuffling their content.

    Each chunk's key set is small enough to broadcast. Each chunk covers its own ``landed_at``
    range, so its scan can skip files outside that range.
    """
    key_bytes = octet_length(concat(*OBJECT_KEY_COLUMNS)) + _NAME_OVERHEAD
    time_bounds = {
        "first": F.min("landed_at").cast("string"),
        "last": F.max("landed_at").cast("string"),
    }
    file_keys = files.select(*OBJECT_KEY_COLUMNS, "landed_at", key_bytes.alias("size"))
    matched_keys = measure(
        file_keys.join(requested_keys, OBJECT_KEY_COLUMNS, "semi"),
        size=zeroifnull(F.sum("size")),
        **time_bounds,
    )
    chunk_bytes = max(get_broadcast_threshold(files.sparkSession), _MIN_CHUNK_SIZE)
    chunks = [matched_keys]
    if matched_keys.metrics["size"] > chunk_bytes:
        order = ["landed_at", *OBJECT_KEY_COLUMNS]
        key_offsets = checkpoint(
            with_running_total(matched_keys.frame, [], order, "size", "end", "all")
        )
        chunks = (
            measure(
                key_offsets.where(ceil(col("end") / chunk_bytes) == chunk_index + 1),
                **time_bounds,
            )
            for chunk_index in range(
                math.ceil(matched_keys.metrics["size"] / chunk_bytes)
            )
        )
    for chunk in chunks:
        start_time, end_time = (
            lit(chunk.metrics[bound]).cast("timestamp_ntz") for bound in time_bounds
        )
        files_in_range = files.where(col("landed_at").between(start_time, end_time))
        yield files_in_range.join(
            broadcast(chunk.frame.select(*OBJECT_KEY_COLUMNS)),
            OBJECT_KEY_COLUMNS,
            "left_semi",
        )


def get_notified_objects(notifications: DataFrame) -> DataFrame:
    """Return the notification records that have both a bucket and a key."""
    records = parse_notification_records(notifications).where(col("uri").isNotNull())
    return records.drop("is_empty", "uri")


def check_arrivals(
    notifications: DataFrame, files: DataFrame, first_only: bool = True
) -> DataFrame:
    """Build a response for each record of a notification, or only its first if ``first_only``.

    Failures become rows with status 500 and an ``error``, so they don't block other notifications.
    """
    has_uri = col("uri").isNotNull()
    audit = audit_files(files).select(*OBJECT_KEY_COLUMNS, "valid_utf8", "preview")
    is_empty = col("is_empty")
    is_valid = col("valid_utf8")
    status = (
        when(is_empty, STATUS_EMPTY).when(is_valid, STATUS_OK).otherwise(STATUS_FAILED)
    )
    error = (
        when(~has_uri & ~is_empty, "bad_payload")
        .when(has_uri & is_valid.isNull(), "missing_file")
        .when(~is_valid, "invalid_utf8")
    )
    return join_files(parse_object_references(notifications, first_only), audit).select(
        "notice_id",
        "received_at",
        *([] if first_only else ["record_pos"]),
        status.alias("status_code"),
        when(is_empty, BODY_EMPTY).when(is_valid, BODY_OK).alias("body"),
        *OBJECT_KEY_COLUMNS,
        "preview",
        error.alias("error"),
    )


def reconcile_landing(notifications: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile notifications with landed files, returning a status for every object in either."""
    notified = get_notified_objects(notifications).groupBy(*OBJECT_KEY_COLUMNS)
    notified = notified.agg(
        count_distinct("notice_id").alias("notices"),
        count("*").alias("mentions"),
        F.min("received_at").alias("first_received_at"),
        F.min("record_pos").alias("first_pos"),
    )
    status = (
        when(col("file_id").isNull(), "missing_file")
        .when(col("mentions").isNull(), "unannounced")
        .when(col("first_pos") == 0, "handled")
        .otherwise("overlooked")
    )
    return notified.join(
        files.select(*OBJECT_KEY_COLUMNS, "file_id"), OBJECT_KEY_COLUMNS, "full"
    ).select(
        *OBJECT_KEY_COLUMNS,
        "file_id",
        zeroifnull("notices").alias("notices"),
        zeroifnull("mentions").alias("mentions"),
        "first_received_at",
        status.alias("status"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find non-empty files that duplicate an earlier file, matching on size and SHA-256."""
    content_key = ["size_bytes", "digest"]
    digests = checkpoint(
        files.select(
            "file_id",
            "object_key",
            "landed_at",
            octet_length("content").cast("long").alias("size_bytes"),
            sha2("content", 256).alias("digest"),
        ).where(col("size_bytes") > 0)
    )
    content_groups = digests.groupBy(*content_key).agg(
        min_by("file_id", struct("landed_at", "file_id")).alias("original_file_id"),
        count("*").alias("copies"),
    )
    return (
        digests.join(
            measure(content_groups.where(col("copies") > 1)).lookup, content_key
        )
        .where(col("file_id") != col("original_file_id"))
        .select("file_id", "object_key", "original_file_id", "size_bytes", "copies")
    )


def compute_arrival_latency(
    notifications: DataFrame,
    files: DataFrame,
    quantiles: Mapping[str, float] = LATENCY_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute per-bucket latency, in milliseconds, from file landing to first notification.

    Quantiles are approximated with a mergeable sketch; the rank error is at most n / accuracy.
    """
    first_notifications = (
        get_notified_objects(notifications)
        .groupBy(*OBJECT_KEY_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
    )
    latency_micros = to_epoch_micros(col("received_at")) - to_epoch_micros(
        col("landed_at")
    )
    latencies = files.join(first_notifications, OBJECT_KEY_COLUMNS).select(
        "bucket",
        floor(latency_micros.cast("decimal(20,0)") / 1000).cast("long").alias("delay"),
    )
    estimates = percentile_approx("delay", list(quantiles.values()), accuracy)
    return latencies.groupBy("bucket").agg(
        count("*").alias("n_files"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        F.max("delay").alias("max_ms"),
    )


def _get_json_string(path: str) -> Column:
    """Extract the JSON string at ``path`` in ``_record``, or null if the value is not a string."""
    value = try_variant_get("_record", f"$.{path}", "variant")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
