"""Helpers to start and await streaming queries and to prepare input for stateful operators."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketworks.functions.times import ntz_to_timestamp
from basketworks.session import overridden
from basketworks.sources.warehouse import Warehouse

DEFAULT_WATERMARK_DELAY = "1 day"

_STATE_STORE_CONF = {
    # RocksDB keeps state on disk and in the checkpoint, so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(
    warehouse: Warehouse, writer: DataStreamWriter, every: str | None
) -> StreamingQuery:
    """Start a query with ``every`` as its trigger interval, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with overridden(warehouse.spark, _STATE_STORE_CONF):
        return writer.trigger(**trigger).start()


def await_query(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and raise if it failed or the watermark dropped late rows."""
    query.awaitTermination()
    n_dropped = sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if n_dropped:
        raise RuntimeError(
            f"{n_dropped} rows came too late to be counted; allow more lateness."
        )


def drop_local_duplicates(
    df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows within each Arrow batch by ``keys`` (all columns by default).

    Streaming joins and deduplication have no map-side combine, so without this step every
    duplicate of a hot key would be shuffled to a single task.
    """
    key_columns = list(keys or df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_table.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_event_time(
    df: DataFrame,
    time_column: str,
    output_column: str,
    watermark_delay: str,
    clock: DataFrame | None,
) -> DataFrame:
    """Add a watermarked event-time column derived from a UTC ``timestamp_ntz`` column.

    The watermark only advances when rows arrive, so an idle source would never finalize its last
    results. The ``tick`` heartbeats of the optional ``clock`` stream also advance it.
    """
    is_heartbeat = col("tick").isNotNull()
    if clock is None:
        return df.withColumn(
            output_column, ntz_to_timestamp(col(time_column))
        ).withWatermark(output_column, watermark_delay)
    return (
        df.unionByName(clock, allowMissingColumns=True)
        .withColumn(output_column, ntz_to_timestamp(coalesce(time_column, "tick")))
        .withWatermark(output_column, watermark_delay)
        # Reference the event time so Spark cannot push the heartbeat filter below the watermark.
        .where(~is_heartbeat | col(output_column).isNull())
        .drop("tick")
    )
