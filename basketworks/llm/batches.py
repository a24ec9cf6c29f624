"""Helpers for running NumPy code on size-limited Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.sources.shipping import distribute_package

BATCH_BYTES = 512 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to workers and cap the Arrow batch size unless already configured.

    Intermediate arrays for a batch of texts are many times larger than the batch itself.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``batch_fn`` as an Arrow UDF."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    prepare_workers(df.sparkSession)

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        return _to_record_batch(batch_fn(*arrays), arrow_schema).to_struct_array()

    result = arrow_udf(compute_struct, spark_schema)(*input_cols)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each batch to any number of rows; ``batch_fn`` returns the columns of ``schema``."""
    return _map_in_arrow(df, lambda batches: map(batch_fn, batches), schema)


def map_grouped_batches(
    df: DataFrame,
    key_col: str,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but batches are sorted by an integer key and contain complete groups.

    This processes many small groups per call. The caller must ensure every group is small.
    """

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            combined = pa.concat_batches([*pending, batch])
            keys = combined[key_col].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start:
                yield batch_fn(combined[:last_group_start])
            pending = [combined[last_group_start:]]
        yield from map(batch_fn, pending)

    return _map_in_arrow(
        df.repartition(key_col).sortWithinPartitions(key_col), process_partition, schema
    )


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def list_rows(lists: pa.Array) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array, treating null as empty."""
    end_offsets = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return np.split(lists.flatten().to_numpy(zero_copy_only=False), end_offsets)[:-1]


def to_list_array(
    values: np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def _map_in_arrow(df: DataFrame, partition_fn: Callable, schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(filter(len, batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=arrow_schema)
