"""Backfill streaming jobs by replaying historical data in arrival order."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from basketworks.functions.times import to_epoch_micros, timestamp_to_ntz
from basketworks.operators.joins import union_all
from basketworks.session import overridden
from basketworks.sources.files import move_directory
from basketworks.sources.scratch import new_scratch_path
from basketworks.streaming.runtime import await_query

MIN_PERIODS = 3
ROWS_PER_PERIOD = 500_000_000

_SHORT_HISTORY_THRESHOLD = 10_000_000


class StreamReplay:
    """Replay tables as file streams, using each table's arrival-time column.

    A copy of the history is partitioned into equal-length periods, targeting an average of
    ``rows_per_period`` rows per batch. After each period is published, every job resumes from its
    checkpoint and stops once it has caught up, as it would in a scheduled run.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, tuple[DataFrame, str]],
        rows_per_period: int = ROWS_PER_PERIOD,
    ) -> None:
        self._spark = spark
        self._tables = tables
        self._rows_per_period = rows_per_period
        self._folder = new_scratch_path(spark, "replay")

    def stream(self, table: str) -> DataFrame:
        """Return a stream of the table's replayed rows with their original schema."""
        schema = self._tables[table][0].schema
        return self._spark.readStream.schema(schema).parquet(
            f"{self._folder}/feed/{table}/*"
        )

    def clock(self) -> DataFrame:
        """Return a heartbeat stream whose only ``tick`` advances event time in the last period."""
        reader = self._spark.readStream.schema("tick timestamp_ntz")
        return reader.parquet(f"{self._folder}/clock/*")

    def run(
        self,
        *jobs: Callable[[], StreamingQuery],
        closing_delay: timedelta | None = None,
    ) -> None:
        """Replay all periods, running the jobs sequentially after each one is published.

        Jobs that read ``clock`` need a ``closing_delay`` longer than their watermark delay.
        """
        n_rows, min_micros, max_micros = self._measure_history()
        n_periods = max(MIN_PERIODS, math.ceil(n_rows / self._rows_per_period))
        self._stage(min_micros, length=(max_micros - min_micros) // n_periods + 1)
        for period in range(n_periods):
            self._deliver(period)
            is_last_period = period == n_periods - 1
            if is_last_period and closing_delay:
                tick = (
                    timestamp_to_ntz(timestamp_micros(lit(max_micros))) + closing_delay
                )
                heartbeat_df = self._spark.range(0, 1, 1, 1).select(tick.alias("tick"))
                heartbeat_df.write.parquet(f"{self._folder}/clock/{period}")
            self._catch_up(jobs, n_rows, is_last_period)

    def _measure_history(self) -> tuple[int, int, int]:
        """Return the total row count and the min and max arrival times in epoch microseconds."""
        arrival_times = union_all(
            df.select(to_epoch_micros(col(time_column)).alias("time"))
            for df, time_column in self._tables.values()
        )
        n_rows, min_micros, max_micros = arrival_times.agg(
            count("*"), F.min("time"), F.max("time")
        ).first()
        return n_rows, min_micros or 0, max_micros or 0

    def _stage(self, start_micros: int, length: int) -> None:
        """Write each table to the staging directory in a single pass, partitioned by period."""
        for table, (df, time_column) in self._tables.items():
            period = floor((to_epoch_micros(col(time_column)) - start_micros) / length)
            writer = df.withColumn("period", period).write.partitionBy("period")
            writer.parquet(f"{self._folder}/staged/{table}")

    def _deliver(self, period: int) -> None:
        """Move a period's partitions to the stream inputs, writing empty files for missing ones."""
        for table, (df, _) in self._tables.items():
            staging_path = f"{self._folder}/staged/{table}/period={period}"
            feed_path = f"{self._folder}/feed/{table}/{period}"
            if not move_directory(self._spark, staging_path, feed_path):
                df.limit(0).write.parquet(feed_path)

    def _catch_up(
        self,
        jobs: Iterable[Callable[[], StreamingQuery]],
        n_rows: int,
        is_last_period: bool,
    ) -> None:
        # Each state partition writes files every batch, so small inputs get at most one per core.
        configured_partitions = int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        n_partitions = (
            min(configured_partitions, n_cores)
            if n_rows < _SHORT_HISTORY_THRESHOLD
            else max(configured_partitions, n_cores)
        )
        conf_overrides = {
            "spark.sql.shuffle.partitions": str(n_partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                is_last_period
            ).lower(),
        }
        for job in jobs:
            with overridden(self._spark, conf_overrides):
                query = job()
            await_query(query)
