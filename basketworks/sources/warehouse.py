"""Versioned tables in a session catalog namespace, stored under one root directory."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from basketworks.operators.cleaning import sanitize_column_names
from basketworks.operators.joins import join_on
from basketworks.operators.key_filter import might_contain_sql, bloom_filter_sql
from basketworks.session import overridden
from basketworks.sources.files import (
    has_unmatched_entries,
    list_names_descending,
    get_qualified_path,
    read_json,
    write_json,
)
from basketworks.sources.scratch import new_scratch_path

_METADATA_FILE = "_definition.json"
_VERSION_PREFIX = "version_"
_DELETE_MARKER = "_removed"
_MOST_CHANGE_SETS = 16

# A task can write this many partitions concurrently, which avoids sorting its rows by partition.
_FILES_PER_TASK = 6
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_FILES_PER_TASK + 1)
}

# Globs for a table directory: data files and partitions, then versions, metadata and markers.
_DATA_ENTRY_PATTERNS = "part-*,*.parquet,*.orc,*=*"
_TABLE_ENTRY_PATTERNS = f"{_DATA_ENTRY_PATTERNS},{_VERSION_PREFIX}*,_*,.*"


@dataclass(frozen=True)
class _TableMetadata:
    """A table's schema and subdirectories: a ``base``, and ``changes`` merged in on ``keys``."""

    schema: dict[str, Any]
    partition_by: str | None = None
    streamed: bool = False
    base: str = ""
    changes: Sequence[str] = ()
    keys: Sequence[str] = ()
    facts: dict[str, Any] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        """The read schema, with all columns nullable and the partition column last."""
        nullable_schema = StructType.fromJson(self.schema).toNullable()
        return StructType(
            sorted(nullable_schema, key=lambda column: column.name == self.partition_by)
        )


@dataclass(frozen=True)
class Warehouse:
    """Manages the tables ``namespace.name``, each stored under ``root/namespace/name``.

    An overwrite or upsert writes a new version directory and commits it by writing the metadata
    file last. The latest metadata takes precedence, so readers in any session see the previous
    version until the new one is complete, and writes never delete files. Only one job may write to
    a table at a time.
    """

    spark: SparkSession
    root: str
    namespace: str = "retail"
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        _validate_name(self.namespace)
        object.__setattr__(
            self, "root", get_qualified_path(self.spark, self.root).rstrip("/")
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}"
        )

    def table_name(self, name: str) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.namespace}.{_validate_name(name)}"

    def folder(self, name: str) -> str:
        """Return the directory of a table, or of any other data stored alongside the tables."""
        return f"{self.root}/{self.namespace}/{_validate_name(name)}"

    def data_folders(self, name: str) -> list[str]:
        """Return the table's current data directories: the base, then each change set."""
        metadata = self._definition(name)
        return [
            self._part(name, version) for version in (metadata.base, *metadata.changes)
        ]

    def superseded_folders(self, name: str) -> list[str]:
        """List old versions and failed writes, which can be deleted once no job is reading them."""
        current_paths = self.data_folders(name)
        version_paths = (self._part(name, version) for version in self._versions(name))
        return [
            path
            for path in version_paths
            if path not in current_paths and path < max(current_paths)
        ]

    def create_namespace(self) -> None:
        """Create the namespace and its directory if they do not exist."""
        location = _quote_sql_string(f"{self.root}/{self.namespace}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION {location}"
        )

    def note(self, name: str, topic: str) -> dict[str, Any]:
        """Read the sidecar metadata written for ``topic`` since the table was last overwritten."""
        return read_json(self.spark, self._note_path(name, topic))

    def set_note(self, name: str, topic: str, **content: Any) -> None:
        """Write sidecar metadata for ``topic``, valid until the table is next overwritten."""
        write_json(self.spark, self._note_path(name, topic), content)

    def facts(self, name: str) -> dict[str, Any]:
        """Return the properties committed atomically with the data; empty for a missing table."""
        metadata = self._definition(name)
        return metadata.facts if metadata else {}

    def exists(self, name: str) -> bool:
        """Return whether a committed table or externally written data files exist for ``name``."""
        return self._definition(name) is not None

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, if any."""
        metadata = self._definition(name)
        return metadata and metadata.partition_by

    def read(self, name: str) -> DataFrame:
        """Register the table's current version in the catalog and return it."""
        if metadata := self._definition(name):
            self._register(name, metadata)
        return self.spark.table(self.table_name(name))

    def read_stream(self, name: str) -> DataFrame:
        """Stream the rows that ``stream_into`` or ``append`` add to a table."""
        metadata = self._definition(name)
        path = self._part(name, metadata.base)
        return self.spark.readStream.load(path, self.file_format, metadata.columns)

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register the files at ``path`` as an external table in this session, without copying."""
        self._claim_namespace()
        location = get_qualified_path(self.spark, path)
        self.spark.catalog.createTable(
            self.table_name(name), location, self.file_format, schema
        )

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        *,
        gather: bool = True,
        **facts: Any,
    ) -> DataFrame:
        """Create the table or replace its schema, data and properties (``facts``), and return it.

        ``rows`` may be derived from the table itself. Spaces in column names become underscores.
        Disable ``gather`` to skip the shuffle for data already clustered by partition; see
        ``is_clustered``.
        """
        rows = sanitize_column_names(rows)
        version = self._next_version(name)
        with overridden(rows.sparkSession, {} if gather else _CONCURRENT_WRITERS_CONF):
            self._writer(rows, partition_by, gather).save(self._part(name, version))
        metadata = _TableMetadata(
            rows.schema.jsonValue(), partition_by, base=version, facts=facts
        )
        self._publish(name, version, metadata)
        return self.read(name)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``rows`` as new files, creating the table if needed. The schemas must match."""
        metadata = self._definition(name)
        rows = sanitize_column_names(rows)
        if metadata is None:
            self.overwrite(name, rows, partition_by)
        elif (
            metadata.changes
            or metadata.streamed
            or _get_column_types(metadata.columns) != _get_column_types(rows.schema)
        ):
            raise ValueError(
                f"These rows cannot be appended to {self.table_name(name)}."
            )
        else:
            self._writer(rows, metadata.partition_by).save(
                self._part(name, metadata.base), mode="append"
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        **facts: Any,
    ) -> int:
        """Upsert ``rows``, replacing all rows with the same keys, and delete the ``removed`` keys.

        Only the change set is written, and its row count is returned. Changes are merged with the
        base on read until the table is compacted.
        """
        metadata = self._definition(name)
        if metadata.changes and list(metadata.keys) != list(keys):
            raise ValueError(
                f"{self.table_name(name)} has changes by other keys: {metadata.keys}."
            )
        changes_df = rows.select(*metadata.columns.names).withColumn(
            _DELETE_MARKER, lit(False)
        )
        if removed is not None:
            tombstones_df = removed.select(*keys).withColumn(_DELETE_MARKER, lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version, staged_df = self._write_changes(name, changes_df)
        if num_changes := staged_df.count():
            prior_versions = metadata.changes
            if len(prior_versions) >= _MOST_CHANGE_SETS:
                latest_df = self.spark.sql(self._latest_changes(name, metadata))
                merged_df = join_on(
                    latest_df, staged_df.select(*keys), keys, "anti"
                ).unionByName(staged_df)
                prior_versions, (version, _) = (), self._write_changes(name, merged_df)
            new_metadata = replace(
                metadata,
                changes=[*prior_versions, version],
                keys=keys,
                facts=metadata.facts | facts,
            )
            self._publish(name, version, new_metadata)
            self._register(name, new_metadata)
        return num_changes

    def compact(self, name: str) -> None:
        """Merge a table's change sets into a new base to make reads cheaper."""
        metadata = self._definition(name)
        if metadata.changes:
            self.overwrite(
                name, self.read(name), metadata.partition_by, **metadata.facts
            )

    def stream_into(self, name: str, rows: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream to a table with exactly-once semantics.

        The checkpoint is stored in the table directory, so it cannot get out of sync with the data.
        """
        metadata = self._definition(name)
        table_dir = self.folder(name)
        if metadata is None:
            self._publish(
                name, "", _TableMetadata(rows.schema.jsonValue(), streamed=True)
            )
        elif not metadata.streamed:
            raise ValueError(
                f"A stream would hide the batch rows of {self.table_name(name)}."
            )
        writer = rows.writeStream.format(self.file_format).outputMode("append")
        return writer.options(
            path=table_dir, checkpointLocation=f"{table_dir}/_progress"
        )

    def _part(self, name: str, version: str) -> str:
        return f"{self.folder(name)}/{version}".rstrip("/")

    def _note_path(self, name: str, topic: str) -> str:
        metadata = self._definition(name)
        return f"{self._part(name, metadata.base if metadata else '')}/_{topic}.json"

    def _versions(self, name: str) -> list[str]:
        return list_names_descending(
            self.spark, self.folder(name), f"{_VERSION_PREFIX}*"
        )

    def _next_version(self, name: str) -> str:
        """Return the next unused version name. Raise if the directory contains non-table files."""
        if has_unmatched_entries(
            self.spark, self.folder(name), f"{{{_TABLE_ENTRY_PATTERNS}}}"
        ):
            raise FileExistsError(
                f"{self.folder(name)} is not a table, and was left alone."
            )
        self._claim_namespace()
        latest_version = max(self._versions(name), default="0").removeprefix(
            _VERSION_PREFIX
        )
        return f"{_VERSION_PREFIX}{int(latest_version) + 1:09}"

    def _publish(self, name: str, version: str, metadata: _TableMetadata) -> None:
        write_json(
            self.spark,
            f"{self._part(name, version)}/{_METADATA_FILE}",
            asdict(metadata),
        )

    def _definition(self, name: str) -> _TableMetadata | None:
        table_dir = self.folder(name)
        for version in (*self._versions(name), ""):
            if raw_metadata := read_json(
                self.spark, f"{self._part(name, version)}/{_METADATA_FILE}"
            ):
                return _TableMetadata(**raw_metadata)
        if entries := list_names_descending(
            self.spark, table_dir, f"{{{_DATA_ENTRY_PATTERNS}}}"
        ):
            schema = self.spark.read.load(table_dir, self.file_format).schema
            return _TableMetadata(
                schema.jsonValue(), entries[0].rpartition("=")[0] or None
            )
        return None

    def _writer(
        self, rows: DataFrame, partition_by: str | None, gather: bool = True
    ) -> DataFrameWriter:
        """Build a writer. Rebalancing avoids small files and still splits skewed partitions."""
        if partition_by is None:
            return rows.write.format(self.file_format)
        clustered_df = rows.hint("rebalance", partition_by) if gather else rows
        return clustered_df.write.format(self.file_format).partitionBy(partition_by)

    def _write_changes(self, name: str, changes_df: DataFrame) -> tuple[str, DataFrame]:
        version = self._next_version(name)
        path = self._part(name, version)
        self._writer(changes_df, None).save(path)
        return version, self.spark.read.load(path, self.file_format, changes_df.schema)

    def _claim_namespace(self) -> None:
        """Create the namespace. Raise if it exists at another location, with unrelated tables."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.namespace):
            self.create_namespace()
            return
        location = get_qualified_path(
            self.spark, unquote(catalog.getDatabase(self.namespace).locationUri)
        )
        if location != f"{self.root}/{self.namespace}":
            raise ValueError(
                f"The namespace {self.namespace} already lies in {location}."
            )

    def _register(self, name: str, metadata: _TableMetadata) -> None:
        """Register ``name`` as a table over the base, or as a merge-on-read view if it has changes.

        Only base rows that pass a Bloom filter of the changed keys are joined with the changes.
        """
        self._claim_namespace()
        table_name = self.table_name(name)
        base_table = f"{table_name}__base" if metadata.changes else table_name
        self._register_folder(
            base_table,
            self._part(name, metadata.base),
            metadata.columns,
            metadata.partition_by,
        )
        if metadata.partition_by:
            self.spark.catalog.recoverPartitions(base_table)
        self.spark.catalog.refreshTable(base_table)
        if metadata.changes and self._vacate(table_name, unless=metadata.changes[-1]):
            join_condition = " AND ".join(
                f"base.`{key}` <=> latest.`{key}`" for key in metadata.keys
            )
            union_sql = " UNION ALL ".join(
                f"SELECT * FROM {table_name}__{version}" for version in metadata.changes
            )
            candidates_sql, unchanged_sql = (
                f"SELECT /*+ BROADCAST(words) */ * FROM {base_table} base "
                f"{join_type} JOIN words ON {might_contain_sql(metadata.keys)}"
                for join_type in ("SEMI", "ANTI")
            )
            self.spark.sql(
                f"CREATE VIEW {table_name} COMMENT '{metadata.changes[-1]}' AS "
                f"WITH latest AS ({self._latest_changes(name, metadata)}), "
                f"words AS ({bloom_filter_sql(f'({union_sql})', metadata.keys)}) {unchanged_sql} "
                f"UNION ALL SELECT * FROM ({candidates_sql}) base ANTI JOIN latest ON {join_condition} "
                f"UNION ALL SELECT * EXCEPT ({_DELETE_MARKER}) FROM latest WHERE NOT {_DELETE_MARKER}"
            )

    def _latest_changes(self, name: str, metadata: _TableMetadata) -> str:
        """Return SQL selecting each changed key's rows from the latest change set containing it."""
        change_tables = [
            f"{self.table_name(name)}__{version}" for version in metadata.changes
        ]
        schema = metadata.columns.add(_DELETE_MARKER, "boolean")
        for table_name, version in zip(change_tables, metadata.changes):
            self._register_folder(table_name, self._part(name, version), schema, None)
        if len(change_tables) == 1:
            return f"SELECT * FROM {change_tables[0]}"
        selects = (
            f"SELECT *, {index} AS _set FROM {table_name}"
            for index, table_name in enumerate(change_tables)
        )
        keys_sql = ", ".join(f"`{key}`" for key in metadata.keys)
        rank_sql = f"SELECT *, rank() OVER (PARTITION BY {keys_sql} ORDER BY _set DESC) AS _age"
        union_sql = " UNION ALL ".join(selects)
        return f"SELECT * EXCEPT (_set, _age) FROM ({rank_sql} FROM ({union_sql})) WHERE _age = 1"

    def _register_folder(
        self, table_name: str, path: str, schema: StructType, partition_by: str | None
    ) -> None:
        if self._vacate(table_name, unless=path):
            partition_clause = (
                f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING {self.file_format} "
                f"{partition_clause} LOCATION {_quote_sql_string(path)} COMMENT {_quote_sql_string(path)}"
            )

    def _vacate(self, table_name: str, unless: str) -> bool:
        """Drop a catalog entry unless its comment marks it as current. No files are deleted."""
        if self.spark.catalog.tableExists(table_name):
            entry = self.spark.catalog.getTable(table_name)
            if entry.description == unless:
                return False
            if entry.tableType == "MANAGED":
                raise ValueError(
                    f"{table_name} is a managed table, and was left alone."
                )
            self.spark.sql(
                f"DROP {'VIEW' if entry.tableType == 'VIEW' else 'TABLE'} {table_name}"
            )
        return True


def is_clustered(rows: DataFrame, partition_by: str) -> bool:
    """Return whether a partitioned write of materialized ``rows`` yields few files unshuffled."""
    files_df = rows.select(spark_partition_id().alias("_task"), partition_by).distinct()
    max_files = _FILES_PER_TASK * count_distinct("_task") + count_distinct(partition_by)
    return files_df.agg(count("*") <= max_files).first()[0]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} may hold only letters, digits and underscores.")
    return name


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
