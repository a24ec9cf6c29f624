"""Incrementally sync Bronze with files added, modified or deleted in the landing store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from basketworks.operators.arrivals import OBJECT_KEY_COLUMNS, fetch_files
from basketworks.operators.cleaning import clean_lines
from basketworks.operators.csv_checks import get_file_outcomes
from basketworks.operators.joins import join_on, union_all
from basketworks.plans.layers import BRONZE
from basketworks.schemas import LINE_KEY_COLUMNS
from basketworks.sources.retail_csv import scan_landed_csv
from basketworks.sources.scratch import checkpoint, measure
from basketworks.sources.warehouse import Warehouse

SEEN_FILES = "seen_files"
OFFERED_LINES = "offered_lines"
WITHDRAWN = "withdrawn"

_FILE_COLUMNS = ["file_id", *OBJECT_KEY_COLUMNS, "landed_at"]


def sync_bronze(warehouse: Warehouse, files: DataFrame) -> int:
    """Update Bronze to match a full reload of ``files`` and return the number of changed files.

    Each key takes its row and ``file_id`` from the file with the highest ID that contains it.
    Only new and modified files are read. Lines from all files are staged, so a key can fall back
    to another file when its source is deleted. The file manifest is written last, so an
    interrupted sync is safe to retry.
    """
    current_files = checkpoint(files.select(*_FILE_COLUMNS))
    known_files = get_file_outcomes(files.limit(0), _FILE_COLUMNS)
    if has_manifest := warehouse.exists(SEEN_FILES):
        known_files = warehouse.read(SEEN_FILES).where(col("outcome") != WITHDRAWN)
    pending_files = current_files.join(known_files, _FILE_COLUMNS, "left_anti")
    deleted_files = known_files.join(current_files, "file_id", "left_anti").withColumn(
        "outcome", lit(WITHDRAWN)
    )
    changed_files = measure(
        pending_files.select("file_id").union(deleted_files.select("file_id"))
    )
    if has_manifest and not changed_files.rows:
        return 0

    outcomes = []
    for batch in fetch_files(files, pending_files.select(*OBJECT_KEY_COLUMNS)):
        outcomes.append(checkpoint(get_file_outcomes(batch, _FILE_COLUMNS)))
        lines = scan_landed_csv(batch, ["file_id"])
        replaced_files = outcomes[-1].unionByName(deleted_files)
        _upsert_or_create(warehouse, OFFERED_LINES, lines, ["file_id"], replaced_files)
    _resolve_affected_keys(warehouse, changed_files.lookup)
    _upsert_or_create(
        warehouse,
        SEEN_FILES,
        union_all([*outcomes, deleted_files]),
        ["file_id"],
        gone=None,
    )
    return changed_files.rows


def _resolve_affected_keys(warehouse: Warehouse, changed_files: DataFrame) -> None:
    """Recompute Bronze rows for keys that the changed files contain or previously supplied."""
    staged_lines = warehouse.read(OFFERED_LINES)
    keys = None
    if warehouse.exists(BRONZE):
        lines = staged_lines.unionByName(warehouse.read(BRONZE))
        affected = measure(
            lines.join(changed_files, "file_id", "semi")
            .select(*LINE_KEY_COLUMNS)
            .distinct()
        )
        staged_lines = join_on(
            staged_lines, affected.lookup, LINE_KEY_COLUMNS, "left_semi"
        )
        keys = affected.frame
    _upsert_or_create(
        warehouse,
        BRONZE,
        clean_lines(staged_lines, ["file_id"]),
        list(LINE_KEY_COLUMNS),
        keys,
    )


def _upsert_or_create(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key_columns: list[str],
    gone: DataFrame | None,
) -> None:
    if warehouse.exists(table):
        warehouse.upsert(table, df, key_columns, gone)
    else:
        warehouse.overwrite(table, df)
