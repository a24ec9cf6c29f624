"""Read sellers' CSV files with the fixed retail schema.

Columns are mapped by position and the header is skipped regardless of its content. Malformed
rows are kept: empty, missing and unparseable cells become null, and extra cells are dropped.
Only files that end in ``.csv`` and are entirely valid UTF-8 are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    explode,
    from_csv,
    get,
    is_valid_utf8,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
)
from pyspark.sql.types import DoubleType, IntegerType

from basketworks.functions.parsing import parse_decimal, parse_integer
from basketworks.schemas import (
    RETAIL_COLUMNS,
    RETAIL_SCHEMA,
    TEXT,
    build_nullable_struct,
)
from basketworks.sources.files import require_complete_listing
from basketworks.sources.landing import list_overlooked, with_file_content
from basketworks.sources.scratch import measure

CSV_SUFFIX = ".csv"

_CELLS_SCHEMA = build_nullable_struct(**dict.fromkeys(RETAIL_COLUMNS, TEXT))
_CSV_OPTIONS = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
_PARSERS = {DoubleType(): parse_decimal, IntegerType(): parse_integer}

NUMERIC_COLUMNS = tuple(
    field.name for field in RETAIL_SCHEMA if field.dataType in _PARSERS
)


def read_csv_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read order lines from all CSV files under ``folder``, passing ``options`` to the CSV reader.

    Files of any size are split across tasks. A line terminator never occurs inside a multi-byte
    character, so a file is valid UTF-8 if and only if each of its lines is. Hidden files, which
    Spark's reader skips, are read whole.
    """
    require_complete_listing(spark, folder)
    listing_options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{CSV_SUFFIX}"}
    path = col("_metadata.file_path").alias("path")
    lines_df = spark.read.text(folder, **listing_options)
    invalid_files = measure(
        lines_df.where(~is_valid_utf8("value")).select(path).distinct()
    )
    cells_df = (
        spark.read.options(
            **{**listing_options, **_CSV_OPTIONS, "header": True, **options}
        )
        .csv(folder, _CELLS_SCHEMA)
        .select(path, struct(*RETAIL_COLUMNS).alias("cells"))
    )
    valid_df = cells_df.join(invalid_files.lookup, "path", "left_anti").select(
        *parse_cells()
    )
    overlooked_df = with_file_content(list_overlooked(spark, folder), folder)
    return valid_df.unionByName(scan_landed_csv(overlooked_df, **options))


def scan_landed_csv(
    files_df: DataFrame, keep: Sequence[str] = (), **options: str
) -> DataFrame:
    """Parse a batch or stream of landed files into order lines, with the ``keep`` columns first."""
    return parse_data_lines(files_df, keep, **options).select(*keep, *parse_cells())


def split_file_lines(files_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Split each valid UTF-8 CSV file into non-blank ``lines`` and add a nullable ``header``."""
    text = col("content").cast("string")
    valid_df = files_df.where(
        col("object_key").endswith(CSV_SUFFIX) & is_valid_utf8(text)
    )
    lines = split_non_blank_lines(text)
    header = strip_bom(get("lines", 0))
    return valid_df.select(*keep, lines.alias("lines")).withColumn("header", header)


def parse_data_lines(
    files_df: DataFrame, keep: Sequence[str], **options: str
) -> DataFrame:
    """Return one row per non-header line, with ``raw_line``, string ``cells`` and ``header``."""
    data_lines = F.slice("lines", 2, size("lines"))
    lines_df = split_file_lines(files_df, keep).select(
        *keep, "header", explode(data_lines).alias("raw_line")
    )
    cells = from_csv("raw_line", _CELLS_SCHEMA.simpleString(), _CSV_OPTIONS | options)
    return lines_df.withColumn("cells", cells)


def split_non_blank_lines(text: Column) -> Column:
    """Split ``text`` into lines, dropping those that are empty or contain only spaces and tabs."""
    return F.filter(split(text, r"\r?\n"), lambda line: btrim(line, lit(" \t")) != "")


def get_text_cell(name: str) -> Column:
    """Return a field of ``cells`` as a string, or null if it is empty."""
    return nullif(col("cells")[name], lit(""))


def parse_cell(name: str) -> Column:
    """Parse a field of ``cells`` to its declared type, returning null if it is empty or invalid."""
    parser = _PARSERS.get(RETAIL_SCHEMA[name].dataType)
    return parser(col("cells")[name]) if parser else get_text_cell(name)


def parse_cells() -> list[Column]:
    """Parse all fields of ``cells`` into the typed retail columns."""
    return [parse_cell(name).alias(name) for name in RETAIL_COLUMNS]


def count_cells(line: Column | str) -> Column:
    """Count the cells in a CSV line, ignoring commas inside quoted cells."""
    unquoted = regexp_replace(line, r'(?s)(?<![^,])"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    return regexp_count(unquoted, lit(",")) + 1


def strip_bom(line: Column | str) -> Column:
    """Remove the byte order mark (BOM) that some editors write at the start of a file."""
    return regexp_replace(line, r"\A\uFEFF", "")
