"""Cleaning, deduplication and data quality reports for order lines."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    desc,
    length,
    lit,
    posexplode,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from basketworks.functions.numbers import total
from basketworks.operators.key_filter import KeyFilter
from basketworks.operators.ordering import first_per_group
from basketworks.schemas import LINE_KEY_COLUMNS

# Default values used to fill nulls.
DEFAULT_VALUES = {"returned_status": "No", "payment_mode": "Unknown"}

# Unused extra columns that some sellers include.
NOISE_COLUMNS = ("unnamed", "operational_notes", "noise_field")


def dedupe_by_key(
    lines: DataFrame,
    keys: Sequence[str] = LINE_KEY_COLUMNS,
    newest: Sequence[str] = (),
    rescan: bool = False,
    clustered_by: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the same complete row regardless of input order.

    The row with the greatest ``newest`` values is kept. Ties are broken by the remaining
    columns in schema order, ascending with nulls last. Null keys compare as equal.

    Use ``rescan`` only for materialized input that is cheap to read and deterministic. It scans
    the input three times so that rows with provably unique keys skip the shuffle. If the input is
    ``clustered_by`` a column, the shuffled rows are rebalanced on it to preserve the clustering.
    """
    tiebreakers = [name for name in lines.columns if name not in (*keys, *newest)]
    order = [
        *map(desc, newest),
        *(_quoted_column(name).asc_nulls_last() for name in tiebreakers),
    ]
    if not rescan:
        return first_per_group(lines, keys, order)
    duplicate_filter = KeyFilter.of_repeats(lines, keys)
    deduped = first_per_group(duplicate_filter.passing(lines), keys, order)
    if clustered_by:
        deduped = deduped.hint("rebalance", clustered_by)
    return duplicate_filter.others(lines).union(deduped)


def fill_defaults(
    lines: DataFrame, defaults: Mapping[str, str] = DEFAULT_VALUES
) -> DataFrame:
    """Fill nulls with per-column defaults. Empty strings are left unchanged."""
    return lines.fillna(dict(defaults))


def drop_noise_columns(
    lines: DataFrame, noise_columns: Sequence[str] = NOISE_COLUMNS
) -> DataFrame:
    """Drop the given columns if present. Unlike ``DataFrame.drop``, matching is case-sensitive."""
    temp_names = [f"_{i}" for i in range(len(lines.columns))]
    retained_columns = [
        col(temp_name).alias(name)
        for temp_name, name in zip(temp_names, lines.columns)
        if name not in noise_columns
    ]
    return lines.toDF(*temp_names).select(*retained_columns)


def clean_lines(
    lines: DataFrame,
    newest: Sequence[str] = (),
    rescan: bool = False,
    clustered_by: str | None = None,
) -> DataFrame:
    """Apply the Bronze cleaning rules, filling defaults last so they don't affect deduplication."""
    deduped = dedupe_by_key(
        drop_noise_columns(lines), LINE_KEY_COLUMNS, newest, rescan, clustered_by
    )
    return fill_defaults(deduped)


def is_returned() -> Column:
    """Check whether a line was returned, ignoring case because sellers' casing of 'Yes' varies."""
    return col("returned_status").rlike(r"(?i)\Ayes\z")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace spaces in column names with underscores, as table formats require."""
    names = [name.replace(" ", "_") for name in df.columns]
    collisions = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if collisions:
        raise ValueError(f"Several columns would be named {', '.join(collisions)}.")
    return df.toDF(*names)


def preview(
    df: DataFrame,
    columns: Sequence[str] = (),
    n: int = 5,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the first ``n`` rows by ``order``, or ``n`` arbitrary rows if no order is given."""
    limited = (df.orderBy(*order) if order else df).limit(n)
    return limited.select(*columns) if columns else limited


def dedupe_audit(lines: DataFrame, keys: Sequence[str] = LINE_KEY_COLUMNS) -> DataFrame:
    """Report in one row how many rows deduplication removes and how many are exact duplicates."""
    per_key = (
        _versions(lines)
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("versions"))
    )
    return per_key.agg(
        total("n_rows").alias("rows_in"),
        F.count("*").alias("rows_out"),
        (total("n_rows") - F.count("*")).alias("rows_removed"),
        (total("n_rows") - total("versions")).alias("plain_repeats"),
        count_if(col("n_rows") > 1).alias("repeated_keys"),
    )


def find_key_conflicts(
    lines: DataFrame, keys: Sequence[str] = LINE_KEY_COLUMNS
) -> DataFrame:
    """Find keys with conflicting rows and list the columns that differ.

    Most keys are unique, so the input is prefiltered to duplicate keys using only key hashes.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    differing_columns = [
        when(has_conflict(name), name) for name in lines.columns if name not in keys
    ]
    per_key = _versions(KeyFilter.of_repeats(lines, keys).passing(lines)).groupBy(*keys)
    return per_key.agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    ).where(col("versions") > 1)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's completeness and exact cardinality in a single scan."""
    fields = df.schema.fields
    values = df.select(
        posexplode(array(*map(_to_canonical_string, fields))).alias("place", "value")
    )
    counts = values.groupBy("place", "value").count()
    # Add a zero count per column so every column is reported even when the input is empty.
    zero_counts = df.sparkSession.range(0, len(fields), 1, 1).select(
        col("id").cast("int").alias("place"), lit(0).alias("count")
    )
    column_index = col("place")
    value = col("value")
    is_string = lit([isinstance(field.dataType, StringType) for field in fields])[
        column_index
    ]
    profile = (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(df.columns)[column_index].alias("column_name"))
        .agg(
            total("count").alias("n_rows"),
            total(when(value.isNull(), col("count"))).alias("n_nulls"),
            total(when(is_string & (trim(value) == ""), col("count"))).alias(
                "n_blanks"
            ),
            F.count(value).alias("n_distinct"),
            F.max(when(is_string, length(value))).alias("max_length"),
        )
    )
    return profile.withColumn(
        "is_empty", col("n_nulls") + col("n_blanks") == col("n_rows")
    )


def _versions(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*map(_quoted_column, lines.columns)).agg(
        F.count("*").alias("_copies")
    )


def _to_canonical_string(field: StructField) -> Column:
    """Cast to strings that match only when the values do; adding 0.0 normalizes -0.0 to 0.0."""
    value = _quoted_column(field.name)
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return (value + 0.0 if is_float else value).cast("string")


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
