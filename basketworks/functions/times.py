"""UTC timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    substring,
    timestamp_micros,
    to_date,
    unix_micros,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_micros(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    seconds = (timestamp_ntz - expr(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, as required for watermarks."""
    return timestamp_micros(to_epoch_micros(timestamp_ntz))


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    seconds = unix_micros(timestamp).cast("decimal(20,0)") / 1_000_000
    return expr(_EPOCH) + seconds.cast("interval second")


def format_month(date_col: Column | str) -> Column:
    """Format a date or ``timestamp_ntz`` as yyyy-MM."""
    return substring(to_date(date_col).cast("string"), 1, 7)
