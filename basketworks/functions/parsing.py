"""Strict parsers for external text input. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, try_url_decode, when

# A cast alone would also accept padded numbers and forms such as 'NaN', '1d' or '0x1p3'.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d{2})/(\d{2})/(?!0000)(\d{4})\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_order_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as yyyy-MM-dd or dd/MM/yyyy."""
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def decode_object_key(key: Column) -> Column:
    """URL-decode an object key once: ``+`` becomes a space and ``%xx`` a UTF-8 byte.

    Producers do not always encode keys, so a bare ``%`` is kept and invalid bytes become U+FFFD.
    """
    escaped = regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java emits a single U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    return try_url_decode(regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
