"""Deterministic hash-based sampling that is stable across task retries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    ifnull,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from basketworks.sources.scratch import Measured, measure

_FRACTION_BITS = 53
_MIN_ROWS = 64


@dataclass(frozen=True)
class SampleLimit:
    """Approximate limits on the row count and text bytes of a training sample."""

    rows: int
    text_bytes: int


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the keys."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _FRACTION_BITS)
    return bits / float(1 << _FRACTION_BITS)


def sample_training_data(
    examples: DataFrame, limit: SampleLimit, seed: int, strata: Sequence[str] = ()
) -> Measured:
    """Sample distinct examples uniformly within each stratum, without truncating ``text``.

    A stratum within the limit is kept in full. The byte limit never reduces a stratum below about
    64 rows, however long its texts are.
    """
    row_count = greatest(count("*"), lit(1))
    byte_limit_rate = try_divide(lit(limit.text_bytes), F.sum(octet_length("text")))
    rate = least(
        limit.rows / row_count,
        greatest(ifnull(byte_limit_rate, lit(1)), _MIN_ROWS / row_count),
    )
    if strata:
        keyed = examples.withColumn("stratum", struct(*strata))
        rates = measure(keyed.groupBy("stratum").agg(rate.alias("rate")))
        with_rates = keyed.join(rates.lookup, "stratum")
    else:
        with_rates = examples.withColumn(
            "rate", lit(examples.agg(rate).first()[0] or 1.0)
        )
    sampled = with_rates.where(uniform(seed, "text") < col("rate"))
    return measure(sampled.select(*examples.columns).distinct())
