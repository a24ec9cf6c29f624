"""Token counts and coarse topics from built-in functions, for corpora that come without them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ifnull,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from basketworks.llm.documents import unique_column_name

_KEYWORD_BYTES = 8


def with_tokens_and_topic(documents: DataFrame, topics: int = 8) -> DataFrame:
    """Add or replace ``n_tokens``, the words between white space, and ``topic``.

    A text's keyword is the long word that it uses most, and its topic one of ``topics`` hash
    groups of keywords. A text without long words has no topic, and a null text has no tokens.
    """
    words = unique_column_name(documents, "words")
    split = regexp_extract_all(ifnull("text", lit("")), lit(r"\S+"), 0)
    long_words = F.filter(words, lambda word: octet_length(word) >= _KEYWORD_BYTES)
    keyword = _most_frequent(transform(long_words, lambda word: xxhash64(word)))
    derived = {
        "n_tokens": size(words).cast("long"),
        "topic": pmod(keyword, topics).cast("int"),
    }
    return documents.withColumn(words, split).withColumns(derived).drop(words)


def _most_frequent(hashes: Column) -> Column:
    """The least of the commonest values, as the end of the longest run in sorted order."""

    def state(last: Column, run: Column, best: Column, best_run: Column) -> Column:
        return array(last, run, best, best_run)

    def step(before: Column, value: Column) -> Column:
        last, run, best, best_run = (before[at] for at in range(4))
        run = when(last == value, run + 1).otherwise(1)
        leading = state(value, run, value, run)
        return when(run > best_run, leading).otherwise(
            state(value, run, best, best_run)
        )

    nothing = lit(None).cast("long")
    zero = lit(0).cast("long")
    return aggregate(sort_array(hashes), state(nothing, zero, nothing, zero), step)[2]
