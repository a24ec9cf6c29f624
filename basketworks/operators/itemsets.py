"""Distributed level-wise frequent itemset mining.

Implements Apriori with count distribution (Agrawal and Shafer, 1996). Lines are shuffled once
to build baskets, and identical baskets are merged into one weighted row. Each later pass extends
a basket's frequent itemsets by one item and shuffles only partial counts. Unlike FP-growth, no
task collects all baskets containing an item, so popular items cause no skew, and each group in
a grouped run has its own threshold.

The input is *item lines*: a ``basket`` column and a string ``item`` column, where a null item
only records that the basket exists. ``baskets.to_item_lines`` builds them from order lines.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_append,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    sort_array,
    try_divide,
    when,
)

from basketworks.operators.joins import join_on, union_all
from basketworks.sources.scratch import Measured, checkpoint, measure

# Returns a row for each one-item extension of each row's pattern. It receives the names of the
# pattern's item columns and must add the last one.
ExtendPatternFn = Callable[[DataFrame, Sequence[str]], DataFrame]

# The basket count is estimated before baskets are built, then reduced by ten standard errors.
_ESTIMATE_ERROR = 0.02
_ESTIMATE_SAFETY_FACTOR = 1 - 10 * _ESTIMATE_ERROR


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for itemsets and association rules. All bounds are inclusive.

    ``min_baskets`` is the minimum absolute support, and ``max_size`` the maximum itemset size.
    """

    min_support: float = 0.005
    min_confidence: float = 0.05
    min_baskets: int = 1
    max_size: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError(
                f"min_support must be above 0 and at most 1, not {self.min_support}"
            )
        if not 0 <= self.min_confidence <= 1:
            raise ValueError(
                f"min_confidence must be from 0 to 1, not {self.min_confidence}"
            )
        if self.max_size is not None and self.max_size < 1:
            raise ValueError(f"max_size must be at least 1, not {self.max_size}")

    def is_frequent(
        self, count_col: str = "freq", total_col: str = "n_baskets"
    ) -> Column:
        """Return a condition that checks a count against the support thresholds.

        Uses division because multiplication can lose a boundary case like 7 of 100 to rounding.
        """
        freq = col(count_col)
        return (freq >= self.min_baskets) & (
            try_divide(freq, total_col) >= self.min_support
        )


@dataclass(frozen=True)
class Baskets:
    """Baskets to mine: the ``by`` columns, ``n_baskets``, sorted ``items`` and a ``weight``.

    The weight is the number of baskets a row represents. ``total`` is the basket count across
    all groups, including empty baskets.
    """

    frame: DataFrame
    by: tuple[str, ...]
    total: int

    def where(self, condition: Column) -> "Baskets":
        """Filter the rows by a condition, leaving the totals unchanged."""
        return replace(self, frame=self.frame.where(condition))

    def stored(self) -> "Baskets":
        """Return a checkpointed copy for repeated passes."""
        return replace(self, frame=checkpoint(self.frame, spread=True))

    def merged(self, *fact_cols: str) -> "Baskets":
        """Merge baskets with equal items and ``fact_cols`` into checkpointed, weighted rows."""
        grouped = self.frame.groupBy(*self.by, "n_baskets", "items", *fact_cols)
        return replace(
            self, frame=grouped.agg(F.sum("weight").alias("weight"))
        ).stored()


@dataclass(frozen=True)
class CountedLines:
    """Item lines with each item's ``n_lines`` and an estimated lower bound on the basket count."""

    lines: DataFrame
    items: DataFrame
    fewest_baskets: float

    @classmethod
    def of(cls, lines: DataFrame) -> "CountedLines":
        """Count the lines per item in one scan, without shuffling by basket."""
        observation = Observation()
        estimate = approx_count_distinct("basket", _ESTIMATE_ERROR)
        observed_lines = lines.observe(observation, estimate.alias("baskets"))
        counts = measure(
            observed_lines.groupBy("item").agg(count("*").alias("n_lines"))
        )
        lower_bound = (
            max(1, _ESTIMATE_SAFETY_FACTOR * observation.get["baskets"])
            if counts.rows
            else 0
        )
        return cls(lines, counts.frame.dropna(), lower_bound)

    def baskets(
        self, thresholds: Thresholds, facts: Sequence[Column] = (), merge: bool = True
    ) -> Baskets:
        """Build and checkpoint baskets of potentially frequent items in one more scan.

        ``facts`` are extra aggregates over all lines of a basket, with non-candidate items set to
        null. With ``merge``, baskets with identical items and facts become one row; otherwise each
        row keeps its ``basket`` column.
        """
        item_counts = self.items.withColumn("fewest", lit(self.fewest_baskets))
        is_candidate = thresholds.is_frequent("n_lines", "fewest")
        candidates = measure(item_counts.where(is_candidate).select("item"))
        baskets_df = (
            self.lines.join(
                candidates.lookup.withColumn("kept", col("item")), "item", "left"
            )
            .withColumn("item", col("kept"))
            .groupBy("basket")
            .agg(lit(1).alias("weight"), collect_sorted_items(), *facts)
        )
        if merge:
            grouped = baskets_df.groupBy(*baskets_df.drop("basket", "weight").columns)
            baskets_df = grouped.agg(F.sum("weight").alias("weight"))
        observation = Observation()
        checkpointed = checkpoint(
            baskets_df.observe(observation, F.sum("weight").alias("total")), spread=True
        )
        total = observation.get["total"] if self.fewest_baskets else 0
        if total < self.fewest_baskets:
            return replace(self, fewest_baskets=total).baskets(thresholds, facts, merge)
        return Baskets(
            checkpointed.withColumn("n_baskets", lit(total).cast("long")), (), total
        )


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets: the ``by`` columns, ``n_baskets``, a sorted ``itemset`` and ``freq``."""

    table: Measured
    by: tuple[str, ...]

    @property
    def frame(self) -> DataFrame:
        """A DataFrame with one row per frequent itemset."""
        return self.table.frame

    @property
    def largest(self) -> int:
        """The size of the largest itemset."""
        return self.table.metrics["largest"] or 0

    @property
    def items(self) -> DataFrame:
        """A lookup table of the frequent single items."""
        singletons = self.table.lookup.where(F.size("itemset") == 1)
        return singletons.select(*self.by, col("itemset")[0].alias("item"))

    def counts(self, itemset_col: str, freq_col: str) -> DataFrame:
        """Return a lookup table of itemsets and their counts, using the given column names."""
        return self.table.lookup.select(
            *self.by, col("itemset").alias(itemset_col), col("freq").alias(freq_col)
        )


def mine_frequent_itemsets(
    lines: DataFrame, thresholds: Thresholds = Thresholds(), by: Sequence[str] = ()
) -> Itemsets:
    """Mine frequent itemsets of all sizes, separately for each ``by`` group."""
    if by:
        return mine_baskets(
            build_candidate_baskets(lines, thresholds, by).merged(), thresholds
        )
    return mine_baskets(CountedLines.of(lines).baskets(thresholds), thresholds)


def find_candidate_items(
    lines: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = (),
    counted: Column | None = None,
) -> tuple[Measured, int]:
    """Return the items with enough lines to be frequent, and the total basket count.

    Each item includes its group's ``n_baskets``. Regardless of data volume, a group has at most
    (lines per basket) / min_support candidates, which bounds the size of baskets built from them.
    Line counts give an upper bound on support without shuffling by basket and item. If ``counted``
    is given, support is relative to the baskets with a line matching that condition.
    """
    baskets = (
        (lines if counted is None else lines.where(counted))
        .select(*by, "basket")
        .distinct()
    )
    counts = lines.where(col("item").isNotNull()).groupBy(*by, "item").count()
    if by:
        group_sizes = baskets.groupBy(*by).agg(count("*").alias("n_baskets"))
        groups = measure(group_sizes, total=F.sum("n_baskets"))
        counts = join_on(counts, groups.lookup, by)
        total = groups.metrics["total"] or 0
    else:
        total = baskets.count()
        counts = counts.withColumn("n_baskets", lit(total).cast("long"))
    return measure(counts.where(thresholds.is_frequent("count")).drop("count")), total


def build_candidate_baskets(
    lines: DataFrame,
    thresholds: Thresholds,
    by: Sequence[str] = (),
    facts: Sequence[Column] = (),
    counted: Column | None = None,
) -> Baskets:
    """Build one row per ``basket`` with the items selected by ``find_candidate_items``.

    The result can be mined at these thresholds or higher ones. ``facts`` are extra aggregates over
    all lines of a basket, with non-candidate items set to null. Without facts, non-candidate lines
    are dropped before the shuffle, which also drops empty baskets.
    """
    candidates, total = find_candidate_items(lines, thresholds, by, counted)
    baskets = (
        join_on(lines, candidates.lookup, [*by, "item"], "left" if facts else "inner")
        .withColumn("item", when(isnotnull("n_baskets"), col("item")))
        .groupBy(*by, "basket")
        .agg(F.max("n_baskets").alias("n_baskets"), collect_sorted_items(), *facts)
        .withColumn("weight", lit(1))
    )
    return Baskets(baskets, tuple(by), total)


def mine_baskets(baskets: Baskets, thresholds: Thresholds) -> Itemsets:
    """Mine frequent itemsets from checkpointed baskets."""
    itemsets = mine_frequent_patterns(baskets, thresholds, _extend_itemsets)
    return Itemsets(
        measure(itemsets.hint("rebalance"), largest=F.max(F.size("itemset"))),
        baskets.by,
    )


def mine_frequent_patterns(
    baskets: Baskets,
    thresholds: Thresholds,
    extend_fn: ExtendPatternFn,
    may_repeat: bool = False,
) -> DataFrame:
    """Return every frequent ``itemset`` that ``extend_fn`` can generate, in one pass per size.

    During counting, a pattern's items are kept in separate columns, which hash faster than arrays.
    """
    group_cols = [*baskets.by, "n_baskets"]
    freq = F.sum("weight").alias("freq")
    is_frequent = thresholds.is_frequent()

    def mine_level(size: int, prev_level: Measured | None) -> DataFrame:
        occurrences = _generate_pattern_occurrences(
            baskets, extend_fn, size, prev_level
        )
        return (
            occurrences.groupBy(*group_cols, *_item_column_names(size))
            .agg(freq)
            .where(is_frequent)
        )

    # Rare items are already pruned, so pairs can be counted without the single-item counts.
    levels, last_level = [mine_level(1, None)], None
    while len(levels) != thresholds.max_size:
        last_level = measure(mine_level(len(levels) + 1, last_level))
        levels.append(last_level.frame)
        # Without repeats, a pattern of size k + 1 needs k + 1 frequent sub-patterns of size k.
        if last_level.rows < (1 if may_repeat else len(levels) + 1):
            break
    return union_all(
        level.select(
            *group_cols, array(*_item_column_names(size)).alias("itemset"), "freq"
        )
        for size, level in enumerate(levels, start=1)
    )


def collect_sorted_items(item_col: Column | str = "item") -> Column:
    """Aggregate a basket's distinct items into a sorted ``items`` array."""
    return sort_array(collect_set(item_col)).alias("items")


def match_itemsets_to_baskets(baskets: DataFrame, itemsets: Itemsets) -> DataFrame:
    """Return one row per basket and frequent ``itemset`` contained in its sorted ``items``.

    Every prefix of a frequent itemset is frequent, so matches are found by extending prefixes
    through equi-joins, avoiding a cross join of itemsets and baskets.
    """
    itemset_lookup = itemsets.table.lookup.select(*itemsets.by, "itemset")
    item = col("_item")
    # Null is an end marker: once an itemset is extended with null, only null can follow.
    next_items = array_append("items", lit(None).cast("string"))
    is_valid_extension = item.isNull() | (item > col("_last"))
    next_itemset = when(item.isNull(), col("itemset")).otherwise(
        concat("itemset", array(item))
    )

    def filter_frequent(sets: DataFrame) -> DataFrame:
        return join_on(
            sets, itemset_lookup, itemsets.by, "left_semi", strict=["itemset"]
        )

    singletons = baskets.withColumn("_choices", next_items).withColumn(
        "_last", explode("items")
    )
    matches = filter_frequent(singletons.withColumn("itemset", array("_last")))
    for _ in range(itemsets.largest - 1):
        extensions = matches.withColumn("_item", explode("_choices")).where(
            is_valid_extension
        )
        matches = filter_frequent(
            extensions.withColumns({"itemset": next_itemset, "_last": item})
        )
    return matches.drop("_choices", "_item", "_last")


def _item_column_names(size: int) -> list[str]:
    """Return the item column names for a pattern of the given size."""
    return [f"_item_{index}" for index in range(size)]


def _generate_pattern_occurrences(
    baskets: Baskets, extend_fn: ExtendPatternFn, size: int, prev_level: Measured | None
) -> DataFrame:
    """Return a row per basket and ``size``-item pattern in it that extends one in ``prev_level``.

    A prefix is pruned as soon as no ``prev_level`` pattern shares it, so later passes get cheaper.
    """
    occurrences = baskets.frame
    for prefix_length in range(size):
        if prefix_length and prev_level:
            occurrences = join_on(
                occurrences,
                prev_level.lookup,
                baskets.by,
                "left_semi",
                strict=_item_column_names(prefix_length),
            )
        occurrences = extend_fn(occurrences, _item_column_names(prefix_length + 1))
    return occurrences


def _extend_itemsets(sets: DataFrame, members: Sequence[str]) -> DataFrame:
    """Extend each itemset with every item in its basket that sorts after its last item."""
    extended = sets.selectExpr("*", f"explode(items) AS {members[-1]}")
    return (
        extended.where(f"{members[-1]} > {members[-2]}")
        if len(members) > 1
        else extended
    )
