"""Brute-force Python reference implementations of the library's computations."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
import regex

from basketworks.sources.dataset import TRANSACTIONS, get_table_path

_TOKEN_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:[.'&][\p{L}\p{M}\p{N}]+)*|\p{S}")


def read_rows(data_dir: str, table: str = TRANSACTIONS) -> list[dict]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(get_table_path(data_dir, table)).to_pylist()


def tokenize(text: str | None) -> list[str]:
    """Split text into tokens."""
    return _TOKEN_PATTERN.findall(text or "")


def words(text: str | None) -> list[str]:
    """Split text into lowercase tokens."""
    return [token.lower() for token in tokenize(text)]


def fields(name: str | None) -> tuple[str, str, str]:
    """Parse a product name into brand, product type and attributes."""
    if not name:
        return "UNKNOWN_BRAND", "Unknown_Item", "Standard_Spec"
    tokens = tokenize(name)
    return (
        "".join(tokens[:1]).upper() or "GENERIC",
        "".join(tokens[1:2]).capitalize() or "General_merchandise",
        "_".join(tokens[2:]) or "Standard",
    )


def collect_sets_by_key(
    rows: Iterable[dict], key_col: str, value_col: str
) -> dict[Hashable, set]:
    """Collect the distinct values for each key, excluding nulls and empty strings."""
    groups = defaultdict(set)
    for row in rows:
        groups[row[key_col]] |= {row[value_col]} - {None, ""}
    return dict(groups)


def mode_by_key(rows: Iterable[dict], key_col: str, value_col: str) -> dict:
    """Return the most frequent non-null value per key (smallest on ties), omitting keys with only nulls."""
    counts = Counter(
        (row[key_col], row[value_col]) for row in rows if row[value_col] is not None
    )
    ranked = sorted(counts, key=lambda pair: (-counts[pair], pair[1]), reverse=True)
    return dict(ranked)


def find_frequent_itemsets(
    baskets: Iterable[set], min_support: float
) -> dict[tuple, int]:
    """Compute the support count of each frequent itemset by intersecting its items' basket ID sets."""
    baskets = list(baskets)
    basket_ids_by_item = defaultdict(set)
    itemset_counts = {}
    for basket_id, basket in enumerate(baskets):
        for item in basket:
            basket_ids_by_item[item].add(basket_id)
    min_count = Fraction(str(min_support)) * len(baskets)

    def extend_itemset(prefix: tuple, basket_ids: set, candidates: list) -> None:
        for i, item in enumerate(candidates):
            shared_ids = basket_ids & basket_ids_by_item[item]
            if len(shared_ids) >= min_count:
                itemset_counts[*prefix, item] = len(shared_ids)
                extend_itemset((*prefix, item), shared_ids, candidates[i + 1 :])

    extend_itemset((), set(range(len(baskets))), sorted(basket_ids_by_item))
    return itemset_counts


def find_association_rules(
    itemset_counts: dict[tuple, int], min_confidence: float = 0.05
) -> set[tuple[tuple, tuple]]:
    """Return (antecedent, consequent) for every rule that meets ``min_confidence``."""
    return {
        (antecedent, tuple(item for item in itemset if item not in antecedent))
        for itemset, count in itemset_counts.items()
        for size in range(1, len(itemset))
        for antecedent in combinations(itemset, size)
        if Fraction(count, itemset_counts[antecedent]) >= Fraction(str(min_confidence))
    }


def links(rows: Iterable[dict]) -> dict[tuple[str, str], int]:
    """Return co-occurrence counts for product pairs that share at least two orders."""
    products_by_order = collect_sets_by_key(
        (row for row in rows if row["order_id"]), "order_id", "product_name"
    )
    pair_counts = Counter(
        pair
        for names in products_by_order.values()
        for pair in combinations(sorted(names), 2)
    )
    return {pair: count for pair, count in pair_counts.items() if count >= 2}


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components that have at least two nodes."""
    component_by_node = {}
    for src, dst in edges:
        component = component_by_node.setdefault(src, {src})
        if dst not in component:
            smaller, larger = sorted(
                [component, component_by_node.setdefault(dst, {dst})], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in component_by_node.values()
        if len(component) > 1
    }


def jaccard(left: set, right: set) -> float:
    """Return the Jaccard similarity of two sets."""
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def similar_names(names: Iterable[str | None]) -> dict[tuple[str, str], float]:
    """Return the trigram Jaccard similarity of every name pair that scores at least 0.8."""
    normalized_names = {name: " ".join(words(name)) for name in set(names)}
    trigrams = {
        name: set(zip(text, text[1:], text[2:]))
        for name, text in normalized_names.items()
    }
    pairs = combinations(sorted(name for name in trigrams if trigrams[name]), 2)
    scored_pairs = (
        ((left, right), jaccard(trigrams[left], trigrams[right]))
        for left, right in pairs
    )
    return {pair: similarity for pair, similarity in scored_pairs if similarity >= 0.8}
