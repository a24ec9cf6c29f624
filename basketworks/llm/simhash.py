"""Near-duplicate detection using SimHash (Charikar, 2002) and exact Hamming distance search.

Fingerprints are deduplicated before the search and their bits are split into bands. Two
fingerprints within the radius differ in at most ``radius`` bands (Manku et al., 2007), so each
combination of shared bands defines a bucket key. Fingerprints in a bucket are compared using bit
slicing, and each task emits only a spanning forest of the matching pairs.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from basketworks.llm.arrays import find_runs, find_component_roots
from basketworks.llm.batches import (
    Columns,
    map_grouped_batches,
    text_bytes,
    with_arrow_columns,
)
from basketworks.llm.bit_slices import find_hamming_pairs, pack_bits, unpack_bits
from basketworks.llm.documents import document_key, unique_column_name
from basketworks.llm.tiles import assign_cells
from basketworks.operators.graphs import connected_components
from basketworks.operators.ordering import first_per_group, top_per_group
from basketworks.sources.scratch import measure, written

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max
_TILE_SIZE = 1024
_MAX_SHARED_BANDS = 4


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints match when their Hamming distance is at most ``radius``. Null and blank texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are
    also matched, and a component containing only such rows has a null ``component_id``.
    """
    grouped = _group_by_component(documents, shingle_words, radius).withColumn(
        "doc_id", col("key.doc_id")
    )
    min_doc_id = F.min("doc_id").alias("component_id")
    duplicate_groups = (
        grouped.groupBy("group")
        .agg(min_doc_id, count("*").alias("rows"))
        .where("rows > 1")
    )
    return grouped.join(measure(duplicate_groups).lookup, "group", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per group, choosing the lowest id and preserving all columns."""
    grouped = _group_by_component(documents, shingle_words, radius)
    representatives = first_per_group(grouped, ["group"], [isnull("key.doc_id"), "key"])
    key_col = unique_column_name(documents, "key")
    rank_col = unique_column_name(documents, "copy")
    retained_keys = measure(representatives.select(col("key").alias(key_col)))
    retained = documents.withColumn(key_col, document_key()).join(
        retained_keys.lookup, key_col, "left_semi"
    )
    return top_per_group(retained, [key_col], [key_col], 1, rank_col).drop(
        key_col, rank_col
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            0, dtype=np.uint16
        )
    return int(pack_bits(2 * bit_counts > len(hashes)))


def link_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return edges (a, b) giving the same components as all fingerprint pairs within ``radius``."""
    distinct = measure(fingerprints.select("fingerprint").distinct())
    masks = array(*map(lit, _build_band_masks(distinct.rows, radius, tile_size // 4)))
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bucketed = distinct.frame.withColumn("mask", explode(masks)).withColumn(
        "bucket", bucket
    )
    cells = assign_cells(bucketed, "bucket", "fingerprint", tile_size).select(
        "cell", "fingerprint"
    )
    return map_grouped_batches(
        cells, "cell", partial(_find_spanning_edges, radius), "a long, b long"
    )


def _group_by_component(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group`` (its component's representative)."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        values = [
            compute_fingerprint(text, shingle_words) for text in text_bytes(texts)
        ]
        return [np.array(values, np.uint64).view(np.int64)]

    keyed = documents.select(document_key().alias("key"), "text")
    fingerprints = written(
        with_arrow_columns(
            keyed, compute_fingerprints, ["text"], "fingerprint long"
        ).drop("text")
    )
    components = connected_components(
        link_fingerprints(fingerprints, radius).distinct()
    )
    fingerprint_groups = measure(components.toDF("fingerprint", "group"))
    joined = fingerprints.join(fingerprint_groups.lookup, "fingerprint", "left")
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _build_band_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Build a bitmask per combination of shared bands, with enough bits to target ``bucket_size``."""
    for num_shared in range(1, _MAX_SHARED_BANDS + 1):
        if num_fingerprints <= bucket_size * 2 ** (
            64 * num_shared // (num_shared + radius)
        ):
            break
    num_bands = num_shared + radius
    bands = [
        sum(1 << bit for bit in range(first_bit, 64, num_bands))
        for first_bit in range(num_bands)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(bands, num_shared)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _find_spanning_edges(radius: int, cells: pa.RecordBatch) -> Columns:
    fingerprints = cells["fingerprint"].to_numpy()
    starts, sizes = find_runs(cells["cell"].to_numpy())
    pairs = find_hamming_pairs(
        fingerprints.view(np.uint64), np.repeat(starts + sizes, sizes), radius
    )
    roots = fingerprints[find_component_roots(len(fingerprints), *pairs)]
    return roots[roots != fingerprints], fingerprints[roots != fingerprints]
