"""Remove repeated passages by relative Lempel-Ziv parsing, using the corpus as the reference.

Documents are split into blocks that overlap just enough for each word window to fall in exactly
one block. An index maps every block to reference blocks that contain its repeated windows. The
block is then factorized against them word by word, so a hash collision never removes text.

The index has two levels. Sparse anchors filter out blocks with no repeats, which are the
majority; only the windows of the remaining blocks are hashed and shuffled. A passage shared by
millions of documents still needs only one reference per document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    explode,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from basketworks.llm.arrays import positions_in_runs, find_runs
from basketworks.llm.batches import Columns, map_batches, text_bytes, with_arrow_columns
from basketworks.llm.documents import document_key, unique_column_name
from basketworks.llm.relative_lz import find_long_factors
from basketworks.llm.words import Words, reduce_windows
from basketworks.sources.scratch import measure, written

_BLOCK_WINDOWS = 128
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Words are delimited by ASCII whitespace. Repeats are detected on the original input, and all
    occurrences are removed, including those within one document and in duplicate rows. The
    remaining text keeps its spacing. Adds or replaces ``n_words`` (before removal), ``n_removed``
    and ``spans``, the removed word index ranges. All rows are returned; null texts and texts
    shorter than a window are unchanged.
    """
    key_col = unique_column_name(documents, "key")
    factors_col = unique_column_name(documents, "factors")
    grouped_factors = find_repeated_factors(documents, window).groupBy(
        col("key").alias(key_col)
    )
    document_factors = measure(
        grouped_factors.agg(collect_set(array("start", "end")).alias(factors_col))
    )
    joined = documents.withColumn(key_col, document_key()).join(
        document_factors.lookup, key_col, "left"
    )
    return with_arrow_columns(
        joined, _remove_spans, ["text", factors_col], _RESULT_SCHEMA
    ).drop(key_col, factors_col)


def find_repeated_factors(documents: DataFrame, window: int) -> DataFrame:
    """Return each long factor as a document ``key`` and a word range [``start``, ``end``)."""
    blocks = _find_candidate_blocks(
        documents.select(document_key().alias("key"), "text"), window
    )
    reference_blocks = blocks.select(col("block").alias("reference"), "words")
    references = (
        _build_reference_index(blocks, window)
        .join(reference_blocks, "reference")
        .groupBy("block")
        .agg(collect_list("words").alias("references"))
    )
    blocks_with_references = blocks.join(references, "block", "left")
    return map_batches(
        blocks_with_references,
        partial(_parse_blocks, window),
        f"{_KEY_SCHEMA}, start long, end long",
    )


def _find_candidate_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Extract the blocks that have a window with a repeated anchor, and assign each an ID."""
    texts_with_ids = texts.withColumn("document", xxhash64("key"))
    anchors = written(
        map_batches(
            texts_with_ids.select("document", "text"),
            partial(_select_anchors, window),
            "anchor long, document long, first long, last long",
        )
    )
    repeated_anchors = written(
        anchors.groupBy("anchor").count().where("count > 1").drop("count")
    )
    candidates = measure(
        anchors.join(repeated_anchors, "anchor", "left_semi")
        .select("document", explode(sequence("first", "last")).alias("number"))
        .groupBy("document")
        .agg(collect_set("number").alias("numbers"))
    )
    candidate_texts = texts_with_ids.join(candidates.lookup, "document")
    blocks = map_batches(
        candidate_texts,
        partial(_extract_blocks, window),
        f"{_KEY_SCHEMA}, start long, words binary",
    )
    return written(blocks.withColumn("block", monotonically_increasing_id()))


def _build_reference_index(blocks: DataFrame, window: int) -> DataFrame:
    """Return (block, reference) pairs, using the first or last other block containing each window."""
    hash_batch = partial(_hash_windows, window)
    windows = map_batches(
        blocks.select("block", "words"), hash_batch, "hash long, block long"
    )
    block_bounds = windows.groupBy("hash").agg(
        F.min("block").alias("low"), F.max("block").alias("high")
    )
    reference_id = when(col("block") == col("low"), col("high")).otherwise(col("low"))
    # Materialize first: AQE can split a skewed join against a table, but not against an aggregation.
    shared_windows = windows.join(written(block_bounds.where("low < high")), "hash")
    return written(
        shared_windows.select("block", reference_id.alias("reference")).distinct()
    )


def _select_anchors(window: int, batch: pa.RecordBatch) -> Columns:
    """Select anchor n-grams by winnowing (Schleimer et al., 2003).

    Identical windows select identical anchors. Returns each selected n-gram once, with the first
    and last block of the windows that selected it.
    """
    words = Words.between_spaces(batch["text"])
    ngram_size = (window + 1) // 2
    ngram_hashes = reduce_windows(words.hashes(), ngram_size)
    sort_keys = ngram_hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    starts = words.window_starts(window)
    anchor_indices = (
        reduce_windows(sort_keys, window - ngram_size + 1, np.minimum)[starts]
        & _LOW_32_BITS_MASK
    )
    run_starts, run_lengths = find_runs(anchor_indices)
    first_windows = starts[run_starts]
    last_windows = starts[run_starts + run_lengths - 1]
    positions = positions_in_runs(words.counts)
    return (
        ngram_hashes[anchor_indices[run_starts]].view(np.int64),
        batch["document"].take(words.text_numbers()[first_windows]),
        positions[first_windows] // _BLOCK_WINDOWS,
        positions[last_windows] // _BLOCK_WINDOWS,
    )


def _extract_blocks(window: int, batch: pa.RecordBatch) -> Columns:
    starts, blocks = [], []
    for text, block_indices in zip(
        text_bytes(batch["text"]), batch["numbers"].to_pylist()
    ):
        words = text.split()
        for start in (block_index * _BLOCK_WINDOWS for block_index in block_indices):
            starts.append(start)
            blocks.append(b" ".join(words[start : start + _BLOCK_WINDOWS + window - 1]))
    return batch["key"].take(batch["numbers"].value_parent_indices()), starts, blocks


def _hash_windows(window: int, blocks: pa.RecordBatch) -> Columns:
    words = Words.between_spaces(blocks["words"])
    starts = words.window_starts(window)
    hashes = reduce_windows(words.hashes(), window)[starts]
    return hashes.view(np.int64), blocks["block"].take(words.text_numbers()[starts])


def _parse_blocks(window: int, batch: pa.RecordBatch) -> Columns:
    blocks = zip(batch["words"].to_pylist(), batch["references"].to_pylist())
    factors = [
        (row_index, *factor)
        for row_index, (words, references) in enumerate(blocks)
        for factor in find_long_factors(words, references or (), window)
    ]
    row_indices, starts, ends = np.array(factors, np.int64).reshape(-1, 3).T
    offsets = batch["start"].to_numpy()[row_indices]
    return batch["key"].take(row_indices), offsets + starts, offsets + ends


def _remove_spans(texts: pa.Array, factors: pa.Array) -> Columns:
    words = Words.between_spaces(texts)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    spans = [_merge_ranges(ranges or ()) for ranges in factors.to_pylist()]
    for row_index, starts in enumerate(
        np.split(words.starts, np.cumsum(words.counts))[:-1]
    ):
        if spans[row_index]:
            text = cleaned_texts[row_index]
            indent = len(text) - len(text.lstrip())
            span_offsets = np.append(starts - starts[0] + indent, len(text))[
                np.ravel(spans[row_index])
            ]
            retained_ranges = zip(
                [0, *span_offsets[1::2]], [*span_offsets[::2], len(text)]
            )
            cleaned_texts[row_index] = b"".join(
                text[start:end] for start, end in retained_ranges
            )
    removed_counts = [sum(end - start for start, end in ranges) for ranges in spans]
    return (
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        words.counts,
        removed_counts,
        spans,
    )


def _merge_ranges(ranges: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
