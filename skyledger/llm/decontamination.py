"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., SIGMOD 2003).

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. The selection depends
only on the window, so a window shared by a document and a benchmark item gives both the same fingerprint. The
two sides are joined on fingerprints, and each candidate match is extended word by word in both directions; it
counts only if it covers a full window. Hashes only generate candidates, so the result is exact.

Documents are scanned once and never shuffled. Each fingerprint carries only the context words that its windows
cover, and a bounded-size Bloom filter drops nearly all fingerprints absent from the benchmark during the scan.

Benchmark items often share boilerplate, whose fingerprint then has a different context in each item. These hot
fingerprints get one join key per window, so a document with the boilerplate joins a few rows, not one per item.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import bind_once
from skyledger.llm.expressions import (
    common_prefix_length,
    document_key,
    span,
    split_words,
)
from skyledger.llm.filtering import exclude_ids
from skyledger.llm.tasks import lists_by_row, chunked_udf, to_struct_array
from skyledger.llm.word_arrays import Words, mix64
from skyledger.operators.joins import Lookup
from skyledger.sources.workspace import materialize

BloomFilter = Callable[[np.ndarray], np.ndarray]

# Maximum number of 64-bit cells in the Bloom filter (16 MB). A fuller filter passes more false positives to the join.
SIEVE_CELLS = 1 << 21
# A fingerprint's low bits select a cell, and the six bits at each of these offsets select a bit within it.
_BLOOM_SHIFTS = (24, 30, 36)
_WINNOW_SCHEMA = (
    "struct<n_words long,"
    " anchors array<struct<fingerprint long, window long, position long, before string, onward string>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    crowd: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the words in each document that overlap the ``text`` of a benchmark ``item_id``.

    A word matches if it lies within ``window`` consecutive words shared with an item, or within a full copy of a
    shorter item. ``gram`` is the k-gram size in words, and a fingerprint with more than ``crowd`` distinct
    contexts in the benchmark is treated as a hot key. Both affect only performance, never the result.

    Returns the id, ``n_words``, ``n_hit``, the sorted ``item_ids`` and the ``spans`` of matched words. Null and
    empty texts have no words on either side, and long texts are not truncated. Rows are deduplicated by id and
    text, even if the id is null. Items with a null id still match but are not listed. An empty benchmark
    produces no matches.
    """
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    items = benchmark.select(
        "item_id",
        "text",
        F.least(F.size(split_words("text")), F.lit(window)).alias("needed"),
    )
    windows = [
        row[0]
        for row in items.select("needed").filter("needed > 0").distinct().collect()
    ]
    item_anchors = materialize(
        _extract_anchors(items, windows, gram).filter(
            F.col("window") == F.col("needed")
        )
    )
    hot_fingerprints = _find_hot_fingerprints(item_anchors, crowd)
    benchmark_lookup = Lookup(
        _with_join_key(item_anchors, hot_fingerprints)
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
        .groupBy("key", "fingerprint", "needed", "item_before", "item_onward")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    texts = documents.select(
        document_key(id_column, text_column).alias("document"),
        F.col(text_column).alias("text"),
    )
    anchors = _extract_anchors(
        texts, windows, gram, _build_bloom_filter(benchmark_lookup)
    )
    # A document without anchors has one row with a null fingerprint. Salt it by document to avoid shuffle skew.
    salted = anchors.withColumn(
        "fingerprint", F.coalesce("fingerprint", F.xxhash64("document"))
    )
    matches = _extended(
        benchmark_lookup.join(
            _with_join_key(salted, hot_fingerprints).drop("fingerprint"), "key"
        )
    )
    aggregated = matches.groupBy("document", "n_words").agg(
        _collect_array_union("hit").alias("hit"),
        _collect_array_union("item_ids").alias("item_ids"),
    )
    return aggregated.select(
        F.col("document.id").alias(id_column),
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        "item_ids",
        bind_once(F.col("hit"), _positions_to_spans).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop all rows whose id has a match in :func:`find_contamination`. Rows with a null id are kept."""
    contamination = find_contamination(
        documents, benchmark, id_column=id_column, **options
    )
    return exclude_ids(
        documents, contamination.filter(F.col("n_hit") > 0).select(id_column)
    )


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every k-gram that has the leftmost minimum hash in at least one window."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram = min(gram, window)
    word_hashes = words.hashes(words.starts, words.ends)
    hashes = np.full(len(words) - gram + 1, window, np.uint64)
    for offset in range(gram):
        hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
    min_offsets = sliding_window_view(hashes, window - gram + 1).argmin(axis=1)
    valid_starts = np.flatnonzero(
        words.owners[: len(min_offsets)] == words.owners[window - 1 :]
    )
    selected = np.zeros(len(hashes), bool)
    selected[valid_starts + min_offsets[valid_starts]] = True
    return np.flatnonzero(selected), hashes[selected]


def _extract_anchors(
    df: DataFrame, windows: Sequence[int], gram: int, sieve: BloomFilter | None = None
) -> DataFrame:
    """Explode ``text`` into one row per fingerprint, or one row with null anchor fields if there are none.

    ``before`` holds the preceding words in reverse order, and ``onward`` the words starting at the fingerprint.
    """
    winnow_udf = chunked_udf(
        df.sparkSession,
        partial(_winnow_texts, windows=windows, gram=gram, sieve=sieve),
        _WINNOW_SCHEMA,
    )
    passthrough_columns = [name for name in df.columns if name != "text"]
    winnowed = df.select(*passthrough_columns, winnow_udf("text").alias("found"))
    anchors = winnowed.select(
        *passthrough_columns, "found.n_words", F.inline_outer("found.anchors")
    )
    return anchors.withColumns(
        {"before": F.reverse(split_words("before")), "onward": split_words("onward")}
    )


def _winnow_texts(
    texts: pa.Array, windows: Sequence[int], gram: int, sieve: BloomFilter | None
) -> pa.Array:
    words = Words(texts)
    parts = [np.empty((3, 0), np.int64)]
    for window in windows:
        positions, hashes = winnow(words, window, gram)
        part = np.stack(
            [positions, hashes.view(np.int64), np.full_like(positions, window)]
        )
        parts.append(part[:, sieve(hashes)] if sieve else part)
    fingerprints = np.hstack(parts)
    positions, hashes, window_sizes = fingerprints[:, np.argsort(fingerprints[0])]
    row_indices = words.owners[positions]
    context_starts = words.starts[
        np.maximum(
            positions - np.maximum(window_sizes - gram, 0), words.bounds[row_indices]
        )
    ]
    context_ends = words.ends[
        np.minimum(positions + window_sizes, words.bounds[row_indices + 1]) - 1
    ]

    def slice_text(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array(
            [
                words.data[start:end].decode(errors="replace")
                for start, end in zip(starts, ends)
            ],
            "string",
        )

    left = slice_text(context_starts, words.starts[positions])
    right = slice_text(words.starts[positions], context_ends)
    word_offsets = positions - words.bounds[row_indices]
    anchors = to_struct_array(
        fingerprint=hashes,
        window=window_sizes,
        position=word_offsets,
        before=left,
        onward=right,
    )
    return to_struct_array(
        n_words=words.counts, anchors=lists_by_row(row_indices, anchors, len(texts))
    )


def _find_hot_fingerprints(anchors: DataFrame, crowd: int) -> Lookup:
    """Return the fingerprints that occur in more than ``crowd`` distinct contexts."""
    counts = anchors.groupBy("fingerprint").agg(
        F.count_distinct(F.xxhash64("before", "onward")).alias("kinds")
    )
    return Lookup(counts.filter(F.col("kinds") > crowd))


def _with_join_key(anchors: DataFrame, hot_keys: Lookup) -> DataFrame:
    """Add the join ``key``, exploding each hot fingerprint into one row per covering window, keyed by its words."""
    if not hot_keys.count:
        return anchors.withColumn("key", F.col("fingerprint"))

    def build_window_key(offset: Column) -> Column:
        left = F.slice("before", 1, offset)
        right = F.slice("onward", 1, (F.col("window") - offset).cast("int"))
        key = F.xxhash64("fingerprint", left, right)
        return F.struct(key.alias("key"), left.alias("before"), right.alias("onward"))

    offsets = F.filter(
        F.sequence(F.lit(0), F.size("before")),
        lambda n: n + F.size("onward") >= F.col("window"),
    )
    default_keys = F.array(
        F.struct(F.col("fingerprint").alias("key"), "before", "onward")
    )
    keys = F.when(F.isnull("kinds"), default_keys).otherwise(
        F.transform(offsets, build_window_key)
    )
    return hot_keys.join(anchors, "fingerprint").select(
        *anchors.drop("before", "onward").columns, F.inline_outer(keys)
    )


def _build_bloom_filter(lookup: Lookup) -> BloomFilter:
    """Build a broadcast Bloom filter over the lookup's fingerprints and return its membership test."""
    num_cells = min(SIEVE_CELLS, 4 << lookup.count.bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_SHIFTS
    )
    cell_index = F.col("fingerprint").bitwiseAND(num_cells - 1).alias("cell")
    cell_masks = (
        lookup.rows.groupBy(cell_index)
        .agg(F.bit_or(F.expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_cells, np.int64)
    bitset[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_bitset = lookup.rows.sparkSession.sparkContext.broadcast(
        bitset.view(np.uint64)
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cell_bits = broadcast_bitset.value[hashes & (num_cells - 1)]
        return np.all(
            [cell_bits >> (hashes >> shift & 63) & 1 for shift in _BLOOM_SHIFTS], axis=0
        )

    return might_contain


def _extended(joined: DataFrame) -> DataFrame:
    """Extend matches in both directions. ``hit`` positions and ``item_ids`` are null unless a full window matches."""
    left_len = common_prefix_length(F.col("before"), F.col("item_before"))
    right_len = common_prefix_length(F.col("onward"), F.col("item_onward"))
    extended = joined.withColumns(
        {"start": F.col("position") - left_len, "end": F.col("position") + right_len}
    )
    is_hit = F.col("end") - F.col("start") >= F.col("needed")
    return extended.withColumns(
        {
            "hit": F.when(is_hit, F.sequence("start", F.col("end") - 1)),
            "item_ids": F.when(is_hit, F.col("item_ids")),
        }
    )


def _collect_array_union(array_column: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(array_column))))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda position, index: ~F.get(positions, index + step).eqNullSafe(
                position + step
            ),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: span(first, last + 1),
    )
