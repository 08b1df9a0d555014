"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, SODA 2016).

Each bit position is assigned a non-zero vector of ``radius + 1`` bits. Each such vector ``v`` defines a hash
table, keyed by the positions whose vector has an odd overlap with ``v``. The positions in which two close
fingerprints differ span at most ``radius`` dimensions, so some ``v`` is orthogonal to all of them, and the
two collide in its table. There are no false negatives.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search. Oversized buckets are
split with another covering family, which preserves the guarantee, and each bucket emits a spanning forest
instead of all matching pairs.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.filtering import exclude_ids
from skyledger.llm.spanning import find_component_roots
from skyledger.llm.tasks import chunked_udf
from skyledger.operators.components import connected_components
from skyledger.operators.joins import Lookup, join_lookup, union_all
from skyledger.sources.workspace import materialize

BITS = 64
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_limit: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``bucket_limit`` caps the number of
    fingerprints compared pairwise; it affects performance but never the result.

    Null, empty and blank texts have fingerprint 0 and therefore form one group. Long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are linked normally but never supply a ``component_id``.
    Empty input produces empty output.
    """
    if shingle_words < 1 or radius < 0 or bucket_limit < 4 << radius:
        raise ValueError(
            "shingle_words must be positive, radius not negative, and bucket_limit 4 * 2**radius or more"
        )
    simhash_udf = chunked_udf(
        documents.sparkSession,
        partial(_fingerprints, shingle_words=shingle_words),
        "long",
    )
    hashed = materialize(
        documents.select(
            F.col(id_column).alias("id"), simhash_udf(text_column).alias("fingerprint")
        )
    )
    edges = find_fingerprint_links(hashed.select("fingerprint"), radius, bucket_limit)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    grouped = hashed.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    min_ids = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_lookup(grouped, min_ids, ["root"]).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, unchanged.

    Rows that share an id count as one document, so at most one is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(documents, id_column=id_column, **options).toDF(
        "id", "fingerprint", "first"
    )
    id_stats = (
        groups.dropna()
        .groupBy("id")
        .agg(F.max("first").alias("first"), F.count("*").alias("rows"))
    )
    duplicates = materialize(
        id_stats.filter((F.col("first") != F.col("id")) | (F.col("rows") > 1))
    )
    document_id = F.col("id").alias(id_column)
    unique_documents = exclude_ids(documents, duplicates.select(document_id))
    repeated_ids = duplicates.filter(F.col("first") == F.col("id")).select(document_id)
    if repeated_ids.isEmpty():
        return unique_documents
    rows = documents.join(repeated_ids, id_column, "left_semi").select(
        F.struct(documents["*"]).alias("row")
    )
    deduplicated = rows.groupBy(F.col("row")[id_column]).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_documents.union(deduplicated.select("row.*"))


def find_fingerprint_links(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within Hamming distance ``radius``."""
    pending = materialize(fingerprints.distinct()).withColumn(
        "mask", F.lit(0).cast("long")
    )
    small_buckets = []
    for depth in count():
        masks = F.array(
            *(F.lit(_to_signed(mask)) for mask in covering_masks(radius, seed=depth))
        )
        exploded = pending.select("*", F.explode(masks).alias("added"))
        mask = F.col("mask").bitwiseOR(F.col("added"))
        bucket = F.xxhash64(F.lit(depth), mask, mask.bitwiseAND(F.col("fingerprint")))
        bucketed = exploded.select(
            bucket.alias("bucket"), "fingerprint", mask.alias("mask")
        )
        if depth:
            bucketed = bucketed.distinct()
        oversized = Lookup(
            bucketed.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_limit)
            .select("bucket")
        )
        if not oversized.count:
            small_buckets.append(bucketed)
            break
        small_buckets.append(oversized.join(bucketed, "bucket", "left_anti"))
        pending = materialize(
            oversized.join(bucketed, "bucket", "left_semi").drop("bucket")
        )
    buckets = (
        union_all(small_buckets)
        .drop("mask")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_link_buckets, radius=radius), "one long, other long"
    )


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Generate masks with about half their bits set, such that any ``radius`` positions are all unset in some mask."""
    vectors = range(1, 2 << radius)
    rng = random.Random(seed)
    shuffled = rng.sample(vectors, len(vectors))
    positions = rng.sample(range(BITS), BITS)
    return [
        sum(
            ((shuffled[i % len(shuffled)] & vector).bit_count() & 1) << pos
            for i, pos in enumerate(positions)
        )
        for vector in vectors
    ]


def _to_signed(bits: int) -> int:
    return bits - (bits >> (BITS - 1) << BITS)


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return pa.array([_fingerprint(text, shingle_words) for text in encoded], pa.int64())


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash by bitwise majority vote over shingle hashes. Lowercasing and splitting are ASCII-only."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        root_indices = np.arange(len(distinct))
        for pairs in _find_close_pairs(buckets, fingerprints.view(np.uint64), radius):
            src, dst = root_indices[nodes[pairs]]
            if (src != dst).any():
                root_indices = find_component_roots(len(distinct), src, dst)[
                    root_indices
                ]
        roots = distinct[root_indices]
        yield pa.record_batch(
            {"one": distinct[roots != distinct], "other": roots[roots != distinct]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows so that no bucket is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_buckets
    yield buffer


def _find_close_pairs(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of same-bucket rows within ``radius`` bits, using one vectorized pass per row offset."""
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    rows, offset = np.arange(len(buckets)), 1
    while len(rows := rows[rows + offset < bucket_ends[rows]]):
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset]) <= radius
        ]
        yield np.stack([matches, matches + offset])
        offset += 1
