"""Find near-duplicate embeddings with cross-polytope LSH and verify them by cosine similarity.

Vectors that share a bucket in the first hash table form a *cell*, stored in bounded-size blocks. Two cells are a
candidate pair if, in any table, a vector in one probes the bucket of a vector in the other. Candidates are
verified one block pair (*tile*) at a time, which yields per-vector link counts and a spanning forest without
emitting individual pairs. A group of near-duplicates occupies only a few cells, regardless of its size.

In an oversized cell, the vectors near the centroid are split into a separate cell, the *core*. When the triangle
inequality guarantees that all vectors in two cores are linked, their links are counted without any comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import array_sum, total, bind_once
from skyledger.llm.cross_polytope import CrossPolytopeLSH, normalize_vectors
from skyledger.llm.spanning import find_component_roots
from skyledger.llm.tasks import chunked_udf
from skyledger.operators.components import connected_components
from skyledger.operators.joins import Lookup, join_lookup
from skyledger.sources.workspace import materialize

# Maximum core radius, as a fraction of the largest angle at which two vectors are linked.
_CORE_RADIUS_RATIO = 0.4
# Safety margin on angle and cosine bounds, so that rounding error never decides a link.
_MARGIN = 1e-6
# Bucket keys are truncated so that about one in this many vectors has a spurious key collision.
_VECTORS_PER_COLLISION = 64
_VECTOR_BATCH_SIZE = 64
_TILE_BATCH_SIZE = 2000
_LINKS_SCHEMA = "id long, links long, partner long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.9995,
    block_rows: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` (the smallest id in its connected component) for each integer id.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is found with probability
    ``recall`` regardless of dataset size, and more similar pairs with higher probability. ``block_rows`` affects
    only performance, never the result.

    Rows with a null id or label have no links, nor do vectors that are null, empty, all zero or contain a null,
    infinity or NaN. Identical vectors are linked. Duplicate rows count once, and links are summed across distinct
    rows that share an id. Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and block_rows > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and block_rows be positive"
        )
    label = F.col(label_column) if label_column else F.lit(0)
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        label.alias("label"),
    )
    points = df.dropna().filter(_is_finite_nonzero(F.col("vector")))
    points = points.select(
        "id", "vector", F.xxhash64("label", F.size("vector")).alias("space")
    )
    max_space_size, vector_count = (
        points.groupBy("space").count().agg(F.max("count"), total("count")).first()
    )
    hashing = CrossPolytopeLSH.tuned(max_space_size or 0, threshold, recall)

    blocks = materialize(
        _build_blocks(points, hashing, math.acos(threshold), block_rows)
    )
    candidates = _candidate_cell_pairs(
        blocks, hashing, _key_bits(vector_count, hashing)
    )
    pairs = materialize(_flag_certain_pairs(candidates, blocks, math.acos(threshold)))
    links = materialize(
        _compare_blocks(pairs.filter("NOT certain"), blocks, threshold).union(
            _infer_links(pairs.filter("certain"), blocks)
        )
    )
    roots = connected_components(links.select("id", "partner"))

    combined = (
        df.select("id")
        .unionByName(links.select("id", "links"), allowMissingColumns=True)
        .unionByName(roots.withColumnRenamed("node", "id"), allowMissingColumns=True)
    )
    totals = combined.groupBy("id").agg(
        F.sum("links").alias("links"), F.min("root").alias("root")
    )
    return totals.select(
        F.col("id").alias(id_column),
        F.zeroifnull("links").alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def _normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return bind_once(
            divisor,
            lambda scale: F.transform(values, lambda value: F.try_divide(value, scale)),
        )

    scaled = divide(
        vector.cast("array<double>"),
        F.greatest(F.array_max(vector), -F.array_min(vector)),
    )
    return bind_once(
        scaled, lambda values: divide(values, F.sqrt(_dot(values, values)))
    )


def _dot(one: Column, other: Column) -> Column:
    return array_sum(F.zip_with(one, other, lambda x, y: x * y))


def _angle(one: Column, other: Column) -> Column:
    """Return the angle between two unit vectors, or null if either is null."""
    return bind_once(
        _dot(one, other),
        lambda cosine: F.when(cosine > 1, 0.0).otherwise(F.acos(cosine)),
    )


def _probe_buckets(df: DataFrame, hashing: CrossPolytopeLSH) -> Column:
    """Return the bucket keys to probe for ``vector``, flattened in table order."""
    return chunked_udf(
        df.sparkSession, partial(_hash_vectors, hashing=hashing), "array<long>"
    )("vector")


def _hash_vectors(vectors: pa.Array, hashing: CrossPolytopeLSH) -> pa.Array:
    buckets = np.empty((len(vectors), hashing.tables, hashing.probes), np.int64)
    for indices in _batch_indices_by_length(vectors):
        buckets[indices] = hashing.buckets(_to_unit_matrix(vectors.take(indices)))
    bucket_lists = pa.FixedSizeListArray.from_arrays(
        buckets.ravel(), hashing.tables * hashing.probes
    )
    return bucket_lists.cast(pa.list_(pa.int64()))


def _batch_indices_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield indices in small batches of equal-length vectors, so that each batch forms a matrix."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield from np.array_split(indices, math.ceil(len(indices) / _VECTOR_BATCH_SIZE))


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return normalize_vectors(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    )


def _build_blocks(
    points: DataFrame, hashing: CrossPolytopeLSH, max_angle: float, block_rows: int
) -> DataFrame:
    """Group vectors into ``members`` by ``cell`` and ``block``, adding ``centre`` and ``radius`` for core blocks."""
    primary_bucket = F.xxhash64(
        "space", _probe_buckets(points, replace(hashing, tables=1, probes=1))[0]
    )
    bucketed = materialize(points.withColumn("home", primary_bucket))
    hot_buckets = Lookup(
        bucketed.groupBy("home").count().filter(F.col("count") > block_rows)
    )
    mean = vector_to_array(
        Summarizer.mean(array_to_vector(_normalize(F.col("vector"))))
    )
    means = (
        hot_buckets.join(bucketed, "home", "inner")
        .groupBy("home", "count")
        .agg(mean.alias("mean"))
    )
    centroids = Lookup(
        means.select("home", "count", _normalize(F.col("mean")).alias("centre"))
    )

    distance = F.when(
        F.isnotnull("centre"), _angle(_normalize(F.col("vector")), F.col("centre"))
    )
    radius = bind_once(
        distance, lambda angle: F.when(angle <= _CORE_RADIUS_RATIO * max_angle, angle)
    )
    with_radius = centroids.join(bucketed, "home").withColumn("radius", radius)
    cell = F.xxhash64("home", F.isnull("radius")).alias("cell")
    block = F.coalesce(
        F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / block_rows)), F.lit(0)
    ).alias("block")
    return with_radius.groupBy(cell, block, "space").agg(
        F.collect_set(F.struct("id", "vector")).alias("members"),
        F.first(F.when(F.isnotnull("radius"), F.col("centre"))).alias("centre"),
        F.max("radius").alias("radius"),
    )


def _key_bits(vector_count: int, hashing: CrossPolytopeLSH) -> int:
    """Return the bucket key width in bits.

    Keys dominate the shuffle size, and their unused bits compress away. A collision only adds a candidate.
    """
    num_entries = vector_count * hashing.tables
    num_probes = hashing.tables * hashing.probes
    return min(63, (num_entries * num_probes * _VECTORS_PER_COLLISION).bit_length())


def _candidate_cell_pairs(
    blocks: DataFrame, hashing: CrossPolytopeLSH, key_bits: int
) -> DataFrame:
    """Return cell pairs that collide in a bucket (``one`` < ``other``), plus self-pairs for multi-vector cells."""
    is_singleton = ((F.size("members") == 1) & (F.col("block") == 0)).alias("alone")
    members = blocks.select("cell", "space", is_singleton, F.inline("members"))
    hashed = materialize(
        members.select(
            "cell", "space", "alone", _probe_buckets(members, hashing).alias("buckets")
        )
    )
    exploded = hashed.select("cell", "space", "alone", F.posexplode("buckets"))
    bucket = F.xxhash64("space", "col").bitwiseAND((1 << key_bits) - 1).alias("bucket")

    def deduplicate_probes(probes: DataFrame) -> DataFrame:
        # Duplicate probes only come from vectors that share a cell, so singletons skip the distinct() shuffle.
        singletons, shared = (
            probes.filter(condition).select("cell", bucket)
            for condition in ("alone", "NOT alone")
        )
        return singletons.union(shared.distinct())

    primary = deduplicate_probes(
        exploded.filter(F.col("pos") % hashing.probes == 0)
    ).withColumnRenamed("cell", "host")
    matches = (
        deduplicate_probes(exploded)
        .join(primary.hint("merge"), "bucket")
        .filter("cell != host")
    )
    shared_cells = (
        blocks.groupBy("cell")
        .agg(F.sum(F.size("members")).alias("size"))
        .filter("size > 1")
    )
    pairs = matches.select(F.least("cell", "host"), F.greatest("cell", "host")).union(
        shared_cells.select("cell", "cell")
    )
    return pairs.toDF("one", "other").distinct()


def _flag_certain_pairs(
    pairs: DataFrame, blocks: DataFrame, max_angle: float
) -> DataFrame:
    """Flag core pairs as ``certain`` if all their vectors are guaranteed to be within ``max_angle`` of each other."""
    core_stats = F.struct(
        F.first("space").alias("space"),
        F.first("centre").alias("centre"),
        F.max("radius").alias("radius"),
        F.sum(F.size("members")).alias("size"),
        F.min(F.array_min("members.id")).alias("lowest"),
    )
    cores = Lookup(
        blocks.filter(F.isnotnull("radius"))
        .groupBy("cell")
        .agg(core_stats.alias("core"))
    )
    for side in ("one", "other"):
        pairs = cores.join(
            pairs.withColumn("cell", F.col(side)), "cell"
        ).withColumnRenamed("core", f"{side}_core")
    left = F.col("one_core")
    right = F.col("other_core")
    upper_bound = _angle(left.centre, right.centre) + left.radius + right.radius
    is_certain = (left.space == right.space) & (upper_bound < max_angle - _MARGIN)
    return pairs.select(
        "one",
        "other",
        is_certain.eqNullSafe(True).alias("certain"),
        *(
            F.col(name).dropFields("centre").alias(name)
            for name in ("one_core", "other_core")
        ),
    )


def _infer_links(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Infer links for ``certain`` pairs: each vector is linked to every vector in the paired core except itself."""
    self_link = (F.col("one") == F.col("other")).cast("long")
    forward = pairs.select(
        "one", F.col("other_core.size") - self_link, "other_core.lowest"
    )
    reverse = pairs.filter("one != other").select(
        "other", "one_core.size", "one_core.lowest"
    )
    neighbors = forward.union(reverse).toDF("cell", "links", "partner")
    totals = neighbors.groupBy("cell").agg(
        F.sum("links").alias("links"), F.min("partner").alias("partner")
    )
    members = join_lookup(
        blocks.filter(F.isnotnull("radius")).select("cell", "members.id"),
        totals,
        ["cell"],
        "inner",
    )
    core_edges = pairs.select("one_core.lowest", F.lit(0), "other_core.lowest")
    return members.select(F.explode("id"), "links", "partner").union(core_edges)


def _compare_blocks(pairs: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Find links by comparing every block of one cell with every block of its paired cell."""
    for side in ("one", "other"):
        pairs = pairs.join(
            blocks.select("cell", "block").toDF(side, f"{side}_block"), side
        ).hint("rebalance")
    tiles = pairs.filter("one != other OR one_block <= other_block").select(
        "one", "one_block", "other", "other_block"
    )
    for side in ("one", "other"):
        prefixed_columns = (
            F.col(name).alias(f"{side}_{name}")
            for name in ("block", "space", "members")
        )
        tiles = tiles.join(
            blocks.select(F.col("cell").alias(side), *prefixed_columns),
            [side, f"{side}_block"],
        )
    same_block = F.expr("one = other AND one_block = other_block").alias("same")
    comparable = tiles.filter("one_space = other_space").select(
        "one_members", "other_members", same_block
    )
    return comparable.mapInArrow(partial(_verify, threshold=threshold), _LINKS_SCHEMA)


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify tiles, pre-aggregating each batch of results to one row per id within the task."""
    tiles = (
        tile
        for batch in batches
        for tile in zip(*_prefilter_tiles(batch, threshold).columns)
    )
    verified = (
        _verify_tile(left.values, right.values, same.as_py(), threshold)
        for left, right, same in tiles
    )
    while results := list(islice(verified, _TILE_BATCH_SIZE)):
        ids, links, tile_roots = np.hstack(results)
        unique_ids, nodes = np.unique(ids, return_inverse=True)
        roots = unique_ids[
            find_component_roots(
                len(unique_ids), nodes, np.searchsorted(unique_ids, tile_roots)
            )
        ]
        yield pa.record_batch(
            {
                "id": unique_ids,
                "links": np.bincount(nodes, links).astype(np.int64),
                "partner": roots,
            }
        )


def _prefilter_tiles(tiles: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Drop singleton pairs below the similarity threshold using a vectorized check.

    Most tiles are just two single vectors that collided by chance.
    """
    singletons = np.flatnonzero(
        np.maximum(tiles[0].value_lengths(), tiles[1].value_lengths()) == 1
    )
    left, right = (
        members.take(singletons).flatten().field("vector")
        for members in tiles.columns[:2]
    )
    keep_mask = np.ones(len(tiles), bool)
    for indices in _batch_indices_by_length(left):
        cosines = (
            _to_unit_matrix(left.take(indices)) * _to_unit_matrix(right.take(indices))
        ).sum(axis=1)
        keep_mask[singletons[indices]] = cosines >= threshold - _MARGIN
    return tiles.filter(keep_mask)


def _verify_tile(
    one: pa.StructArray, other: pa.StructArray, same_block: bool, threshold: float
) -> np.ndarray:
    """Compare two blocks and return the linked ids, their link counts and their component roots within the tile."""
    adjacency = (
        _to_unit_matrix(one.field("vector")) @ _to_unit_matrix(other.field("vector")).T
        >= threshold
    )
    left, right = np.nonzero(np.triu(adjacency, 1) if same_block else adjacency)
    ids = one.field("id").to_numpy()
    if not same_block:
        ids = np.append(ids, other.field("id").to_numpy())
        right = right + len(one)
    link_counts = np.bincount(np.append(left, right), minlength=len(ids))
    return np.stack(
        [ids, link_counts, ids[find_component_roots(len(ids), left, right)]]
    )[:, link_counts > 0]
