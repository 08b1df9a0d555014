import math

import numpy as np
import pytest

from skyledger.llm import embedding_dedup, jobs
from skyledger.llm.cross_polytope import (
    CrossPolytopeLSH,
    hadamard_transform,
    normalize_vectors,
)
from skyledger.llm.tables import read_corpus_table
from skyledger.operators.joins import BROADCAST_BYTES_CONF
from skyledger.sources.tables import create_literal_table
from tests.comparison import sample_data
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = normalize_vectors(vectors)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_duplicate_groups(spark, rows, **options):
    embeddings_df = with_conflicting_columns(
        create_literal_table(spark, rows, SCHEMA), "id vector space cell n_links count"
    )
    return {
        row[0]: row[1:]
        for row in embedding_dedup.find_near_duplicate_vectors(
            embeddings_df, **options
        ).collect()
    }


def reference_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return {
        vec_id: (n_matches - 1, roots[vec_id])
        for vec_id, n_matches in zip(ids, adjacency.sum(axis=1))
    }


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == expected


@pytest.mark.parametrize(
    ("vector_count", "dimension"), [(1000, 64), (1000, 300), (10**10, 64)]
)
def test_lsh_recall_at_threshold_holds_across_sizes(vector_count, dimension):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeLSH.tuned(vector_count, 0.93, recall=0.99)
    vectors = rng.normal(size=(400, dimension))
    buckets = lsh.buckets(normalize_vectors(vectors))
    neighbor_buckets = lsh.buckets(make_vectors_at_cosine(vectors, 0.93, rng))
    assert (
        (buckets == neighbor_buckets[:, :, :1])
        | (neighbor_buckets == buckets[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.97
    assert not (buckets[1:] == buckets[:-1, :, :1]).any()


@pytest.mark.parametrize(
    ("block_rows", "broadcast_bytes"), [(256, "1000000"), (8, "0")]
)
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, settings, block_rows, broadcast_bytes
):
    settings({BROADCAST_BYTES_CONF: broadcast_bytes})
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(60, 64))
    centroid = rng.normal(size=(1, 64))
    chain = [rng.normal(size=(1, 64))]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    clusters = [
        make_vectors_at_cosine(centroid.repeat(size, 0), cosine, rng)
        for size, cosine in ((40, 1), (300, 0.997), (150, 0.97))
    ]
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors, 0.931, rng),
            make_vectors_at_cosine(base_vectors, 0.929, rng),
            *chain,
            *clusters,
        ]
    )
    rows = [
        (int(vec_id), vector.tolist(), int(vec_id % 20 == 0))
        for vec_id, vector in zip(rng.permutation(999), vectors)
    ]
    assert collect_duplicate_groups(
        spark, rows, block_rows=block_rows
    ) == reference_groups(rows)


def test_large_duplicate_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        embedding_dedup, "_verify", lambda batches, threshold: iter(list(batches)[:0])
    )
    rows = [
        (vec_id, [1.0 + vec_id, 2.0 + 2 * vec_id, 0.5 + vec_id / 2], 0)
        for vec_id in range(3000)
    ]
    assert collect_duplicate_groups(spark, rows) == dict.fromkeys(
        range(3000), (2999, 0)
    )


def test_bucket_key_collisions_do_not_link_across_labels_or_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_key_bits", lambda vector_count, hashing: 1)
    duplicates = [(vec_id, [1.0, 2.0], vec_id // 20) for vec_id in range(40)]
    singletons = [
        (40, [1.0, 2.0], 2),
        (41, [1.0, 2.0, 0.0], 0),
        (42, [2.0, -1.0], 0),
        (43, [-2.0, 1.0], 0),
    ]
    expected = {row[0]: (19, row[2] * 20) for row in duplicates} | {
        row[0]: (0, row[0]) for row in singletons
    }
    assert (
        collect_duplicate_groups(spark, duplicates + singletons, block_rows=8)
        == expected
    )


def test_invalid_vectors_remain_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    singletons = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)),
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    singletons += [
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
        (24, [-1.0, -1.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    extreme_norm_rows = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    high_dim_rows = [(40, [1.0] * 3000, 1), (41, [2.0] * 3000, 1)]
    expected = {row[0]: (0, row[0]) for row in singletons} | {
        30: (1, 30),
        31: (1, 30),
        40: (1, 40),
        41: (1, 40),
    }
    assert (
        collect_duplicate_groups(spark, singletons + extreme_norm_rows + high_dim_rows)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == {}


def test_sample_groups_match_brute_force(spark):
    data_dir = sample_data("sf0.01")
    expected = reference_groups(
        read_corpus_table(spark, data_dir, "embeddings").collect()
    )
    rows = jobs.embedding_groups(spark, data_dir).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in rows} == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
