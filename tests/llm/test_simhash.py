import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from skyledger.llm import jobs, simhash
from skyledger.llm.spanning import find_component_roots
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import create_literal_table
from tests.comparison import sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    count_shuffles,
    reference_connected_components,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_groups(fingerprints):
    similar_pairs = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
    )
    return reference_connected_components(fingerprints, similar_pairs)


@pytest.mark.parametrize("radius", range(5))
def test_any_bit_flips_within_radius_are_excluded_by_some_mask(radius):
    flip_patterns = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    for seed in range(3):
        masks = simhash.covering_masks(radius, seed)
        assert np.any(
            [flip_patterns & np.uint64(mask) == 0 for mask in masks], axis=0
        ).all()
        assert min(mask.bit_count() for mask in masks) >= 32


def test_spanning_forest_preserves_connected_components():
    src, dst = np.random.default_rng(0).integers(300, size=(2, 220))
    assert dict(
        enumerate(find_component_roots(300, src, dst))
    ) == reference_connected_components(range(300), zip(src, dst))


def test_sample_groups_match_brute_force(spark):
    data_dir = sample_data("sf0.01")
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read_corpus_table(spark, data_dir, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_groups(fingerprints).items()
    ]
    assert sorted(map(tuple, jobs.simhash_groups(spark, data_dir).collect())) == sorted(
        expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(1)
    # Fingerprints that differ only in bits outside the first mask share a bucket in the first hash table.
    ignored_bits = [
        1 << bit for bit in range(63) if not simhash.covering_masks(4)[0] >> bit & 1
    ]
    base_fingerprints = [sum(rng.sample(ignored_bits, 12)) for _ in range(400)]
    fingerprints = {
        base ^ sum(rng.sample(ignored_bits, n_flips))
        for base in base_fingerprints
        for n_flips in (0, 4, 5)
    }
    fingerprints_df = create_literal_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.find_fingerprint_links(
        fingerprints_df, radius=4, bucket_limit=64
    ).collect()
    expected = reference_groups(dict(zip(fingerprints, fingerprints)))
    assert reference_connected_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_links_fingerprints_at_hamming_distance_four_but_not_five(spark):
    rows = [(0,), (0b1111,), (0b11111111,), (0b11111 << 40,), (-(1 << 63),)]
    edges = simhash.find_fingerprint_links(
        create_literal_table(spark, rows, "fingerprint long"), 4, 64
    ).collect()
    assert {node for edge in edges for node in edge} == {
        0,
        0b1111,
        0b11111111,
        -(1 << 63),
    }


def test_handles_edge_case_and_long_texts_with_conflicting_columns(spark):
    long_text = make_random_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A\x0bB  c\td e",
        long_text,
        long_text + " more",
        "x " * 70_000,
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "id fingerprint root component_id mask bucket"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    rows = simhash.find_near_duplicate_groups(documents_df).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == reference_groups(
        fingerprints
    )


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    text_a = make_random_text(1, 50)
    text_b = make_random_text(2, 50)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (3, text_b),
        (4, None),
        (5, ""),
        (None, text_b),
    ]
    documents_df = with_conflicting_columns(
        create_literal_table(spark, rows, "doc_id long, text string"),
        "id first rows row",
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "3",
        "4",
        "None",
    ]


def test_deduplication_does_not_shuffle_text(spark):
    assert (
        count_shuffles(
            simhash.drop_near_duplicates(
                read_corpus_table(spark, sample_data("sf0.001"), "documents")
            )
        )
        == 0
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).collect() == []
