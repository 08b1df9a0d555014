import random

import pytest

from skyledger.llm import decontamination, jobs
from skyledger.llm.decontamination import drop_contaminated, find_contamination
from skyledger.operators.joins import BROADCAST_BYTES_CONF
from skyledger.sources.tables import create_literal_table
from tests.comparison import assert_same_rows, sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_words,
    make_random_text,
    run_packaged_sql,
    with_conflicting_columns,
)


def reference_overlap(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(plain_words, items)):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        sorted(matched_positions),
    )


def assert_matches_reference(spark, texts, items, **options):
    documents_df = with_conflicting_columns(
        make_documents(spark, texts),
        "n_words hit found window fingerprint item_id document",
    )
    benchmark_df = with_conflicting_columns(
        make_documents(spark, items, "item_id"), "doc_id needed position"
    )
    rows = sorted(find_contamination(documents_df, benchmark_df, **options).collect())
    actual = [
        (*row[1:4], [position for span in row.spans for position in range(*span)])
        for row in rows
    ]
    assert actual == [reference_overlap(text, items) for text in texts]


def test_sample_overlap_matches_sql(spark):
    data_dir = sample_data("sf0.001")
    assert_same_rows(
        jobs.benchmark_overlap(spark, data_dir),
        run_packaged_sql("benchmark_overlap", data_dir),
    )


@pytest.mark.parametrize(
    ("gram", "crowd"), [(1, 8), (1, 1000), (5, 0), (5, 8), (12, 0), (12, 8)]
)
def test_handles_ties_and_near_misses_with_two_word_vocabulary(spark, gram, crowd):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    items = [" ".join(rng.choices("ab", k=size)) for size in (4, 7, 9, 10, 11, 25)]
    assert_matches_reference(spark, texts, items, gram=gram, crowd=crowd)


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_phrase_shared_by_all_items_does_not_cause_join_explosion(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({BROADCAST_BYTES_CONF: broadcast_bytes})
    joined_dfs = []
    original_extended = decontamination._extended
    monkeypatch.setattr(
        decontamination,
        "_extended",
        lambda df: joined_dfs.append(df) or original_extended(df),
    )
    phrase = make_random_text(0, 14).split()
    items = [
        f"{make_random_text(seed, 3)} {' '.join(phrase)} {make_random_text(seed + 500, 3)}"
        for seed in range(1, 301)
    ]
    texts = [
        f"{make_random_text(900 + size, 4)} {' '.join(phrase[:size])} {make_random_text(950 + size, 4)}"
        for size in range(15)
    ]
    texts += [None, items[7], " ".join(items[9].split()[10:])]
    assert_matches_reference(spark, texts, items)
    assert joined_dfs[0].count() < 30 * len(texts)


def test_match_requires_ten_consecutive_words_in_one_document(spark):
    item_words = make_random_text(0, 30).split()
    texts = [
        " ".join(part)
        for part in (
            item_words[:9],
            item_words[9:15],
            item_words[15:24],
            item_words[20:],
            item_words[:10] + ["x"] + item_words[11:],
        )
    ]
    assert_matches_reference(spark, texts, [" ".join(item_words)])


def test_handles_edge_case_and_long_texts_in_documents_and_benchmark(spark):
    item = make_random_text(0, 12)
    assert_matches_reference(
        spark,
        [
            *EDGE_CASE_TEXTS,
            f"{make_random_text(1, 60_000)} {item.upper().replace(' ', ', ')}",
        ],
        [*EDGE_CASE_TEXTS, item, item],
    )


def test_benchmark_too_large_to_broadcast_or_prefilter_matches_reference(
    spark, settings, monkeypatch
):
    settings({BROADCAST_BYTES_CONF: "0"})
    monkeypatch.setattr(decontamination, "SIEVE_CELLS", 1)
    items = [make_random_text(seed, 40) for seed in range(20)]
    assert_matches_reference(
        spark,
        [
            None,
            make_random_text(99, 200),
            *(f"{make_random_text(50, 9)} {item[30:]}" for item in items),
        ],
        items,
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    documents_df = create_literal_table(
        spark,
        [(1, "a b"), (1, "a b"), (1, "c"), (None, "b a b")],
        "doc_id long, text string",
    )
    benchmark_df = create_literal_table(
        spark, [(None, "a b"), (7, "b"), (7, "b")], "item_id long, text string"
    )
    actual = {
        (*row[:3], *row.item_ids)
        for row in find_contamination(documents_df, benchmark_df).collect()
    }
    assert actual == {(1, 2, 2, 7), (1, 1, 0), (None, 3, 3, 7)}


def test_handles_empty_inputs(spark):
    documents_df = make_documents(spark, ["a b", "c"])
    benchmark_df = make_documents(spark, ["a"], "item_id")
    assert drop_contaminated(documents_df, benchmark_df).collect() == [(1, "c")]
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 2
    assert drop_contaminated(documents_df.limit(0), benchmark_df).collect() == []
