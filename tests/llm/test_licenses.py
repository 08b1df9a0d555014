import random

import pytest

from skyledger.llm import jobs
from skyledger.llm.licenses import Template, find_licenses, read_templates
from skyledger.sources.tables import create_literal_table
from tests.comparison import assert_same_rows, get_physical_plan, sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_words,
    make_random_text,
    run_packaged_sql,
    with_conflicting_columns,
)

TEMPLATES = read_templates()
MIT_NOTICE = next(template for template in TEMPLATES if template.name == "mit notice")


def collect_licenses(spark, texts, templates=TEMPLATES):
    documents_df = with_conflicting_columns(
        make_documents(spark, texts),
        "words n_words template hash position matches document",
    )
    return sorted(find_licenses(documents_df, templates).collect())


def test_sample_labels_match_sql_in_single_scan_without_python_udfs(spark):
    data_dir = sample_data("sf0.01")
    labels_df = jobs.license_labels(spark, data_dir)
    expected = run_packaged_sql("license_phrase_places", data_dir)
    assert (
        "Python" not in get_physical_plan(labels_df)
        and get_physical_plan(labels_df).count("documents.parquet") == 1
    )
    assert_same_rows(labels_df.select(expected.column_names), expected)
    rows = labels_df.collect()
    assert {"apache", "mit", "cc-by,cc-by-nc"} <= {row.labels for row in rows}
    assert all(
        row.score == bool(row.labels) and row.base_labels in row.labels for row in rows
    )


def test_finds_all_exact_phrase_matches_including_overlaps(spark):
    rng = random.Random(0)
    phrases = ["a", "a a", "a b a", "a b a b", "b b a b b a b"]
    word_lists = [rng.choices("ab", k=rng.randrange(60)) for _ in range(40)]
    rows = collect_licenses(
        spark,
        map(" ".join, word_lists),
        [Template(phrase, "label", phrase) for phrase in phrases],
    )
    for words, row in zip(word_lists, rows, strict=True):
        spans = (
            (start, end)
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        )
        assert [match[:2] for match in row.matches] == [
            span for span in spans if " ".join(words[slice(*span)]) in phrases
        ]


def test_notice_with_insertions_and_deletions_yields_single_match(spark):
    # Deliberately alter the notice to exercise fuzzy matching.
    words = plain_words(MIT_NOTICE.text)
    edited = [*words[:15], "very", "kindly", *words[15:30], *words[33:]]
    reordered = [*words[34:], *words[17:34], *words[:17]]
    texts = [
        f"{make_random_text(0, 7)} {' '.join(variant)}"
        for variant in (edited, words * 2, words[:20], reordered)
    ]
    actual = [
        [(match.start, match.end, match.similarity) for match in row.matches]
        for row in collect_licenses(spark, texts, [MIT_NOTICE])
    ]
    n_words = len(words)
    assert actual == [
        [(7, 6 + n_words, (n_words - 3) / n_words)],
        [(7, 7 + n_words, 1), (7 + n_words, 7 + 2 * n_words, 1)],
        [],
        [],
    ]


def test_handles_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "general public licenses",
        f"{make_random_text(1, 100_000)} (CC-BY)",
    ]
    rows = collect_licenses(spark, texts)
    assert [row.n_words for row in rows] == [len(plain_words(text)) for text in texts]
    assert [match[:4] for row in rows for match in row.matches] == [
        (100_000, 100_002, "cc by", "cc-by")
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    documents_df = create_literal_table(
        spark,
        [(1, "cc by"), (1, "cc by"), (None, "x"), (None, "cc by cc by")],
        "doc_id long, text string",
    )
    rows = (
        find_licenses(documents_df, TEMPLATES)
        .selectExpr("n_words", "doc_id", "size(matches)")
        .collect()
    )
    assert sorted(rows) == [(1, None, 0), (2, 1, 1), (4, None, 2)]
    assert collect_licenses(spark, []) == []


def test_rejects_template_without_words():
    with pytest.raises(ValueError, match="needs words"):
        Template("dashes", "label", "---")
