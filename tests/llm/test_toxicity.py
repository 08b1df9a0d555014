"""Tests for toxicity scoring and span tagging. All insults are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from skyledger.llm import jobs, toxicity
from skyledger.llm.crf import ForwardBackward
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import create_literal_table
from tests.comparison import sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    count_shuffles,
    with_conflicting_columns,
)

INSULTS = ["zwurbel", "quäxling", "fizzwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = make_random_text(seed, 60).split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        make_toxic_text(i) if i % 5 == 0 else make_random_text(i, 60)
        for i in range(300)
    ]
    near_duplicates = [f"{texts[0]} copy{i}" for i in range(30)]
    labels = [(i, int(i % 5 == 0 or i >= 300)) for i in range(330)]
    edge_case_labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        *((330 + i, 0) for i in range(len(EDGE_CASE_TEXTS))),
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, [*texts, *near_duplicates, *EDGE_CASE_TEXTS]),
        "id toxic words draw",
    )
    return documents_df, create_literal_table(
        spark, labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_toxicity(*labelled)


@pytest.mark.parametrize("length", [1, 2, 3, 8, 9])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = 3 * rng.normal(size=length)
    transitions = rng.normal(size=(2, 2))
    start_mask = np.isin(np.arange(length), [0, 4, 5])
    tag_weights = np.zeros(length)
    transition_weights = np.zeros((2, 2))
    total_weight = 0.0
    for tags in product((0, 1), repeat=length):
        tag_pairs = [
            pair
            for pair, is_start in zip(pairwise(tags), start_mask[1:])
            if not is_start
        ]
        weight = np.exp(scores @ tags + sum(transitions[pair] for pair in tag_pairs))
        tag_weights = tag_weights + weight * np.array(tags)
        total_weight = total_weight + weight
        for pair in tag_pairs:
            transition_weights[pair] += weight
    forward_backward = ForwardBackward(scores, transitions, start_mask)
    assert forward_backward.tags() == pytest.approx(tag_weights / total_weight)
    assert forward_backward.transitions() == pytest.approx(
        transition_weights / total_weight
    )


def test_drop_toxic_filters_unseen_documents_without_shuffle(spark, model):
    texts = [
        make_toxic_text(i) if i % 2 else make_random_text(i, 60)
        for i in range(1000, 1100)
    ]
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "toxicity row toxic_spans"
    )
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.collect() == documents_df.filter("doc_id % 2 = 0").collect()
    assert count_shuffles(filtered_df) == 0


def test_toxic_spans_are_exact_character_offsets_of_insults(spark, model):
    texts = [
        "İß 😀 “QUÄXLING”, fine. Zwurbel fizzwit",
        "fizzwit",
        make_toxic_text(0),
        f"{make_random_text(7, 80_000)} zwurbel",
    ]
    scored_rows = toxicity.score_toxicity(make_documents(spark, texts), model).collect()
    span_texts = [
        [row.text[start:end] for start, end, _ in row.toxic_spans]
        for row in scored_rows
    ]
    assert span_texts[:2] == [["QUÄXLING", "Zwurbel fizzwit"], ["fizzwit"]]
    assert " ".join(span_texts[2]).split() == [
        word for word in texts[2].split() if word in INSULTS
    ]
    assert span_texts[3] == ["zwurbel"]


def test_edge_case_texts_are_non_toxic_and_texts_without_words_score_zero(spark, model):
    scores = [
        row.toxicity
        for row in toxicity.score_toxicity(
            make_documents(spark, EDGE_CASE_TEXTS * 2), model
        ).collect()
    ]
    assert scores[:3] == [0, 0, 0] and len(scores) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= score < 0.5 for score in scores)


def test_model_is_independent_of_partitioning(labelled, model):
    assert toxicity.fit_toxicity(
        *(df.repartition(5) for df in labelled)
    ).curve == pytest.approx(model.curve)


def test_tagger_learns_context_from_word_labels(spark):
    toxic_rows = [
        ([*make_random_text(n, 3).split(), "You", "pig!"], [False] * 4 + [True])
        for n in range(300)
    ]
    benign_rows = [
        ([*make_random_text(n, 3).split(), "guinea", "pig"], [False] * 5)
        for n in range(300, 600)
    ]
    edge_case_rows = [(None, None), ([], []), (["a"], []), ([None, "?"], [True, None])]
    tagger = toxicity.fit_tagger(
        create_literal_table(
            spark,
            toxic_rows + benign_rows + edge_case_rows,
            "words array<string>, tags array<boolean>",
        )
    )
    documents_df = make_documents(spark, ["oh you pig", "my guinea pig"])
    scored_rows = toxicity.score_toxicity(
        documents_df, toxicity.ToxicityModel(tagger, (0, 0, 0, 0))
    ).collect()
    assert [[span[:2] for span in row.toxic_spans] for row in scored_rows] == [
        [(7, 10)],
        [],
    ]


def test_empty_training_data_or_input_flags_nothing(spark, model):
    empty_model = toxicity.fit_toxicity(
        make_documents(spark, []), create_literal_table(spark, [], LABELS_SCHEMA)
    )
    assert (
        toxicity.drop_toxic(
            make_documents(spark, [make_toxic_text(1)]), empty_model
        ).count()
        == 1
    )
    assert toxicity.score_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_precision_and_recall_meet_threshold(spark):
    data = sample_data("sf0.1")
    held_out_df = (
        jobs.toxicity_scores(spark, data)
        .filter("held_out")
        .join(read_corpus_table(spark, data, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * predicted_positives
        and true_positives >= 0.9 * actual_positives
    )
