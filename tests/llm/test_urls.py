"""Tests for URL classification. All URLs are synthetic."""

import math
from collections import Counter, defaultdict

import pytest

from skyledger.llm import jobs
from skyledger.llm.urls import Rule, fit_url_model, classify_urls
from skyledger.operators.joins import BROADCAST_BYTES_CONF
from skyledger.sources.tables import create_literal_table
from tests.comparison import assert_same_rows, get_physical_plan, sample_data
from tests.llm.corpus import (
    make_random_text,
    run_packaged_sql,
    with_conflicting_columns,
)

ALLOWED_URLS = [
    f"https://{make_random_text(n, 1)}.edu/library/article/{n}" for n in range(60)
]
BLOCKED_URLS = [
    f"http://{make_random_text(n, 1)}.biz/casino-bonus?win={n}" for n in range(60, 120)
]


def make_pages_df(spark, urls):
    pages_df = create_literal_table(
        spark, list(enumerate(urls)), "page_id long, url string"
    )
    return with_conflicting_columns(
        pages_df, "key row gram host verdict p_allow log_ratio accepted"
    )


def reference_log_likelihood(examples, url, order, min_count):
    def extract_ngrams(text):
        padded = "\x02" * order + text.lower() + "\x03"
        return [
            ([padded[end - size : end] for size in range(order + 1)], padded[end])
            for end in range(order, len(padded))
        ]

    next_char_counts = defaultdict(Counter)
    for contexts, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    log_probs = []
    for contexts, character in extract_ngrams(url):
        prob = 1 / 256
        for counts in (
            next_char_counts[context]
            for context in contexts
            if next_char_counts[context].total() >= min_count
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_log_ratios_match_witten_bell_reference_with_broadcast_disabled(
    spark, settings
):
    settings({BROADCAST_BYTES_CONF: "0"})
    examples = [
        *((url, True) for url in ALLOWED_URLS * 2),
        *((url, False) for url in BLOCKED_URLS),
        (None, True),
        ("http://x", None),
    ]
    model = fit_url_model(
        create_literal_table(spark, examples, "url string, accepted boolean"),
        order=3,
        min_count=2,
    )
    urls = [ALLOWED_URLS[0], BLOCKED_URLS[0], "", "HTTP://😀.example/é\n"]
    expected = [
        reference_log_likelihood(ALLOWED_URLS, url, 3, 2)
        - reference_log_likelihood(BLOCKED_URLS, url, 3, 2)
        for url in urls
    ]
    assert [
        row.log_ratio
        for row in sorted(model.score(make_pages_df(spark, urls)).collect())
    ] == pytest.approx(expected)


def test_unmatched_urls_are_classified_by_model_trained_on_rule_matches(spark):
    unmatched_urls = [
        "https://town.info/library/article/77",
        "http://town.info/casino-bonus?win=77",
    ]
    allowlisted_url = "http://odd.edu/casino-bonus?win=1"
    classified_df = classify_urls(
        make_pages_df(
            spark, [*unmatched_urls, allowlisted_url, *ALLOWED_URLS, *BLOCKED_URLS]
        ),
        [Rule("allow", "edu"), Rule("block", "biz")],
    )
    library_row, casino_row, allowlisted_row = sorted(classified_df.collect())[:3]
    assert [row.rule for row in (library_row, casino_row, allowlisted_row)] == [
        None,
        None,
        "edu/",
    ]
    assert [row.verdict for row in (library_row, casino_row, allowlisted_row)] == [
        "allow",
        "block",
        "allow",
    ]
    assert library_row.p_allow > 0.9 and casino_row.p_allow < 0.1


def test_parses_edge_case_urls_and_matches_rules(spark):
    long_path = "/en/" + "x" * 200_000
    expected = {
        None: ("", "", None),
        "": ("", "", None),
        "example.net/en/": ("", "", None),
        "http://a.net": ("a.net", "", None),
        "http://a.net?x=/": ("a.net", "", None),
        "http://planet/": ("planet", "/", None),
        "x://NET/": ("net", "/", "net/"),
        "http://Ä.Example.NET/en/a://b#/c": (
            "Ä.example.net",
            "/en/a://b",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        f"http://example.net{long_path}": ("example.net", long_path, "example.net/en/"),
    }
    rows = classify_urls(
        make_pages_df(spark, [*expected] * 2), [Rule("allow", "net"), *jobs.URL_RULES]
    ).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    )
    assert {row.verdict for row in rows if row.rule == "net/"} == {"block"}
    assert all(
        0 <= row.p_allow <= 1 and row.verdict in ("allow", "block") for row in rows
    )


def test_empty_training_data_gives_uniform_probability(spark):
    model = fit_url_model(
        create_literal_table(spark, [], "url string, accepted boolean")
    )
    assert [
        row.p_allow
        for row in model.score(make_pages_df(spark, ALLOWED_URLS[:1])).collect()
    ] == [0.5]
    assert model.score(make_pages_df(spark, [])).collect() == []


def test_url_verdicts_match_reference_sql_on_sample_data(spark):
    data = sample_data("sf0.01")
    verdicts_df = jobs.url_verdicts(spark, data)
    expected = run_packaged_sql("url_rule_matches", data)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    assert "Python" not in get_physical_plan(verdicts_df)
