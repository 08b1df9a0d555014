"""Tests for secret scanning. All credentials are fake and randomly generated."""

import random
import string

import pytest
from pyspark.sql import functions as F

from skyledger.llm import jobs, secret_scan
from skyledger.llm.secret_examples import SCHEMA, generate_starter_findings
from skyledger.llm.secret_scan import REDACTED
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.tables import create_literal_table
from tests.comparison import get_physical_plan, sample_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    count_shuffles,
    with_conflicting_columns,
)

MIXED = string.ascii_letters + string.digits
HEX = "0123456789abcdef"


def make_random_string(alphabet, length, seed=0):
    return "".join(random.Random(seed + length).choices(alphabet, k=length))


SECRETS = [
    (
        "née 😀 {} end",
        "AKIA" + make_random_string(string.ascii_uppercase + string.digits, 16),
    ),
    ("use {} to log in", "ghp_" + make_random_string(MIXED, 36)),
    ('token = "{}"', make_random_string(HEX, 40)),
    (
        'API_KEY="{0}" and far from that name, once more {0}',
        make_random_string(HEX, 32).upper(),
    ),
    ("export SERVICE_ACCESS_TOKEN={}", make_random_string(HEX, 48)),
    ("password: {}\nnext line", make_random_string(MIXED + "!#$", 14)),
    ("postgres://admin:{}@db.example.com/weather", make_random_string(MIXED, 12)),
    (
        "amqp://relay:{}@queue.example.com/readings",
        f"{make_random_string(MIXED, 9)}={make_random_string(MIXED, 10)}",
    ),
    (
        "key:\n{}\nend",
        f"-----BEGIN RSA PRIVATE KEY-----\n{make_random_string(MIXED, 64)}\n{make_random_string(MIXED, 600)}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "before {} after",
        f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{make_random_string(HEX, 32)}\n\n"
        f"{make_random_string(MIXED, 600)}\n{make_random_string(MIXED, 6)}==\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "before {} after",
        "-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: made up (2.1)\n\n"
        f"{make_random_string(MIXED, 600)}\n={make_random_string(MIXED, 4)}\n-----END PGP PRIVATE KEY BLOCK-----",
    ),
    ('password    =    "{}"', make_random_string(MIXED, 11)),
    ("password:\t{}", make_random_string(MIXED, 12)),
    ("'password' => '{}',", make_random_string(MIXED, 13)),
    (r'"body": "\"password\": \"{}\""', make_random_string(MIXED, 14)),
    ("<Password>{}</Password>", make_random_string(MIXED, 11)),
    ("connect --password {} --user root", make_random_string(MIXED, 12)),
]
NON_SECRETS = [
    f"fixed in commit {make_random_string(HEX, 40)}",
    f"sha256: {make_random_string(HEX, 64)}",
    f"order {make_random_string(string.digits, 16)} was sent",
    'api_key = "your_api_key_here"',
    "token = ghp_" + "x" * 36,
    "class DefaultSessionManagerFactory2 extends",
    "password = settings.database_password",
    "<password>changeme_password</password>",
    "'provider'  =>  'database'",
]


@pytest.fixture(scope="module")
def forest(spark):
    return jobs.train_starter_forest(
        make_documents(spark, [make_random_text(0, 2000), *EDGE_CASE_TEXTS])
    )


def collect_secrets(spark, forest, texts):
    documents_df = with_conflicting_columns(
        make_documents(spark, texts),
        "source findings redacted row gaps scores x candidate",
    )
    return secret_scan.scan_secrets(documents_df, forest).collect()


def test_secrets_are_located_and_redacted(spark, forest):
    rows = collect_secrets(
        spark, forest, [template.format(secret) for template, secret in SECRETS]
    )
    assert [row.redacted for row in rows] == [
        template.format(REDACTED) for template, _ in SECRETS
    ]
    detected = [
        {
            row.text[finding.start : finding.end]
            for finding in row.findings
            if finding.is_secret
        }
        for row in rows
    ]
    assert detected == [{secret} for _, secret in SECRETS]


def test_non_secrets_are_candidates_but_not_redacted(spark, forest):
    rows = collect_secrets(spark, forest, NON_SECRETS)
    assert [row.redacted for row in rows] == NON_SECRETS
    assert all(len(row.findings) == 1 for row in rows)


def test_classifier_is_accurate_on_holdout_findings(spark, forest):
    holdout_df = generate_starter_findings(
        spark, forest.dictionary, count=1000, seed=1
    ).fillna("")
    is_correct = (
        F.expr(forest.score_sql("value", "before", "after", "path")) >= 0.5
    ) == F.col("is_secret")
    assert holdout_df.filter(is_correct).count() >= 960


def test_classifier_learns_path_features_from_custom_findings(spark):
    path_labels = [("tests/keys.py", False), ("prod.env", True), (None, None)]
    findings = [
        (path, "key=", make_random_string(MIXED, 30, seed), None, is_secret)
        for seed in range(40)
        for path, is_secret in path_labels
    ]
    forest = secret_scan.fit_secret_forest(
        create_literal_table(spark, findings, SCHEMA), trees=9, depth=4
    )
    documents_df = create_literal_table(
        spark,
        [
            (path, f"key={make_random_string(MIXED, 30, 99)}")
            for path, _ in path_labels[:2]
        ],
        "file string, text string",
    )
    redacted_rows = secret_scan.redact_secrets(
        documents_df, forest, path_column="file"
    ).collect()
    assert [REDACTED in row.text for row in redacted_rows] == [False, True]
    with pytest.raises(ValueError, match="labelled"):
        secret_scan.fit_secret_forest(
            create_literal_table(spark, findings[2:3], SCHEMA)
        )


def test_handles_edge_cases_long_texts_and_many_secrets(spark, forest):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 300_000,
        "=:" * 20_000,
        "x=1," * 250_000,
    ]
    template = make_random_text(1, 50_000) + " token={}" * 2000
    rows = collect_secrets(
        spark,
        forest,
        [
            *clean_texts,
            template.format(
                *(f"ghp_{make_random_string(MIXED, 36, seed)}" for seed in range(2000))
            ),
        ],
    )
    assert [row.redacted for row in rows] == [
        *clean_texts,
        template.format(*[REDACTED] * 2000),
    ]
    assert rows[0].findings == [] and rows[-1].findings[-1].end == len(rows[-1].text)
    assert collect_secrets(spark, forest, []) == []


def test_finds_all_sample_secrets_without_python_udfs_or_shuffle(spark):
    data_dir = sample_data("sf0.01")
    findings_df = jobs.secret_findings(spark, data_dir)
    expected_df = read_corpus_table(spark, data_dir, "documents").filter(
        F.col("text").rlike(r"AKIA\w{16}|(?i:token\W+[0-9a-f]{40})")
    )
    assert set(findings_df.filter("n_secrets > 0").select("doc_id").collect()) == set(
        expected_df.select("doc_id").collect()
    )
    assert count_shuffles(findings_df) == 0 and "Python" not in get_physical_plan(
        findings_df
    )
