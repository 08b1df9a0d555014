"""Tests for the corpus pipeline. The toxic text and the credential are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import jobs
from skyledger.llm.secret_scan import REDACTED
from skyledger.llm.tables import SCHEMAS, read_corpus_table
from skyledger.sources.tables import create_literal_table
from skyledger.sources.workspace import materialize
from tests.builders import Stopped
from tests.comparison import sample_data
from tests.llm.corpus import make_random_text, vocabulary_file, with_conflicting_columns

FAKE_AWS_KEY = "AKIA" + "Q7ZW3JXK9VBD2MHT"


@pytest.fixture(scope="module")
def data():
    vocabulary_file(jobs.ENCODING_RANKS)
    return sample_data("sf0.01")


def test_each_stage_removes_only_targeted_content(spark, data):
    benchmark_text = read_corpus_table(spark, data, "benchmark").first().text
    long_text = make_random_text(1, 30_000)
    texts = {
        1: long_text,
        2: None,
        3: f"{make_random_text(3, 40)} {FAKE_AWS_KEY} {make_random_text(4, 5)}",
        4: f"{make_random_text(5, 40)} {benchmark_text}",
        5: f"{long_text} again",
        6: "",
        7: f"{make_random_text(6, 20)} idiot {make_random_text(7, 20)} moron {make_random_text(8, 20)} loser",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts.items(), (1, long_text)]
    ]
    documents_df = with_conflicting_columns(
        create_literal_table(spark, rows, SCHEMAS["documents"]),
        "toxicity row id redacted n_tokens",
    )
    expected_dtypes = documents_df.dtypes
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, data))
        assert documents_df.dtypes == expected_dtypes
        ids_per_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert ids_per_stage == [[1, 1, 2, 3, 4, 5, 6], [1, 2, 3, 4], [1, 2, 3], [1, 2, 3]]
    redacted_text = texts[3].replace(FAKE_AWS_KEY, REDACTED)
    actual = [
        (row.text, row.n_chars, row.redacted) for row in sorted(documents_df.collect())
    ]
    assert actual == [
        (long_text, None, "extra"),
        (None, None, "extra"),
        (redacted_text, len(redacted_text), "extra"),
    ]
    encoded_rows = sorted(corpus_pipeline.encode(spark, documents_df, data).collect())
    assert [(row.n_tokens > 0, row.lossless) for row in encoded_rows] == [
        (True, True),
        (False, True),
        (True, True),
    ]


def test_every_stage_handles_empty_input(spark, data):
    empty_df = create_literal_table(spark, [], SCHEMAS["documents"])
    assert all(
        stage(spark, empty_df, sample_data("sf0.001")).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_run_writes_output_for_every_stage(spark, data, tmp_path):
    encoded_df = corpus_pipeline.run(spark, data, str(tmp_path))
    n_filtered, n_deduplicated, n_decontaminated, n_redacted, n_encoded = (
        spark.read.parquet(str(tmp_path / name)).count()
        for name, _ in corpus_pipeline.STAGES
    )
    assert (
        read_corpus_table(spark, data, "documents").count()
        > n_filtered
        > n_deduplicated
        > n_decontaminated
        == n_redacted
        == n_encoded
    )
    assert encoded_df.agg(F.count_if("lossless")).first()[0] == n_encoded


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, data, tmp_path, monkeypatch
):
    input_counts = []

    def drop_one_row(spark, documents_df, sf_dir):
        input_counts.append(documents_df.count())
        if len(input_counts) == 2:
            raise Stopped("second")
        return documents_df.limit(input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_one_row), ("second", drop_one_row), ("third", drop_one_row)],
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data, str(tmp_path))
    output_count = corpus_pipeline.run(spark, data, str(tmp_path), resume=True).count()
    assert [input_counts[0] - count for count in (*input_counts, output_count)] == [
        0,
        1,
        1,
        2,
        3,
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, data, str(tmp_path))


def test_resume_reruns_incomplete_stage_without_overwriting_partial_output(
    spark, data, tmp_path, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, df, sf_dir: calls.append(1) or df)],
    )
    # Simulate an interrupted write with a deliberately corrupt Parquet file.
    (tmp_path / "only").mkdir()
    (tmp_path / "only" / "part-0.parquet").write_text("cut off")
    counts = [
        corpus_pipeline.run(spark, data, str(tmp_path), resume=True).count()
        for _ in range(2)
    ]
    assert (
        counts == [read_corpus_table(spark, data, "documents").count()] * 2
        and len(calls) == 1
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["only", "only-2"]
    assert (tmp_path / "only" / "part-0.parquet").read_text() == "cut off"
