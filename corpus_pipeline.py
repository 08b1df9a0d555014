"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe,
    decontamination,
    jobs,
    secret_scan,
    simhash,
    toxicity,
)
from skyledger.llm.expressions import null_to_empty
from skyledger.llm.tables import read_corpus_table
from skyledger.sources.filesystem import Folder
from skyledger.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Texts with no words are kept."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ID in each cluster.

    Fingerprints within a Hamming distance of 4 are linked. Blank and null texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Texts with no words are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for those rows. Other rows are unchanged."""
    return secret_scan.redact_secrets(
        docs, jobs.train_starter_forest(docs), length_column="n_chars"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips byte for byte. Null text yields no tokens."""
    encoded_df = byte_bpe.encode_texts(
        docs, jobs.resolve_tokenizer_file(jobs.ENCODING_RANKS), with_decoded=True
    )
    is_lossless = F.col("decoded") == null_to_empty("text").cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, each reading the previous stage's Parquet output.

    Output is written under ``output_dir``, which defaults to a new path in the shared scratch directory. It must
    not already contain stage output unless ``resume`` is set, in which case existing output is reused up to the
    first incomplete stage. Nothing is overwritten: a partially written stage is retried in ``<name>-2``, and so on.
    """
    folder = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    skip_stage = resume
    for name, stage in STAGES:
        stage_dir = _find_complete_attempt(folder, name) if resume else name
        skip_stage = skip_stage and folder.exists(f"{stage_dir}/_SUCCESS")
        if not skip_stage:
            stage(spark, docs, sf_dir).write.parquet(f"{folder.uri}/{stage_dir}")
        docs = spark.read.parquet(f"{folder.uri}/{stage_dir}")
    return docs


def _find_complete_attempt(folder: Folder, name: str) -> str:
    """Return the stage's first attempt directory that either has a ``_SUCCESS`` marker or does not exist yet."""
    attempt_dirs = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
    return next(
        path
        for path in attempt_dirs
        if folder.exists(f"{path}/_SUCCESS") or not folder.exists(path)
    )
