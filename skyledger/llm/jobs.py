"""Jobs that apply the operators to a directory of tables. Each job reads its full table and reports on every row."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe,
    decontamination,
    embedding_dedup,
    licenses,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    urls,
)
from skyledger.llm.expressions import null_to_empty
from skyledger.llm.secret_examples import generate_starter_findings
from skyledger.llm.tables import read_corpus_table

# Reference SQL for some of these jobs, used by ``skyledger.crosscheck``.
SQL_FOLDER = Path(__file__).parent / "sql"
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
# Templates whose occurrences the license report counts; other templates add their label but are not counted.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    urls.Rule(urls.BLOCK, "net"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark overlaps, with a count and digest of the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_distinct_names(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(documents, labels.filter(~_is_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and mark its toxic spans. About 20% of ids are held out for model evaluation."""
    scored = toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
        "toxic_spans",
    )


def train_starter_forest(documents: DataFrame) -> secret_scan.SecretForest:
    """Train a forest on the starter findings, using the documents' most frequent words as its dictionary."""
    dictionary = secret_scan.get_common_words(documents)
    return secret_scan.fit_secret_forest(
        generate_starter_findings(documents.sparkSession, dictionary), dictionary
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets with their scores, and a digest of its redacted text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(documents, train_starter_forest(documents)).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding.is_secret))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's near-duplicates with the same label, and flag each group's smallest id as ``kept``."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes, and count occurrences of the base phrases."""
    matches = licenses.find_licenses(
        read_corpus_table(spark, data_dir, "documents"), licenses.read_templates()
    )
    return matches.withColumn(
        "base", F.filter("matches", lambda match: match.template.isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _join_distinct_names(F.col("base.label")).alias("base_labels"),
        _join_distinct_names(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[urls.Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page's URL using the matching rule, falling back to the character-level models."""
    classified = urls.classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of ``limit`` tokens."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        documents, resolve_tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes for comparison."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode_texts(
        documents,
        resolve_tokenizer_file(ENCODING_RANKS, tokenizer_dir),
        with_decoded=True,
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return Path(directory) / name


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _join_distinct_names(names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(names)), ",")
