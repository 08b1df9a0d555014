"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals.

The tagger is trained on passages with word-level labels. When only document-level labels are available, passages
are derived by weak supervision: cues (words and stems that occur in many distinct contexts in toxic documents and
rarely in clean ones) are tagged in the toxic documents. A logistic regression then maps a document's summed
marginals and length to its score.

Training uses samples with configurable size limits. Scoring reads every word of every text and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_no_pushdown
from skyledger.llm.crf import Crf, fit_crf
from skyledger.llm.expressions import null_to_empty
from skyledger.llm.segments import decode_strings
from skyledger.llm.tasks import (
    lists_by_row,
    cache_per_worker,
    chunked_udf,
    to_struct_array,
)
from skyledger.llm.word_arrays import Words
from skyledger.sources.workspace import materialize

_LETTERS = r"\p{L}\p{N}\p{M}"
_TAGGED_SCHEMA = "struct<evidence array<double>, spans array<struct<start long, end long, probability double>>>"
_NUM_EVIDENCE_FEATURES = 3
_PASSAGE_WORDS = 8
_PASSAGE_BYTES = 2048
_PASSAGE_BATCH_SIZE = 128
_STEM_LETTERS = (5, 7)
# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio required to select a cue.
_LEAST_LIFT, _LEAST_SURPRISE = 10, 8.5


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression intercept and weights applied to its evidence features."""

    tagger: Crf
    curve: tuple[float, ...]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] and the ``toxic_spans`` of words with a toxic probability of at least 0.5.

    Each span has zero-based ``start`` and ``end`` character offsets and the maximum ``probability`` of its words.
    Case and punctuation are ignored. Null texts and texts without words score 0; long texts are not truncated.
    Empty input returns an empty DataFrame.
    """
    tagged = _tag(documents, model.tagger, text_column)
    intercept, *weights = model.curve
    log_odds = sum(
        (weight * tagged["evidence"][index] for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    score = F.when(
        tagged["evidence"][_NUM_EVIDENCE_FEATURES - 1] > 0,
        (1 + F.tanh(log_odds / 2)) / 2,
    ).otherwise(0.0)
    return documents.withColumns({"toxicity": score, "toxic_spans": tagged["spans"]})


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that score below the threshold, with their columns unchanged."""
    packed = documents.select(
        F.struct(documents["*"]).alias("row"), F.col(text_column).alias("text")
    )
    return (
        score_toxicity(packed, model)
        .filter(F.col("toxicity") < threshold)
        .select("row.*")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_toxic: int = 3_000,
    max_clean: int = 12_000,
    max_cues: int = 2_000,
    max_passages: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as ``toxic`` (1) or clean (0).

    Uses at most ``max_toxic`` toxic and ``max_clean`` clean documents, sampled by id hash, and at most
    ``max_cues`` cues and ``max_passages`` passages. The result is independent of row order. Null labels are
    ignored, ids or texts with conflicting labels are treated as toxic, and texts are deduplicated. If there are no
    toxic training documents, the model scores nothing as toxic.
    """
    labels_by_id = labels.dropna(subset=[id_column, "toxic"]).groupBy(
        F.col(id_column).alias("id")
    )
    deduped_labels = materialize(
        labels_by_id.agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
    )
    toxic_labels = deduped_labels.filter("toxic")
    clean_labels = deduped_labels.filter("NOT toxic")
    label_sample = _deterministic_sample(toxic_labels, max_toxic).union(
        _deterministic_sample(clean_labels, max_clean)
    )
    texts = documents.select(
        F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    labelled_texts = (
        texts.join(F.broadcast(label_sample), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    train_df = materialize(labelled_texts)

    words = F.regexp_extract_all(F.lower("text"), F.lit(f"[{_LETTERS}]+"), 0)
    tokenized = train_df.select(
        F.xxhash64("text").alias("document"), "toxic", words.alias("words")
    )
    tagger = fit_tagger(
        _build_training_passages(
            tokenized, find_cues(tokenized, max_cues), max_passages
        ),
        max_passages,
    )
    examples = train_df.select(
        _tag(train_df, tagger, "text")["evidence"].alias("evidence"), "toxic"
    ).collect()
    return ToxicityModel(tagger, _fit_logistic_regression(sorted(examples)))


def fit_tagger(passages: DataFrame, max_passages: int = 40_000) -> Crf:
    """Train a CRF on at most ``max_passages`` rows of ``words`` and boolean ``tags``, skipping passages over 2 kB."""
    text = F.array_join("words", " ", "")
    valid_df = passages.filter(
        (F.size("words") == F.size("tags"))
        & F.octet_length(text).between(1, _PASSAGE_BYTES)
    )
    table = (
        _deterministic_sample(valid_df.select("words", "tags"), max_passages)
        .toArrow()
        .combine_chunks()
    )
    batches = []
    for batch in table.to_batches(_PASSAGE_BATCH_SIZE):
        # Tokenizing a labelled word may yield zero or more words. Each inherits the original's tag and passage.
        words = Words(_normalize_texts(batch["words"].flatten()))
        tags = (
            batch["tags"]
            .flatten()
            .fill_null(False)
            .to_numpy(zero_copy_only=False)[words.owners]
        )
        words.owners = np.repeat(np.arange(len(batch)), batch["words"].value_lengths())[
            words.owners
        ]
        batches.append((words, tags.astype(np.int64)))
    return fit_crf(batches)


def find_cues(documents: DataFrame, max_cues: int) -> list[str]:
    """Return the stems and whole words (marked by a trailing space) most associated with toxic documents.

    Expects ``document``, ``toxic`` and ``words`` columns. Each distinct word in a document counts towards its cues,
    but in toxic documents a cue counts only once per distinct preceding word. Otherwise every rare word in a toxic
    text with many near-duplicates would look like a cue.
    """
    num_toxic, num_clean = documents.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not num_toxic or not num_clean:
        return []
    padded = F.concat(F.array(F.lit("")), "words")
    bigrams = F.arrays_zip(padded.alias("previous"), F.col("words").alias("word"))
    toxic_bigrams = documents.filter("toxic").select("document", F.inline(bigrams))
    cues_df = toxic_bigrams.select(
        "*", F.explode(_candidate_cues(F.col("word"))).alias("cue")
    )
    neighbours = cues_df.groupBy("cue", "document", "word").agg(
        F.min(F.xxhash64("cue", "previous")).alias("neighbour")
    )
    toxic_counts = (
        neighbours.groupBy("cue")
        .agg(F.count_distinct("neighbour").alias("toxic"))
        .dropna()
    )

    cues = F.flatten(F.transform(F.array_distinct("words"), _candidate_cues))
    clean_counts = (
        documents.filter("NOT toxic")
        .select(F.explode(cues).alias("cue"))
        .groupBy("cue")
        .count()
    )

    toxic = F.col("toxic")
    clean = F.coalesce("count", F.lit(0))
    prior = num_toxic / (num_toxic + num_clean)
    total = toxic + clean
    llr = toxic * F.log(toxic / total / prior) + F.coalesce(
        clean * F.log(clean / total / (1 - prior)), F.lit(0.0)
    )
    is_cue = (toxic * num_clean >= _LEAST_LIFT * clean * num_toxic) & (
        llr >= _LEAST_SURPRISE
    )
    top_cues = (
        toxic_counts.join(clean_counts, "cue", "left")
        .filter(is_cue)
        .orderBy(llr.desc(), "cue")
        .limit(max_cues)
    )
    return [row.cue for row in top_cues.collect()]


def _candidate_cues(word: Column) -> Column:
    padded = F.concat(word, F.lit(" "))
    return F.array_distinct(
        F.array(padded, *(F.substring(padded, 1, length) for length in _STEM_LETTERS))
    )


def _build_training_passages(
    documents: DataFrame, cues: list[str], max_passages: int
) -> DataFrame:
    """Sample passages with a cue and clean passages without one, each up to half of ``max_passages``.

    Cue words are tagged as toxic only in toxic documents.
    """
    cues_sql = ", ".join(f"'{cue}'" for cue in ["", *cues])
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(_PASSAGE_WORDS)
    )
    chunk = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, _PASSAGE_WORDS))
    )
    chunks = documents.select("toxic", chunk.alias("words")).withColumn(
        "forms", F.transform("words", _candidate_cues)
    )
    cue_flags = F.expr(
        f"transform(forms, own -> exists(own, form -> form IN ({cues_sql})))"
    )
    flagged = with_column_no_pushdown(chunks, "cued", cue_flags).drop("forms")
    tagged = flagged.withColumn(
        "tags", F.transform("cued", lambda is_cue: is_cue & F.col("toxic"))
    )
    has_cue = F.array_contains("cued", True)
    cue_df = tagged.filter(has_cue)
    clean_df = tagged.filter(~has_cue & ~F.col("toxic"))
    return _deterministic_sample(cue_df, max_passages // 2).union(
        _deterministic_sample(clean_df, max_passages // 2)
    )


def _deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, independent of row order and partitioning."""
    return (
        df.withColumn("draw", F.xxhash64(*df.columns))
        .orderBy("draw")
        .limit(max_rows)
        .drop("draw")
    )


def _tag(df: DataFrame, tagger: Crf, text_column: str) -> Column:
    get_tagger = cache_per_worker(df.sparkSession, Crf, *astuple(tagger))
    return chunked_udf(
        df.sparkSession, lambda texts: _tag_texts(texts, get_tagger()), _TAGGED_SCHEMA
    )(text_column)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII non-word characters with spaces, preserving character offsets."""
    lowercased = pc.utf8_lower(pa.array(decode_strings(texts), pa.large_string()))
    return pc.replace_substring_regex(lowercased, rf"[^{_LETTERS}\x00-\x7F]", " ")


def _tag_texts(texts: pa.Array, tagger: Crf) -> pa.Array:
    """Return the evidence features and toxic spans of each text.

    The features are the log1p of a soft toxic word count, a confidence-weighted count and the total word count.
    """
    words = Words(_normalize_texts(texts))
    marginals = tagger.marginals(words)
    confidence = -np.log1p(-np.minimum(marginals, 1 - 1e-9))
    weighted_sums = [
        np.bincount(words.owners, weights * marginals, len(texts))
        for weights in (marginals, confidence)
    ]
    evidence = np.log1p(np.column_stack([*weighted_sums, words.counts]))

    toxic_idx = np.flatnonzero(marginals >= 0.5)
    span_starts = np.flatnonzero(
        np.diff(toxic_idx + words.owners[toxic_idx], prepend=-2) != 1
    )
    first_word = toxic_idx[span_starts]
    last_word = toxic_idx[np.roll(span_starts, -1) - 1]
    span_rows = words.owners[first_word]
    start, end = words.character_offsets(
        np.stack([words.starts[first_word], words.ends[last_word]]), span_rows
    )
    spans = to_struct_array(
        start=start,
        end=end,
        probability=np.maximum.reduceat(marginals[toxic_idx], span_starts),
    )
    row_idx = np.repeat(np.arange(len(texts)), _NUM_EVIDENCE_FEATURES)
    return to_struct_array(
        evidence=lists_by_row(row_idx, evidence.ravel(), len(texts)),
        spans=lists_by_row(span_rows, spans, len(texts)),
    )


def _fit_logistic_regression(
    examples: list[tuple[list[float], bool]], l2_penalty: float = 1.0
) -> tuple[float, ...]:
    """Fit a logistic regression with Newton's method, regularized towards a prior that predicts non-toxic."""
    features = np.array([[1.0, *evidence] for evidence, _ in examples]).reshape(
        -1, _NUM_EVIDENCE_FEATURES + 1
    )
    labels = np.array([label for _, label in examples], float)
    prior = np.array([-2.0, *[0.0] * _NUM_EVIDENCE_FEATURES])
    weights = prior
    for _ in range(100):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) - l2_penalty * (weights - prior)
        )
        weights = weights + step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
