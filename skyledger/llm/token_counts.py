"""Count BPE tokens without materializing the token sequence.

Each word is initialized as a linked list with one symbol per byte (per character for SentencePiece). Adjacent pairs
are kept in a min-heap by merge rank; each step merges the lowest-ranked pair and pushes the two resulting pairs.
The token count is the initial symbol count minus the number of merges, in O(n log n) for a word of n symbols.

The tokenizer library is used only for normalization and pre-tokenization, so Unicode handling matches training
exactly. Each worker caches token counts per word. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.segments import CHUNK, split_segments, decode_strings
from skyledger.llm.tasks import cache_per_worker, chunked_udf

REMEMBERED_WORDS = 600_000
_MAX_CACHED_LENGTH = 48
_PROBE_TEXT = "It's 1234.\n\n  Two  words,\tand more!\r\n"
# SentencePiece encodes a space as this marker, which is attached to the following word.
_MARKED_WORD = re.compile("▁*+[^▁]+|▁+")


def count_tokens(
    documents: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column using a ``tokenizers`` JSON file or a SentencePiece ``.model`` file.

    No special tokens are added and no truncation is applied. A special token that appears in the text counts as one
    token with ``tokenizers`` and as ordinary text with SentencePiece. Null and empty texts have zero tokens. Ties in
    merge rank go to the leftmost pair. Empty input returns an empty DataFrame. Raises ``ValueError`` if the
    tokenizer is not plain BPE or cannot encode every byte.
    """
    path = Path(tokenizer_file)
    if path.suffix == ".model":
        counter_factory = piece_counter
        definition = path.read_bytes()
        _validate_sentencepiece_model(definition)
    else:
        counter_factory = token_counter
        definition = path.read_text(encoding="utf-8")
        _validate_tokenizer(definition)
    get_counter = cache_per_worker(documents.sparkSession, counter_factory, definition)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(get_counter(), decode_strings(texts)), pa.int64())

    return documents.withColumn(
        "n_tokens",
        chunked_udf(documents.sparkSession, count_batch, "long")(text_column),
    )


def count_merges(word: Sequence[str], ranks: Mapping[tuple[str, str], float]) -> int:
    """Return the number of BPE merges applied to a word until no mergeable pair remains."""
    get_rank = ranks.get
    heap = [
        (rank, index)
        for index, rank in enumerate(map(get_rank, pairwise(word)), 1)
        if rank is not None
    ]
    heapify(heap)
    # None is the sentinel at both ends and also marks symbols that were merged into their predecessor.
    symbols = [None, *word, None]
    prev_index = list(range(-1, len(word) + 1))
    next_index = list(range(1, len(word) + 3))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def token_counter(definition: str) -> Callable[[str], int]:
    """Build a token-counting function from the contents of a tokenizer JSON file."""
    config = json.loads(definition)
    model = config["model"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    word_suffix = model.get("end_of_word_suffix") or ""
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    tokenizer = Tokenizer.from_str(definition)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    count_word = _memoize(
        lambda word: len(word)
        - count_merges([*word[:-1], word[-1] + word_suffix], ranks)
    )
    count_chunk = _memoize(
        lambda chunk: sum(
            [count_word(word) for word, _ in pre_tokenize(normalize(chunk))]
        )
    )

    def count_text(text: str) -> int:
        parts = special_pattern.split(text)
        segments = (segment for part in parts for segment in split_segments(part))
        return (
            len(parts)
            - 1
            + sum(sum(map(count_chunk, CHUNK.findall(segment))) for segment in segments)
        )

    return count_text


def piece_counter(model: bytes) -> Callable[[str], int]:
    """Build a token-counting function from a serialized SentencePiece model.

    Adjacent symbols merge if they form a vocabulary piece, highest score first. Out-of-vocabulary characters fall
    back to one token per byte.
    """
    processor = SentencePieceProcessor(model_proto=model)
    scores = _piece_scores(processor)
    ranks = {
        (piece[:i], piece[i:]): -score
        for piece, score in scores.items()
        for i in range(1, len(piece))
    }

    def count_initial_symbols(word: str) -> int:
        return sum(
            1 if character in scores else len(character.encode()) for character in word
        )

    count_word = _memoize(
        lambda word: count_initial_symbols(word) - count_merges(word, ranks)
    )
    return lambda text: sum(
        count_word(match[0])
        for match in _MARKED_WORD.finditer(processor.normalize(text))
    )


def _piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, unknown, unused and byte pieces."""
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    piece_ids = (
        i
        for i in range(len(processor))
        if not any(check(i) for check in reserved_checks)
    )
    return {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in piece_ids
    }


class _CountCache(dict):
    """Cache of token counts by text, filled on a miss and cleared when full. Cache hits run no Python code."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self._count = count

    def __missing__(self, text: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self._count(text)
        if len(text) <= _MAX_CACHED_LENGTH:
            self[text] = count
        return count


def _memoize(count: Callable[[str], int]) -> Callable[[str], int]:
    return _CountCache(count).__getitem__


def _validate_tokenizer(definition: str) -> None:
    config = json.loads(definition)
    model = config["model"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model["type"] != "BPE"
        or any(map(model.get, options))
        or not set(ByteLevel.alphabet()) <= set(model["vocab"])
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")
    match_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    if any(
        token[option] for token in config["added_tokens"] for option in match_options
    ):
        raise ValueError("added tokens must be matched literally")
    expected = Tokenizer.from_str(definition).encode(
        _PROBE_TEXT, add_special_tokens=False
    )
    if token_counter(definition)(_PROBE_TEXT) != sum(expected.attention_mask):
        raise ValueError("the tokenizer's words must end where white space begins")


def _validate_sentencepiece_model(model: bytes) -> None:
    """Validate the model by comparing counts on a text of all its pieces, as the library does not expose its type."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = _piece_scores(processor).keys()
    if (
        not processor.is_byte(processor.piece_to_id("<0x00>"))
        or not set("".join(pieces)) <= pieces
    ):
        raise ValueError("only SentencePiece models with byte fallback can be counted")
    if not all(map(_MARKED_WORD.fullmatch, pieces)):
        raise ValueError("the tokenizer's words must end where white space begins")
    probe_text = _PROBE_TEXT + "".join(pieces)
    if piece_counter(model)(probe_text) != len(processor.encode(probe_text)):
        raise ValueError("only SentencePiece models of plain BPE can be counted")
