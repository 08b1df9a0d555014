"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file.

The rank file is read once and broadcast, so executors need neither the file nor network access. Long texts are
split at boundaries that no token can span, so the IDs match those of the unsplit text. Decoding returns raw bytes,
since a token may end inside a multi-byte character. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.segments import SEGMENT_CHARACTERS, split_segments, decode_strings
from skyledger.llm.tasks import cache_per_worker, chunked_udf, to_struct_array

# Pre-tokenization pattern. BPE merges stay within a contraction or a run of letters, digits, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    df: DataFrame,
    rank_file: str | Path,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``with_decoded`` is set, the ``decoded`` bytes computed in the same pass.

    Special-token strings are encoded as ordinary text. Null and empty texts produce no tokens and decode
    to empty bytes. Texts are never truncated. An empty input returns an empty DataFrame.
    """
    get_codec = _broadcast_codec(df.sparkSession, rank_file)
    fields = {
        "token_ids": "array<int>",
        **({"decoded": "binary"} if with_decoded else {}),
    }

    def encode(texts: pa.Array) -> pa.Array:
        encoded = list(map(get_codec().encode, decode_strings(texts)))
        arrays = {"token_ids": pa.array(encoded, pa.list_(pa.int32()))}
        if with_decoded:
            arrays["decoded"] = pa.array(
                [get_codec().decode(ids.tolist()) for ids in encoded], pa.binary()
            )
        return to_struct_array(**arrays)

    result_type = f"struct<{', '.join(map(' '.join, fields.items()))}>"
    result = chunked_udf(df.sparkSession, encode, result_type)(text_column)
    return df.withColumns({name: result[name] for name in fields})


def decode_ids(
    df: DataFrame, rank_file: str | Path, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of raw bytes, which is null if the ID list is null or contains a null or unknown ID."""
    get_codec = _broadcast_codec(df.sparkSession, rank_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.array(map(get_codec().decode, id_lists.to_pylist()), pa.binary())

    return df.withColumn(
        "decoded", chunked_udf(df.sparkSession, decode, "binary")(ids_column)
    )


def read_ranks(rank_file: str | Path) -> dict[bytes, int]:
    """Read BPE merge ranks from a file with one ``<token in base64> <rank>`` entry per line."""
    lines = filter(None, map(bytes.split, Path(rank_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte_value]) not in ranks for byte_value in range(256)):
        raise ValueError(
            f"{rank_file} lacks single bytes, so it cannot encode every text"
        )
    return ranks


class Codec:
    """Byte-level BPE encoder and decoder for a single vocabulary."""

    def __init__(
        self, ranks: dict[bytes, int], segment_characters: int = SEGMENT_CHARACTERS
    ) -> None:
        self._ranks = ranks
        self._known = frozenset(ranks.values())
        self._segment_characters = segment_characters
        self._splitting = self._encoding(SPLIT_PATTERN)
        self._unsplit: tiktoken.Encoding | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token IDs."""
        segments = split_segments(text, self._segment_characters)
        return np.concatenate(
            [np.array(self._encode_segment(segment), np.int32) for segment in segments]
        )

    def decode(self, ids: Sequence[int | None] | None) -> bytes | None:
        """Decode token IDs to bytes. Return None if ``ids`` is None or any ID is out of vocabulary."""
        return (
            self._splitting.decode_bytes(ids)
            if ids is not None and self._known.issuperset(ids)
            else None
        )

    def _encode_segment(self, segment: str) -> list[int]:
        if len(segment) <= 2 * self._segment_characters:
            return self._splitting.encode_ordinary(segment)
        # A very long run would overflow tiktoken's regex stack, so pre-tokenize here and use tiktoken only to merge.
        self._unsplit = self._unsplit or self._encoding(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, segment)
        return [
            token
            for match in matches
            for token in self._unsplit.encode_ordinary(match[0])
        ]

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


def _broadcast_codec(spark: SparkSession, rank_file: str | Path) -> Callable[[], Codec]:
    return cache_per_worker(spark, Codec, read_ranks(rank_file))
