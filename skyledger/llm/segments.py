"""Split text at token-safe boundaries: between a non-whitespace character and the whitespace after it.

Whitespace stays attached to the following word, so a split pattern sees each whitespace run exactly as it would
in the full text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa

SEGMENT_CHARACTERS = 1 << 15
# The Unicode White_Space property, which tokenizers use for \s. Python's \s matches four more characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(rf"(?<=[^{_SPACE}])[{_SPACE}]")
# Matches the text between two consecutive boundaries.
CHUNK = re.compile(rf"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")


def split_segments(text: str, size: int = SEGMENT_CHARACTERS) -> Iterator[str]:
    """Split the full text into segments, each ending at the first boundary after ``size`` characters."""
    start = 0
    while boundary := _BOUNDARY.search(text, start + size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode an Arrow array to strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
