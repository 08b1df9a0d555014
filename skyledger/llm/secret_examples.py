"""Synthetic labelled findings to bootstrap the secret scanner until a team has its own training data.

All values are randomly generated; none is a real credential. Positive examples follow the published token formats
of common services or appear next to a keyword such as "password". Negative examples are typical false positives:
checksums, ids, long numbers, code identifiers, file paths and placeholders.
"""

from __future__ import annotations

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.expressions import literal_table
from skyledger.llm.secret_features import (
    DIGEST_WORDS,
    PLACEHOLDER_WORDS,
    PLAIN_WORDS,
    SECRET_WORDS,
)

SCHEMA = "path string, before string, value string, after string, is_secret boolean"

_HEX = "0123456789abcdef"
_UPPER_ALPHANUMERIC = string.ascii_uppercase + string.digits
_ALPHANUMERIC = string.ascii_letters + string.digits
# Access token formats of common services, as (prefix, alphabet, length).
_TOKEN_FORMATS = (
    ("AKIA", _UPPER_ALPHANUMERIC, 16),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase, 16),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC, 20),
    ("hf_", string.ascii_letters, 34),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
)
_LIVE_PATHS = (".env", "config/prod.yml", "deploy/credentials", "app/settings.py")
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "package-lock.json",
)
_OTHER_PATHS = (None, "web", "forum", "src/main.c")


def generate_starter_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings, about half of them secrets, with context words from ``dictionary``."""
    generator = _FindingGenerator([*PLAIN_WORDS, *dictionary], seed)
    return literal_table(
        spark,
        (generator.finding(is_secret=index % 2 == 0) for index in range(count)),
        SCHEMA,
    )


class _FindingGenerator:
    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = words
        self._random = random.Random(seed)
        self._choice = self._random.choice

    def finding(self, is_secret: bool) -> dict:
        value, keyword_groups = self._secret() if is_secret else self._harmless()
        keyword = self._choice(self._choice(keyword_groups))
        quote = self._choice(["", '"', "'"])
        if keyword == "://":
            prefix = f"postgres://{self._choice(self._words)}:"
            suffix = "@db.example.com"
        else:
            prefix = (
                keyword and keyword + self._choice([" = ", "=", ": ", " ", " is "])
            ) + quote
            suffix = quote
        likely_paths = _LIVE_PATHS if is_secret else _SAMPLE_PATHS
        return {
            "path": self._choice(
                self._choice(
                    [likely_paths, _LIVE_PATHS + _SAMPLE_PATHS, *[_OTHER_PATHS] * 3]
                )
            ),
            "before": f"{self._phrase(' ')} {self._choice([prefix, prefix.upper()])}",
            "value": value,
            "after": f"{suffix} {self._phrase(' ')}",
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, list[Sequence[str]]]:
        """Return a synthetic secret and the groups of keywords that may precede it."""
        prefix, alphabet, length = self._choice(_TOKEN_FORMATS)
        return self._choice(
            [
                (
                    prefix + self._drawn(alphabet, length, length),
                    [SECRET_WORDS, [""], [""], ["id"]],
                ),
                (
                    self._drawn(self._choice([_HEX, _HEX.upper()]), 12, 64),
                    [SECRET_WORDS],
                ),
                (
                    self._drawn(
                        self._choice([_ALPHANUMERIC, _ALPHANUMERIC + "+/"]), 24, 80
                    ),
                    [SECRET_WORDS, [""]],
                ),
                (
                    self._drawn(
                        self._choice(
                            [
                                _ALPHANUMERIC + "!#$%*",
                                _UPPER_ALPHANUMERIC,
                                _ALPHANUMERIC.lower(),
                            ]
                        ),
                        8,
                        32,
                    ),
                    [SECRET_WORDS, ["://"]],
                ),
            ]
        )

    def _harmless(self) -> tuple[str, list[Sequence[str]]]:
        prefix, _, length = self._choice(_TOKEN_FORMATS)
        filler = self._choice(
            [
                "x",
                "X",
                "0",
                "*",
                "1234567890",
                "abcdef123456",
                "EXAMPLE",
                "your_token_here",
            ]
        )
        identifier = self._choice(
            [
                self._phrase("_"),
                self._phrase("-"),
                self._phrase(" ").title().replace(" ", ""),
            ]
        )
        return self._choice(
            [
                (
                    self._drawn(self._choice([_HEX, _HEX.upper()]), 16, 64),
                    [DIGEST_WORDS, [""]],
                ),
                (self._drawn(string.digits, 8, 24), [DIGEST_WORDS, [""]]),
                (
                    "-".join(
                        self._drawn(_HEX, size, size) for size in (8, 4, 4, 4, 12)
                    ),
                    [DIGEST_WORDS, [""]],
                ),
                (self._drawn(_ALPHANUMERIC + "+/", 8, 88), [DIGEST_WORDS]),
                (
                    self._choice(["", prefix]) + (filler * length)[:length],
                    [SECRET_WORDS, [""]],
                ),
                (
                    self._choice(PLACEHOLDER_WORDS)
                    + self._choice(["_", "-", ""])
                    + self._choice(SECRET_WORDS),
                    [SECRET_WORDS, ["://"]],
                ),
                (
                    self._choice([identifier, identifier.upper()])
                    + self._drawn(string.digits, 0, 2),
                    [SECRET_WORDS, [""]],
                ),
                (
                    self._choice([str.upper, str.lower])(self._phrase(""))
                    + self._drawn(string.digits, 0, 3),
                    [[""]],
                ),
                (
                    f"{self._phrase('/')}/{self._drawn(string.digits, 1, 6)}",
                    [PLAIN_WORDS, [""]],
                ),
            ]
        )

    def _drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _phrase(self, separator: str) -> str:
        return separator.join(
            self._random.choices(self._words, k=self._random.randint(2, 5))
        )
