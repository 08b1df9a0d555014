"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.crosscheck import build_crosscheck_sql
from skyledger.llm import jobs
from skyledger.sources.tables import create_literal_table
from tests.comparison import get_physical_plan, run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÄÖÜ İstanbul ΟΔΟΣ \u212a e\u0301 \ufb01",
    "中文没有空格。😀👍🏽 \x00\x1c\x85\xa0\u2028 end",
    "It's 1,234.50 -- they'll   say:\r\n\r\n  'so'!  ",
]
_VOCABULARY = [
    "".join(random.Random(seed).choices("aeioubdgklmnprst", k=3 + seed % 7))
    for seed in range(3000)
]


def make_random_text(seed: int, word_count: int) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=word_count))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], id_column: str = "doc_id"
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return create_literal_table(
        spark, list(enumerate(texts)), f"{id_column} long, text string"
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns, given as space-separated names, that collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters, then tokenize into runs of digits, a-z and non-ASCII characters."""
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffle exchanges in the physical plan."""
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def run_packaged_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL queries and return the result as an Arrow table."""
    return run_sql(build_crosscheck_sql(name, jobs.SQL_FOLDER), data_dir)


def vocabulary_file(name: str) -> Path:
    """Return the path to a public tokenizer file, or skip the test if TOKENIZER_DIR is not set."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("set TOKENIZER_DIR to the folder of the tokenizers")
    return jobs.resolve_tokenizer_file(name)
