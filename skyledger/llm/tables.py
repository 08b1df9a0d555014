"""Corpus table schemas and reader. Each table is a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its files, including any extra columns."""
    if name not in SCHEMAS:
        raise ValueError(f"{name!r} is no corpus table; choose from {sorted(SCHEMAS)}")
    return spark.read.parquet(table_path(data_dir, name))
