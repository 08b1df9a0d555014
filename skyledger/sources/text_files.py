"""Parse source files, or tables of their lines, into raw string columns using declared layouts.

A CSV *record* has ``file_path``, the layout's fields, and a ``ragged`` flag marking lines with
the wrong field count. Empty lines are skipped and empty fields become null.
Files, streams and line tables share one parser, which always treats a line as one record.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.delimited import unescape_line_breaks, split_fields
from skyledger.functions.parsing import blank_to_null
from skyledger.sources.filesystem import Folder
from skyledger.sources.layouts import CsvLayout, FixedWidthLayout
from skyledger.sources.tables import create_literal_table

_PADDING = " \t"
# Gzip is not splittable, so lines from files above this size are repartitioned before parsing.
LARGE_FILE_BYTES = 16 << 20
_LINES_PER_BLOCK = 1000


def read_fixed_width(
    spark: SparkSession, folder: str, layout: FixedWidthLayout
) -> DataFrame:
    """Read the layout's fixed-width files from a landing directory as raw rows."""
    return parse_fixed_width(
        spark.read.text(f"{folder}/{layout.files}").toDF("line"), layout
    )


def parse_fixed_width(lines_df: DataFrame, layout: FixedWidthLayout) -> DataFrame:
    """Parse each non-blank ``line`` into string columns. Fields past the end of a short line are null."""
    fields = []
    for name, (start, end) in layout.fields.items():
        value = blank_to_null(F.substring("line", start, end - start + 1), _PADDING)
        if layout.null_tokens:
            value = F.when(~value.isin(*layout.null_tokens), value)
        fields.append(value.alias(name))
    return lines_df.filter(F.col("line").rlike(f"[^{_PADDING}]")).select(*fields)


def read_csv_records(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read the layout's plain or gzipped CSV files from a landing directory, accepting any line ending.

    For ``observations/*.csv.gz``, the ``observations`` directory is searched recursively and
    ``file_path`` is relative to it.
    """
    root, listing_options = _resolve_file_source(spark, folder, layout)
    if not root.exists("."):
        return parse_csv_records(
            create_literal_table(spark, [], "file_path string, line string"), layout
        )
    text_df = spark.read.options(**listing_options).text(root.uri)
    is_large_file = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    small_files_df, large_files_df = (
        text_df.filter(condition).select(*_line_columns(root))
        for condition in (~is_large_file, is_large_file)
    )
    # Without a partition key, Spark would first sort all of a file's lines in the single task that decompresses it.
    blocks_df = large_files_df.withColumn(
        "stretch", F.floor(F.monotonically_increasing_id() / _LINES_PER_BLOCK)
    )
    return parse_csv_records(
        small_files_df.union(blocks_df.hint("rebalance", "stretch").drop("stretch")),
        layout,
    )


def stream_csv_lines(
    spark: SparkSession, folder: str, layout: CsvLayout, **options: str
) -> DataFrame:
    """Stream (file_path, line) rows from the layout's files, with the file modification time as ``landed_at``."""
    root, listing_options = _resolve_file_source(spark, folder, layout)
    modified_micros = F.unix_micros("_metadata.file_modification_time")
    landed_at = F.timestamp_add(
        "microsecond", modified_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    # Use a glob pattern so the directory need not exist before the first file arrives.
    parent, name = posixpath.split(root.uri)
    text_df = spark.readStream.options(**listing_options, **options).text(
        f"{parent}/{{{name}}}"
    )
    return text_df.select(*_line_columns(root), landed_at.alias("landed_at"))


def _line_columns(root: Folder) -> tuple[Column, Column]:
    # Spark reports a URI, in which '+' is a literal plus sign rather than an encoded space.
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.substr(path, F.lit(len(root.uri) + 2)).alias("file_path"), F.col(
        "value"
    ).alias("line")


def _resolve_file_source(
    spark: SparkSession, folder: str, layout: CsvLayout
) -> tuple[Folder, dict]:
    subdir, pattern = posixpath.split(layout.files)
    return Folder(spark, f"{folder}/{subdir}"), {
        "pathGlobFilter": pattern,
        "recursiveFileLookup": True,
    }


def parse_csv_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse (file_path, line) rows into records, keeping ``landed_at`` if present."""
    line = (
        unescape_line_breaks(F.col("line")) if layout.escaped_breaks else F.col("line")
    )
    split_df = lines_df.filter(F.col("line") != "").withColumn(
        "fields", split_fields(line)
    )
    fields = (
        F.nullif(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(layout.fields)
    )
    is_ragged = F.size("fields") != len(layout.fields)
    return split_df.select(
        "file_path",
        *fields,
        *({"landed_at"} & set(lines_df.columns)),
        is_ragged.alias("ragged"),
    )


def find_malformed_files(records_df: DataFrame) -> DataFrame:
    """Return each file with ragged lines, their count, and the first field of one to help locate it."""
    aggregations = F.count("*").alias("ragged_lines"), F.min(
        records_df.columns[1]
    ).alias("first_field")
    return records_df.filter("ragged").groupBy("file_path").agg(*aggregations)


def validate_csv_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate (file_path, line_no, line) rows, returning each file's line counts, first ragged line and status."""
    line = F.col("line")
    is_ragged = F.col("fields") != len(layout.fields)
    ragged_line_no = F.when(is_ragged, F.col("line_no"))
    file_stats_df = (
        lines_df.withColumn("fields", F.when(line != "", F.size(split_fields(line))))
        .groupBy("file_path")
        .agg(
            F.count("fields").alias("line_count"),
            F.count_if(is_ragged).alias("ragged_lines"),
            F.min(ragged_line_no).alias("first_ragged_line"),
            F.min_by("fields", ragged_line_no).alias("first_ragged_fields"),
        )
    )
    return file_stats_df.withColumn(
        "status", F.when(F.col("ragged_lines") > 0, "refused").otherwise("accepted")
    )
