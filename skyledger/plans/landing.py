"""Populate the landing directory with source files from a remote archive or from the input tables.

In both cases the target list determines which files are required, existing files are skipped,
and a file gets its final name only once it is complete, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.delimited import escape_line_breaks, join_fields
from skyledger.operators.joins import filter_readings_by_stations, union_all
from skyledger.plans.layers import Layers
from skyledger.sources import named_files
from skyledger.sources.filesystem import Folder
from skyledger.sources.inputs import Data
from skyledger.sources.layouts import FixedWidthLayout, Layouts, load_layouts
from skyledger.sources.tables import create_literal_table
from skyledger.sources.workspace import new_scratch_path, materialize


class DownloadsFailed(Exception):
    """Raised when some downloads fail. ``failures`` lists those files; all others have landed."""

    def __init__(self, count: int, failures: DataFrame) -> None:
        super().__init__(f"{count} files could not be downloaded")
        self.failures = failures


def download_source_files(
    spark: SparkSession,
    data: Data,
    archive_url: str,
    landing_dir: str,
    layouts: Layouts | None = None,
    connections: int = 8,
) -> DataFrame:
    """Download the metadata and target observation files missing from the landing directory.

    Downloads run on the executors, up to ``connections`` at a time. Returns each required file with
    its action, 'fetch' or 'skip', and the number of bytes downloaded.
    """
    landing_uri = Folder(spark, landing_dir).uri
    manifest = _build_file_manifest(
        Layers(spark, data).targets, layouts or load_layouts()
    )
    missing = _find_missing_files(manifest, landing_uri).withColumn(
        "url", F.concat(F.lit(f"{archive_url.rstrip('/')}/"), "remote")
    )
    downloads = materialize(
        named_files.download_files(missing, landing_uri, connections)
    )
    failures = downloads.filter(F.isnotnull("error_text")).select(
        "file_path", "error_text"
    )
    if count := failures.count():
        raise DownloadsFailed(count, failures)
    return _build_landing_report(manifest, downloads, "size_bytes")


def land_source_files(
    spark: SparkSession, data: Data, landing_dir: str | None = None
) -> DataFrame:
    """Land the metadata and target observation files, using the input tables as the archive."""
    layers = Layers(spark, data)
    landing_dir = landing_dir or new_scratch_path(spark, "landing")
    return land_files(
        layers, landing_dir, load_layouts(), layers.source("landed_files")
    )


def land_files(
    archive: Layers,
    landing_dir: str,
    layouts: Layouts,
    already_landed: DataFrame | None = None,
) -> DataFrame:
    """Write each required file that is neither in the landing directory nor listed in ``already_landed``.

    Returns each required file with its action, 'fetch' or 'skip', and the number of rows written.
    """
    landing_uri = Folder(archive.spark, landing_dir).uri
    manifest = candidates = _build_file_manifest(archive.targets, layouts)
    if already_landed is not None:
        candidates = manifest.join(
            already_landed.select(F.col("file_path").alias("name")), "name", "left_anti"
        )
    missing = materialize(_find_missing_files(candidates, landing_uri))

    metadata_lines = union_all(
        archive.source(layout.lines_table).withColumn("file_path", F.lit(layout.files))
        for layout in _metadata(layouts)
    )
    obs_layout = layouts["observations"]
    csv_line = join_fields([F.col(name) for name in obs_layout.fields])
    obs_lines = filter_readings_by_stations(
        archive.source("observations"), missing
    ).select(
        F.col("station_id").alias("file_path"),
        (escape_line_breaks(csv_line) if obs_layout.escaped_breaks else csv_line).alias(
            "line"
        ),
    )
    station_chunks = named_files.build_unordered_chunks(
        obs_lines, suffix=obs_layout.files.rpartition("*")[2]
    )
    chunks = named_files.build_ordered_chunks(
        metadata_lines.join(missing, "file_path", "left_semi")
    )
    chunks = chunks.union(
        station_chunks.withColumn(
            "file_path",
            _build_station_path(obs_layout.files, _escape_file_name("file_path")),
        )
    )
    return _build_landing_report(
        manifest,
        materialize(named_files.write_files(missing, chunks, landing_uri)),
        "record_count",
    )


def _metadata(layouts: Layouts) -> list[FixedWidthLayout]:
    return [
        layout for layout in layouts.values() if isinstance(layout, FixedWidthLayout)
    ]


def _build_file_manifest(targets: DataFrame, layouts: Layouts) -> DataFrame:
    """Return each required file's ``name``, sanitized ``file_path`` and ``remote`` path."""
    obs_layout = layouts["observations"]
    url_encoded_id = F.replace(F.url_encode("station_id"), F.lit("+"), F.lit("%20"))
    station_files = targets.select(
        "station_id",
        _build_station_path(obs_layout.files, F.col("station_id")).alias("name"),
        _build_station_path(obs_layout.files, _escape_file_name("station_id")).alias(
            "file_path"
        ),
        _build_station_path(
            obs_layout.remote or obs_layout.files, url_encoded_id
        ).alias("remote"),
    )
    metadata_files = [
        (None, layout.files, layout.files, layout.remote or layout.files)
        for layout in _metadata(layouts)
    ]
    return station_files.union(
        create_literal_table(
            targets.sparkSession, metadata_files, station_files.schema.toNullable()
        )
    )


def _find_missing_files(files: DataFrame, landing_uri: str) -> DataFrame:
    return named_files.with_file_exists(files, landing_uri).filter(~F.col("present"))


def _build_landing_report(
    manifest: DataFrame, landed: DataFrame, metric_col: str
) -> DataFrame:
    action = F.when(F.isnull(metric_col), "skip").otherwise("fetch")
    files = manifest.join(landed, "file_path", "left")
    return files.select(
        F.col("name").alias("file_path"), action.alias("action"), metric_col
    )


def _build_station_path(pattern: str, station_id: Column) -> Column:
    return F.replace(F.lit(pattern), F.lit("*"), station_id)


def _escape_file_name(column: str) -> Column:
    """Hex-encode IDs that would allow path traversal or produce a hidden or invalid file name."""
    raw_name = F.col(column)
    escaped = F.concat(F.lit("%"), F.hex(raw_name))
    return F.when(
        raw_name.rlike(r"^[A-Za-z0-9 ][A-Za-z0-9 ._-]*+\z"), raw_name
    ).otherwise(escaped)
