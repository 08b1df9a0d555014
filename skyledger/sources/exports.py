"""Export DataFrames as a flat directory of numbered files, readable without knowledge of the warehouse layout."""

from __future__ import annotations

from itertools import count, takewhile

from pyspark.sql import DataFrame

from skyledger.sources.filesystem import Folder
from skyledger.sources.formats import FileFormat


def write_export(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    """Write ``df`` to ``part-00000.<format>``, ... and return a DataFrame that reads the exported files.

    The export is fully staged before it replaces the previous one, file by file. If that brief step is
    interrupted, rerun the export. The directory is never cleared: unrelated files are untouched, and
    stale part files from a larger previous export are overwritten with zero-row files.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    staging_dir = folder.new_subfolder("_draft-")
    part_names = (f"part-{index:05d}.{file_format.name}" for index in count())

    def stage_files(output_df: DataFrame, subdir: str) -> list[str]:
        output_df.write.save(
            f"{folder.uri}/{staging_dir}/{subdir}",
            file_format.name,
            **file_format.write_options,
        )
        return [
            f"{staging_dir}/{subdir}/{name}"
            for name in folder.names(f"{staging_dir}/{subdir}")
            if name.startswith("part-")
        ]

    try:
        data_files = {
            next(part_names): staged_path for staged_path in stage_files(df, "rows")
        }
        empty_files = {
            name: stage_files(df.limit(0), name)[0]
            for name in takewhile(folder.exists, part_names)
        }
        for name, staged_path in (data_files | empty_files).items():
            folder.publish(staged_path, name)
    finally:
        folder.remove_own(staging_dir)
    reader = spark.read.schema(df.schema).options(**file_format.read_options)
    return reader.load(
        [f"{folder.uri}/{name}" for name in data_files], file_format.name
    )
