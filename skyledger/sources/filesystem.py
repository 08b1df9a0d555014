"""Directory listing and small-file I/O for any filesystem accessible to the Spark session."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession

# Output directories allocated by this process. Nothing outside them is ever deleted.
_CREATED_PATHS: set[str] = set()


class Folder:
    """A directory accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._path_type = self._hadoop.Path
        root = self._path_type(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._path(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._files.listStatus(self._path(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def part_sizes(self, subdir: str) -> list[int]:
        """Return the size in bytes of each Spark part file directly under a subdirectory."""
        return [
            entry.getLen()
            for entry in self._files.listStatus(self._path(subdir), self._parts_only)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file via a temporary file and a rename, so readers never see a partial write."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was created by another writer")

    def publish(self, staged_path: str, name: str) -> None:
        """Rename a fully written staged file to ``name``, overwriting any existing file."""
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileUtil.rename(
            self._files, self._path(staged_path), self._path(name), options
        )

    def new_subfolder(self, prefix: str) -> str:
        """Return a unique subdirectory name that :meth:`remove_own` accepts for the lifetime of this process."""
        name = f"{prefix}{uuid4().hex}"
        _CREATED_PATHS.add(f"{self.uri}/{name}")
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a :meth:`new_subfolder` of this process, or a direct child of one. Otherwise do nothing and return False."""
        uri = f"{self.uri}/{name}"
        return not _CREATED_PATHS.isdisjoint(
            (uri, uri.rpartition("/")[0])
        ) and self._files.delete(self._path(name), True)

    @cached_property
    def _parts_only(self):
        return self._hadoop.GlobFilter("part-*")

    def _path(self, name: str):
        return self._path_type(f"{self.uri}/{name}")
