"""Path utilities for the cluster's file systems.

:class:`SharedPath` inspects and renames files using the session's Hadoop configuration.
Tasks have no SparkSession, so they open files through Arrow with :func:`resolve_arrow_file_system`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedPath:
    """A file or folder accessible from every cluster node. ``str`` returns its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return SharedPath(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this path is not a folder."""
        if not self._files.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, content: str | bytes) -> None:
        """Create a small file atomically by writing to a staging path and renaming it."""
        with self.parent.staging() as staging_path:
            stream = self._files.create(staging_path._path, False)
            try:
                stream.write(
                    bytearray(content.encode() if isinstance(content, str) else content)
                )
            finally:
                stream.close()
            staging_path.move_to(self)

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging path in this folder, and delete anything left there on exit."""
        staging_path = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._files.delete(staging_path._path, True)

    def temporary_folder(self, prefix: str) -> SharedPath:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(folder._path)
        self._files.deleteOnExit(folder._path)
        return folder


def resolve_arrow_file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and the path within it."""
    if path.startswith("file:"):
        return arrow_fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path``, ``file_name`` and ``size`` of files matching a glob pattern, without reading them."""
    files_df = spark.read.format("binaryFile").load(pattern)
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    return files_df.select("path", file_name, F.col("length").alias("size"))
