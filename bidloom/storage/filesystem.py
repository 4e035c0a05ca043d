"""Hadoop FileSystem API wrappers for operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A client for the file system containing `path`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List a directory's entry names or a file's own name. A missing path gives an empty list."""
        statuses = self._files.listStatus(self._path(path)) if self.exists(path) else []
        return [status.getPath().getName() for status in statuses]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory if it doesn't exist."""
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove_own(self, path: str) -> None:
        """Recursively delete a directory. Only pass one that the caller named and created in this run."""
        self._files.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file."""
        reader = self._apache.parquet.hadoop.ParquetFileReader
        return (
            reader.readFooter(self._files.getConf(), self._path(path))
            .getBlocks()
            .size()
        )


class TempDirectory(FileSystem):
    """A temporary directory, created with a unique name so that it is safe to delete."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str) -> None:
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/{label}-{uuid.uuid4().hex}"
        self.make_folder(self.path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self.remove_own(self.path)
