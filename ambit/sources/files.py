"""Directory listings and small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def state(self, path: str) -> list:
        """Return a fingerprint that changes when a file or directory is overwritten or appended to.

        It consists of the file count, the total size, and the first file's path and modification time.
        Object stores do not track modification times for directories.
        """
        summary = self._fs.getContentSummary(self._path(path))
        files = self._fs.listFiles(self._path(path), True)
        first_file_info = (
            [
                (status := files.next()).getPath().toString(),
                status.getModificationTime(),
            ]
            if files.hasNext()
            else []
        )
        return [summary.getFileCount(), summary.getLength(), *first_file_info]

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted full paths under `folder` that match `pattern`."""
        matches = (
            self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}")) or []
        )
        return sorted(match.getPath().toString() for match in matches)

    def names(self, folder: str, pattern: str) -> list[str]:
        return [path.rsplit("/", 1)[1] for path in self.glob(folder, pattern)]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_path = f"{path}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Atomically rename `temp_path` to `path`, overwriting any existing file."""
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            # Some file systems require an explicit OVERWRITE option to rename onto an existing file.
            rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
            rename_options = self._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(self._path(temp_path), self._path(path), rename_options)

    def concatenate(self, header: str, part_paths: Iterable[str], path: str) -> None:
        """Write a new file containing `header` followed by the raw bytes of each part file."""
        target = self._fs.create(self._path(path), False)
        try:
            target.write(header.encode())
            for part_path in part_paths:
                source = self._fs.open(self._path(part_path))
                try:
                    source.transferTo(target)
                finally:
                    source.close()
        finally:
            target.close()

    def new_folder(self, path: str) -> ManagedFolder:
        """Create a directory, raising `FileExistsError` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        return ManagedFolder(self._fs, self._path(path), path)

    def new_temporary_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a temporary directory under `parent` that is deleted when the application exits."""
        folder = self.new_folder(f"{parent}/{prefix}-{uuid4().hex}")
        self._fs.deleteOnExit(self._path(folder.path))
        return folder


class ManagedFolder:
    """A directory created by this process. The library never deletes anything else."""

    def __init__(self, file_system, hadoop_path, path: str):
        self._fs = file_system
        self._handle = hadoop_path
        self.path = path

    def discard(self) -> None:
        self._fs.delete(self._handle, True)
        self._fs.cancelDeleteOnExit(self._handle)


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )
