"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(base_path: str, *names: str) -> str:
    """Append path components to a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


class FileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._api = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(str(path)).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def sizes(self, directory: str) -> dict[str, int]:
        """Map each entry's name to its size in bytes; empty if the directory does not exist."""
        statuses = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        return {status.getPath().getName(): status.getLen() for status in statuses}

    def find(self, pattern: str) -> list[str]:
        """Return the names of the files whose paths match the glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Atomically rename a fully written file to ``target``, overwriting any existing file."""
        rename_enum = self._api.Options.Rename
        destination = self._fs.makeQualified(self._path(target))
        context = self._api.FileContext.getFileContext(
            destination.toUri(), self._settings
        )
        context.rename(
            self._path(source),
            destination,
            self._array(rename_enum, [rename_enum.OVERWRITE]),
        )

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, path: str, text: str) -> None:
        """Atomically replace a small text file, so readers never see a partial write."""
        with self.staging_folder(path.rpartition("/")[0]) as staging_dir:
            self.write_text(join_path(staging_dir, "text"), text)
            self.publish(join_path(staging_dir, "text"), path)

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def can_concatenate(self, directory: str) -> bool:
        """Return whether the file system supports concat (HDFS does, object stores do not)."""
        return self._raw().hasPathCapability(
            self._path(directory), "fs.capability.paths.concat"
        )

    def concatenate(self, sources: Sequence[str], target: str) -> None:
        """Concatenate non-empty files into a new file in the same directory."""
        self._raw().create(self._path(target), False).close()
        if sources:
            paths = self._array(self._path, [self._path(source) for source in sources])
            self._raw().concat(self._path(target), paths)

    def session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        directory = self._new_folder(parent, prefix)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique staging directory, hidden from readers and deleted on context exit."""
        directory = self._new_folder(parent, "_staging")
        try:
            yield directory
        finally:
            self.discard(directory)

    def discard(self, directory: str) -> None:
        """Recursively delete a working directory. The caller must have created it in this run."""
        self._fs.delete(self._path(directory), True)

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder(directory)
        return directory

    def _raw(self) -> JavaObject:
        """Return the file system without the checksum layer that Hadoop adds for local disks."""
        return (
            self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        )

    def _array(
        self, element_type: JavaObject, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._gateway.new_array(element_type, len(elements))
        for i, element in enumerate(elements):
            array[i] = element
        return array
