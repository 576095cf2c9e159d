"""List folders and manage small marker files on any file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Marker file indicating that the staged output in its folder is complete and ready to publish.
COMPLETE_MARKER = "_COMPLETE"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default, Spark skips week-old files."""
    return spark.readStream.option("maxFileAge", "36500d")


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at ``location``. It never reads or writes table rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified ``path``."""
        return self._system.makeQualified(self._path(path)).depth()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in ``folder``, or an empty list if it is missing."""
        return sorted(self._entries(folder))

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield the relative paths of the non-hidden files under ``folder``."""
        for name, status in self._entries(folder).items():
            if status.isDirectory():
                yield from (
                    f"{name}/{subpath}" for subpath in self.walk(f"{folder}/{name}")
                )
            else:
                yield name

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, staging_folder: str, target: str) -> None:
        """Move the data files under ``staging_folder`` to the matching subfolders of ``target``.

        Each file is always in exactly one location, so an interrupted call is safe to retry.
        """
        self.make_folder(target)
        for name, status in self._entries(staging_folder).items():
            if status.isDirectory() and self.exists(f"{target}/{name}"):
                self.publish(f"{staging_folder}/{name}", f"{target}/{name}")
            else:
                self.rename(f"{staging_folder}/{name}", f"{target}/{name}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder in ``parent`` that is deleted on success and retained on failure."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(folder)
        yield folder
        # Delete the marker first, so a partly deleted folder is never mistaken for complete output.
        self._system.delete(self._path(f"{folder}/{COMPLETE_MARKER}"), False)
        self._system.delete(self._path(folder), True)

    def _entries(self, folder: str) -> dict[str, JavaObject]:
        if not self.exists(folder):
            return {}
        statuses = self._system.listStatus(self._path(folder))
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }
