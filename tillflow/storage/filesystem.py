"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any file system the cluster supports.
"""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._new_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._new_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` (by default, this directory) exists."""
        return self._files.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create the directory ``name`` (by default, this directory) and any missing parents."""
        self._files.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries visible to Spark readers, sorted. Empty if the directory is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def files(self, name: str = "") -> list[str]:
        """List a table's non-hidden files across all partitions, relative to the table root."""
        paths = []
        for entry in self.names(name):
            if "=" in entry and self._files.isDirectory(self._at(f"{name}/{entry}")):
                paths += (f"{entry}/{file}" for file in self.files(f"{name}/{entry}"))
            else:
                paths.append(entry)
        return paths

    def modified(self, name: str) -> int:
        """Return an entry's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> "OwnPath":
        """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid4().hex}.draft")
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)
        return OwnPath(self, name)

    def move(self, name: str, target_path: str) -> None:
        """Move an entry within the same file system. ``target_path`` must not exist."""
        destination = self._new_path(target_path)
        if self._files.exists(destination):
            raise FileExistsError(target_path)
        if not self._files.rename(self._at(name), destination):
            raise OSError(f"could not move {self / name} to {target_path}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, which determines the read order of file streams."""
        self._files.setTimes(self._at(name), epoch_millis, -1)

    def subfolder(self, prefix: str) -> "OwnPath":
        """Return a unique subdirectory path starting with ``prefix``, without creating it."""
        return OwnPath(self, f"{prefix}{uuid4().hex}")


class OwnPath:
    """A file or directory owned by this process. Only owned paths are ever deleted."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._parent = parent
        self.name = name
        self.path = parent / name

    def remove(self) -> None:
        """Delete the path recursively."""
        self._parent._files.delete(self._parent._at(self.name), True)

    def __enter__(self) -> "OwnPath":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
