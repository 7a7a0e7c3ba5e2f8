"""File utilities for any Hadoop-compatible file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory, which may not exist yet. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return a PyArrow-compatible URI for the existing folder, resolving Spark's default file system and mounts."""
        resolved_path = self._files.resolvePath(self._new_path(self.location))
        return resolved_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._resolve(name))

    def make(self, name: str = ".") -> None:
        self._files.mkdirs(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of ``names(pattern)``, without fetching the others."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path(new_name)} was written by another job")
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(
                f"Could not rename {self.path(name)} to {self.path(new_name)}"
            )

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []

    def _resolve(self, name: str):
        return self._new_path(self.path(name))
