"""Path utilities for any file system that Spark can access."""

import time
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

# Paths created by this process, mapped to their completion times. The library deletes nothing else.
_own_paths: dict[str, float] = {}


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return (
            self.exists() and self._file_system.getFileStatus(self._path).isDirectory()
        )

    def names(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def change_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, or an empty dict if the directory doesn't exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def resolved(self) -> str:
        """Resolve an existing path to a fully qualified URI using the default file system and any mount table."""
        return self._file_system.resolvePath(self._path).toString()

    def last_number(self, name_format: str) -> int:
        """Find the highest n among entries numbered 1, 2, ... n by exponential search, avoiding a directory listing."""

        def is_missing(number: int) -> bool:
            return not (self / name_format.format(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Fails if it already exists."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)
        self.note_as_own()

    def rename(self, target: "SharedPath") -> None:
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise (
                FileExistsError(str(target))
                if target.exists()
                else OSError(f"could not rename {self} to {target}")
            )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def note_as_own(self) -> None:
        """Record that this process just created the file, or the directory and all its contents."""
        _own_paths[self._text] = time.time()

    def remove_if_own(self, created_before: float) -> bool:
        """Delete the path if this process created it no later than ``created_before``, and return whether it did."""
        created_at = _own_paths.get(self._text) or _own_paths.get(
            self._text.rpartition("/")[0]
        )
        if created_at is None or created_at > created_before:
            return False
        self._file_system.delete(self._path, True)
        _own_paths.pop(self._text, None)
        return True


def search_path(number: int) -> set[int]:
    """Return the entries up to ``number`` that must exist for ``last_number`` to find it or any later entry."""
    bits = range(number.bit_length())
    return {2**bit for bit in bits} | {number >> bit << bit for bit in bits}
