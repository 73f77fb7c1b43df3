"""Lightweight file operations on any file system accessible through the cluster's Hadoop configuration."""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A handle to a folder on a Hadoop file system. The folder need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without the URI scheme or authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def hidden_data(self) -> list[str]:
        """Recursively list the non-empty files and folders whose names start with `_` or `.`."""
        prefix = escape_glob(self._path.toString())
        hidden_paths = []
        deeper_entries = True
        # Each glob traverses from the root, so search two levels and check for deeper entries concurrently.
        with ThreadPoolExecutor() as pool:
            while deeper_entries:
                patterns = (
                    f"{prefix}/[._]*",
                    f"{prefix}/[!._]*/[._]*",
                    f"{prefix}/[!._]*/[!._]*/*",
                )
                direct, nested, deeper_entries = pool.map(
                    self._files.globStatus, map(self._path_type, patterns)
                )
                paths = [entry.getPath() for entry in (*direct, *nested)]
                hidden_paths += [
                    path.toString()
                    for path in paths
                    if self._files.getContentSummary(path).getLength()
                ]
                prefix += "/[!._]*/[!._]*"
        return hidden_paths

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was written by someone else")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use this only for entries that the caller has just created."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_type(self._path, name)


class Journal:
    """A single-writer log of numbered JSON entries in a folder. The latest entry supersedes all earlier ones.

    With `forget`, each write deletes the previous entry written by this instance.
    """

    def __init__(self, spark: SparkSession, path: str, forget: bool = False) -> None:
        self._folder = Folder(spark, path)
        self._forget = forget
        self._number, self._note = 0, None
        self._written: str | None = None

    def newest(self) -> dict | None:
        """Return the latest entry, if any.

        A stream adds one entry per micro-batch, so the folder is listed only if there is no known entry to start from.
        """
        version = self._number
        if not version or not self._folder.has(_journal_file_name(version)):
            names = [name for name in self._folder.names() if name.endswith(".json")]
            version = int(names[-1].removesuffix(".json")) if names else 0
        while self._folder.has(_journal_file_name(version + 1)):
            version += 1
        if version > self._number:
            self._number, self._note = version, json.loads(
                self._folder.read_text(_journal_file_name(version))
            )
        return self._note

    def add(self, entry: dict) -> None:
        """Append `entry` after the one last returned by `newest`. Fail if another writer has appended since."""
        name = _journal_file_name(self._number + 1)
        self._folder.add_text(name, json.dumps(entry))
        if self._forget and self._written:
            self._folder.remove(self._written)
        self._number, self._note, self._written = self._number + 1, entry, name


def _journal_file_name(version: int) -> str:
    return f"{version:012d}.json"
