"""File operations that Spark's readers and writers don't provide, for any Hadoop file system.

There is deliberately no general delete: only staging directories created here are ever removed.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
OUTGOING_SUFFIX = ".outgoing"


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> str:
        """The path of the parent directory."""
        return self.path.rpartition("/")[0]


def _backup_path(parent: str, name: str) -> str:
    return f"{parent}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}/{name}"


class FileSystem:
    """Wrapper for the file system containing ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(root)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.is_mounted = self._fs.getUri().getScheme() == "file"

    @property
    def root(self) -> str:
        """The fully qualified root path, normalized so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._root).toString()

    def mounted_path(self, path: str) -> str:
        """Convert ``path`` to a local OS path. Requires ``is_mounted``."""
        local_path = re.sub(r"\Afile:(//[^/]*)?", "", path)
        if os.path.isabs(local_path):
            return os.path.normpath(local_path)
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        if self.is_mounted:
            return os.path.exists(self.mounted_path(path))
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        """Return the files and directories matching a glob pattern, sorted by path."""
        statuses = self._fs.globStatus(self._path(pattern)) or ()
        return sorted(
            FileEntry(
                status.getPath().toString(), status.isDirectory(), status.getLen()
            )
            for status in statuses
        )

    def matches_any(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, creating parent directories. Fails if the file exists."""
        if self.is_mounted:
            path = self.mounted_path(path)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "xb") as file:
                file.write(text.encode())
            return
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def publish(self, staged: str, target: str) -> None:
        """Rename a staged file or directory to ``target``, backing up any old one in ``_replaced``.

        During the swap, the old version is kept next to the target with ``OUTGOING_SUFFIX``.
        If the swap is interrupted, readers can find it there and the next call cleans it up.
        """
        target = target.rstrip("/")
        if self.exists(target):
            self._retire_outgoing(target)
            self.move(target, target + OUTGOING_SUFFIX)
        self.move(staged, target)
        self._retire_outgoing(target)

    def publish_each(self, staged: str, target: str) -> None:
        """Move each subdirectory of ``staged`` into ``target``. Requires ``is_mounted``.

        Existing directories with the same names are backed up in ``_replaced``; others are kept.
        """
        if not self.exists(target):
            self.move(staged, target)
            return
        staged = self.mounted_path(staged)
        target = self.mounted_path(target)
        backup_dir = _backup_path(*os.path.split(target))
        for name in os.listdir(staged):
            if os.path.exists(f"{target}/{name}"):
                os.makedirs(backup_dir, exist_ok=True)
                os.rename(f"{target}/{name}", f"{backup_dir}/{name}")
            os.rename(f"{staged}/{name}", f"{target}/{name}")

    def _retire_outgoing(self, target: str) -> None:
        if self.exists(outgoing := target + OUTGOING_SUFFIX):
            target_path = self._fs.makeQualified(self._path(target))
            self.move(
                outgoing,
                _backup_path(str(target_path.getParent()), target_path.getName()),
            )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        # Single files go through Hadoop, which also moves their checksum files.
        if self.is_mounted and os.path.isdir(source_dir := self.mounted_path(source)):
            target = self.mounted_path(target)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.rename(source_dir, target)
            return
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)
