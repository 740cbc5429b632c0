"""A table's transaction log: one small numbered file per commit, listing the active directories.

Version numbers are contiguous, so a few file existence checks find the latest. The table directory
is never listed, so reads stay fast as the commit history grows.
"""

import json
from typing import NamedTuple

from minutebook.sources.filesystem import FileSystem


class Folder(NamedTuple):
    """A directory of Parquet files in the table, with its size in bytes."""

    name: str
    size: int


class Version(NamedTuple):
    """Table state after a commit: an optional base ``snapshot`` plus ``changes``, oldest first."""

    number: int = 0
    snapshot: Folder | None = None
    changes: tuple[Folder, ...] = ()
    last_increment: int = -1


class TableLog:
    """Transaction log for the table at ``path``. Version 0 is the state before any commit."""

    def __init__(self, fs: FileSystem, path: str) -> None:
        self._fs = fs
        self._folder = f"{path}/_log"
        self._known = Version()

    def latest(self) -> Version:
        """Return the latest committed version, using exponential search from the cached one."""
        number, step = self._known.number, 1
        while self._fs.exists(self._file(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            if self._fs.exists(self._file(number + step)):
                number += step
        if number > self._known.number:
            _, snapshot, changes, increment = json.loads(
                self._fs.read_text(self._file(number))
            )
            folders = tuple(Folder(*folder) for folder in changes)
            self._known = Version(
                number, snapshot and Folder(*snapshot), folders, increment
            )
        return self._known

    def append(self, version: Version) -> None:
        """Commit ``version`` with a single rename. Fails if another writer has used its number."""
        with self._fs.staging(self._folder) as staging:
            self._fs.write_text(f"{staging}/version", json.dumps(version))
            self._fs.move(f"{staging}/version", self._file(version.number))
        self._known = version

    def _file(self, number: int) -> str:
        return f"{self._folder}/{number:08d}.json"
