"""A small versioned state, stored as sequentially numbered snapshot files. Only the latest is read."""

import json
from typing import Any

from pyspark.sql import SparkSession

from crossledger.storage.folders import Folder


class Journal:
    """An append-only log of JSON state snapshots under ``path``, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = Folder(spark, path)
        self._state: Any = None
        self.number = 0

    def latest(self) -> Any:
        """Return the latest state, or ``None`` if there is none.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        version, step = self.number, 1
        while self._files.has(_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._files.has(_name(version + step)):
                version += step
        if version > self.number:
            self.number, self._state = version, json.loads(
                self._files.read(_name(version))
            )
        return self._state

    def record(self, state: Any) -> None:
        """Write ``state`` as the next version. Fails if a concurrent writer committed that version first."""
        self._files.write(_name(self.number + 1), json.dumps(state).encode())
        self.number, self._state = self.number + 1, state


def _name(version: int) -> str:
    return f"{version:08d}.json"
