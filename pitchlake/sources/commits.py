"""A commit log of atomically written JSON files, on any file system that Spark supports."""

from __future__ import annotations

import json
from bisect import bisect_left
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from pitchlake.runtime import resolve_hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first, making this job's snapshot stale."""


class CommitLog:
    """A directory of sequential commit files: ``0000000001.json``, ``0000000002.json``, etc."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._files, self._folder = resolve_hadoop_path(spark, log_dir)

    def latest_number(self) -> int:
        """Return the latest commit version, or 0 if the log is empty.

        Streaming jobs produce many commits. Versions are contiguous, so an exponential search
        finds the latest without listing the directory.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._record(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, version: int) -> dict:
        """Read and parse the commit file for ``version``."""
        stream = self._files.open(self._record(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, version: int, content: dict) -> None:
        """Add a commit atomically by writing a hidden temporary file and renaming it."""
        temp_path = self._folder.suffix(f"/.draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        commit_path = self._record(version)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise ConcurrentWriteError(
                f"{commit_path.toString()} was written by another job."
            )

    def _record(self, version: int) -> JavaObject:
        return self._folder.suffix(f"/{version:010d}.json")
