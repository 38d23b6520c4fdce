"""Versioned output folders that stay consistent if a job is interrupted.

Every write goes to a new numbered subfolder and is committed by creating an empty marker file of the same name in
``_log/<number>``. Nothing is overwritten or deleted: a rerun supersedes earlier output, and readers never see a
partially written version. Each folder supports one writer at a time.

Versions are looked up by number or through the ``_labels/<label>`` index, so the root folder is never listed and write
cost does not grow with the number of versions.
"""

from __future__ import annotations

import itertools
import json
import logging
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

FULL = "full"

_LABEL = re.compile(r"\w[\w.-]*", re.ASCII)
# A second attempt at version 7 is named 000007.1-<label>.
_VERSION_NAME = re.compile(rf"([0-9]+)(?:\.[0-9]+)?-({_LABEL.pattern})", re.ASCII)
_REPORT_FILE_NAME = "report.json"


class Version(NamedTuple):
    """The sequence number, label and path of a version subfolder."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A sequence of write-once versions on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Committed versions are immutable, so their metadata is safe to cache.
        self._seen: dict[int, Version] = {}
        self._sizes: dict[int, int] = {}
        self._newest_seen = 0

    def add(self, write: Callable[[str], None], label: str = FULL) -> str:
        """Call ``write`` with a new version's path, commit the version and return the path."""
        _validate_label(label)
        number = self._newest_number() + 1
        if number > 1:
            # Indexing a version by label is deferred to the next write, so that a commit is a single atomic step.
            _, prev_label, prev_path = self._version(number - 1)
            if not self._exists(
                label_marker := f"{self.path}/_labels/{prev_label}{prev_path.removeprefix(self.path)}"
            ):
                self._create(label_marker, b"")
        attempt_suffixes = itertools.chain(
            [""], (f".{attempt}" for attempt in itertools.count(1))
        )
        candidate_names = (
            f"{number:06d}{suffix}-{label}" for suffix in attempt_suffixes
        )
        name = next(
            name for name in candidate_names if not self._exists(f"{self.path}/{name}")
        )
        write(f"{self.path}/{name}")
        self._create(f"{self.path}/_log/{number}/{name}", b"")
        return f"{self.path}/{name}"

    def finished(self, label: str | None = None) -> Iterator[Version]:
        """Iterate over committed versions, newest first, optionally filtered by ``label``."""
        versions = map(self._version, range(self._newest_number(), 0, -1))
        if label is None:
            return versions
        _validate_label(label)
        candidates = {
            *itertools.islice(versions, 1),
            *self._marked_in(f"_labels/{label}"),
        }
        return (
            version
            for version in sorted(candidates, reverse=True)
            if version.label == label
        )

    def exists(self, label: str | None = None) -> bool:
        """Return whether any committed version exists, optionally filtered by ``label``."""
        return next(self.finished(label), None) is not None

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        version = next(self.finished(), None)
        if version is None:
            raise FileNotFoundError(f"nothing finished was found in {self.path}")
        return version.path

    def size(self, version: Version) -> int:
        """Return the size of a committed version in bytes."""
        if version.number not in self._sizes:
            self._sizes[version.number] = self._files.getContentSummary(
                self._as_path(version.path)
            ).getLength()
        return self._sizes[version.number]

    def add_report(self, report: dict[str, Any]) -> str:
        """Write a small metrics report as JSON to a new version and return the version's path."""
        content = json.dumps(report, indent=2, default=str).encode()
        return self.add(
            lambda path: self._create(f"{path}/{_REPORT_FILE_NAME}", content)
        )

    def latest_report(self) -> dict[str, Any]:
        """Read the report written by the last ``add_report`` call."""
        return json.loads(
            self.spark.read.text(f"{self.latest()}/{_REPORT_FILE_NAME}", wholetext=True)
            .first()
            .value
        )

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search from the cached one. Relies on contiguous numbering."""
        step = 1
        while step:
            if self._version(self._newest_seen + step):
                self._newest_seen, step = self._newest_seen + step, 2 * step
            else:
                step //= 2
        return self._newest_seen

    def _version(self, number: int) -> Version | None:
        if number not in self._seen:
            self._seen.update(
                (number, version) for version in self._marked_in(f"_log/{number}")
            )
        return self._seen.get(number)

    def _marked_in(self, subfolder: str) -> Iterator[Version]:
        folder = f"{self.path}/{subfolder}"
        for status in (
            self._files.listStatus(self._as_path(folder))
            if self._exists(folder)
            else ()
        ):
            if match := _VERSION_NAME.fullmatch(status.getPath().getName()):
                yield Version(int(match[1]), match[2], f"{self.path}/{match[0]}")

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._as_path(path))

    def _create(self, path: str, content: bytes) -> None:
        stream = self._files.create(self._as_path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()


def store_report(spark: SparkSession, output_dir: str, report: dict[str, Any]) -> None:
    """Write a job's metrics to ``<output_dir>/report`` and log them."""
    logger.info(
        "report in %s: %s",
        VersionedFolder(spark, f"{output_dir}/report").add_report(report),
        report,
    )


def _validate_label(label: str) -> None:
    if not _LABEL.fullmatch(label):
        raise ValueError(
            f"a version label may hold only letters, digits, '.', '_' and '-': {label!r}"
        )
