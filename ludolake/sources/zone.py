"""Named datasets under one root directory, replaced atomically so that readers never see a partial write.

Spark's overwrite mode deletes a table before it writes the new one. Here each write goes to a new directory instead,
which becomes visible when a manifest referencing it is appended to the dataset's commit log::

    <root>/<name>/v000000001-3f2a9c1e/
    <root>/<name>/v000000002-b41d07aa/      an in-progress, failed or rejected write
    <root>/<name>/_log/000000001            points to the current version, or to all current partitions

Manifests are numbered consecutively, so the latest is found with a few existence checks and no directory listing. In
a multi-dataset transaction, manifests take effect only once the zone-level log, `<root>/_commits`, references them.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from posixpath import basename
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ludolake.operators.shape import Schema
from ludolake.sources.filesystem import (
    create_marker,
    exists,
    matching_paths,
    read_marker,
)
from ludolake.sources.formats import PARQUET, FileFormat

PART = "part"


@dataclass(frozen=True)
class _CommitLog:
    """An append-only log stored as a directory of JSON entries numbered from 1."""

    spark: SparkSession
    folder: str

    def length(self) -> int:
        def is_missing(number: int) -> bool:
            return not exists(self.spark, self._path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def entry(self, number: int) -> dict:
        return json.loads(read_marker(self.spark, self._path(number))) if number else {}

    def append(self, build_entry: Callable[[dict], dict]) -> int:
        """Append an entry built from the latest one and return its number. On a write conflict, rebuild and retry."""
        while True:
            last_number = self.length()
            with suppress(FileExistsError):
                create_marker(
                    self.spark,
                    self._path(last_number + 1),
                    json.dumps(build_entry(self.entry(last_number))),
                )
                return last_number + 1

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:09d}"


@dataclass(frozen=True)
class Draft:
    """Data that is written but not yet visible to readers, and the metadata (`notes`) to publish with it."""

    zone: "Zone"
    name: str
    path: str
    rows: DataFrame
    notes: Mapping = field(default_factory=dict)

    def publish(self) -> DataFrame:
        """Make this the dataset's current version and return its rows."""
        self.zone.announce(self, awaits_commit=False)
        return self.rows


class Zone:
    """A directory of published datasets."""

    def __init__(
        self, spark: SparkSession, root: str, committed: Mapping[str, int] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._commits = _CommitLog(spark, f"{self.root}/_commits")
        self._pinned = committed

    def as_of_now(self) -> "Zone":
        """Return a view pinned to the current commit, for consistent reads of datasets published together."""
        return Zone(self.spark, self.root, self._committed())

    def draft(
        self, name: str, rows: DataFrame, file_format: FileFormat = PARQUET, **notes
    ) -> Draft:
        """Stage the next version of a dataset so that it can be validated before it is published."""
        path = self._next_version(name)
        file_format.write(rows, path)
        return Draft(
            self, name, path, file_format.read(self.spark, [path], rows.schema), notes
        )

    def replace(
        self, name: str, rows: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Overwrite an entire dataset and return a DataFrame that reads the new version."""
        return self.draft(name, rows, file_format).publish()

    def announce(self, staged: Draft, awaits_commit: bool) -> int:
        """Append a staged write's manifest to its dataset's log and return the entry number."""
        manifest = {
            "version": basename(staged.path),
            "notes": staged.notes,
            "awaits_commit": awaits_commit,
        }
        return self._log(staged.name).append(lambda _: manifest)

    def publish_together(self, staged_writes: Iterable[Draft]) -> None:
        """Publish all staged writes atomically. If interrupted at any point, readers see none of them."""
        manifest_numbers = {
            staged.name: self.announce(staged, awaits_commit=True)
            for staged in staged_writes
        }
        self._commits.append(lambda committed: committed | manifest_numbers)

    def has(self, name: str) -> bool:
        """Return whether the dataset has been published."""
        return bool(self._current(name)[0])

    def location(self, name: str) -> str:
        """Return the path of the current version."""
        return self.version(name)[0]

    def version(self, name: str) -> tuple[str, dict]:
        """Return the path of the current version and the metadata published with it."""
        number, manifest = self._current(name)
        if not number:
            raise FileNotFoundError(
                f"No dataset {name} is published under {self.root}."
            )
        return f"{self.root}/{name}/{manifest['version']}", manifest["notes"]

    def notes(self, name: str) -> dict:
        """Return the current version's metadata, or an empty dict if the dataset was never published."""
        return self._current(name)[1].get("notes", {})

    def read(
        self, name: str, schema: Schema, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Read the current version of a dataset."""
        return file_format.read(self.spark, [self.location(name)], schema)

    def replace_parts(
        self,
        name: str,
        rows: DataFrame,
        label: Column,
        file_format: FileFormat = PARQUET,
        labels: Sequence[str] = (),
        retired: Collection[str] = (),
    ) -> None:
        """Atomically overwrite the partitions whose labels occur in `rows`, leaving other partitions unchanged.

        Partitions listed in `labels` are also overwritten, and become empty if `rows` has no data for them. Partitions
        listed in `retired` are dropped in the same commit.
        """
        path = self._next_version(name)
        file_format.write(rows.withColumn(PART, label), path, [PART])
        for partition_label in labels:
            create_marker(self.spark, f"{path}/{PART}={partition_label}/_REPLACED")
        subdirs = map(basename, matching_paths(self.spark, f"{path}/{PART}=*"))
        self.exchange_parts(
            name,
            path,
            {subdir.removeprefix(f"{PART}="): subdir for subdir in subdirs},
            retired,
        )

    def exchange_parts(
        self,
        name: str,
        path: str,
        added: Mapping[str, str],
        retired: Collection[str],
        **notes,
    ) -> None:
        """Atomically drop the `retired` partitions and publish `added`, a map of labels to subdirectories of `path`."""

        def build_next_manifest(manifest: dict) -> dict:
            partitions = {
                label: subdir
                for label, subdir in manifest.get("parts", {}).items()
                if label not in retired
            }
            partitions |= {
                label: f"{basename(path)}/{subdir}".rstrip("/")
                for label, subdir in added.items()
            }
            return {
                "version": basename(path),
                "notes": notes,
                "parts": dict(sorted(partitions.items())),
            }

        self._log(name).append(build_next_manifest)

    def parts(self, name: str) -> dict[str, str]:
        """Return the path of each current partition, keyed and sorted by label."""
        partitions = self._current(name)[1].get("parts", {})
        return {
            label: f"{self.root}/{name}/{subdir}"
            for label, subdir in partitions.items()
        }

    def read_parts(
        self, name: str, schema: Schema, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Read all current partitions of a dataset."""
        return file_format.read(self.spark, list(self.parts(name).values()), schema)

    def superseded(self, name: str) -> list[str]:
        """Return the paths of old versions that new readers no longer use and can be expired. Reads the entire log."""
        current_number, manifest = self._current(name)
        active_versions = {
            subdir.partition("/")[0] for subdir in manifest.get("parts", {}).values()
        }
        previous_versions = (
            self._log(name).entry(number)["version"]
            for number in range(1, current_number)
        )
        return [
            f"{self.root}/{name}/{version}"
            for version in previous_versions
            if version not in active_versions
        ]

    def _log(self, name: str) -> _CommitLog:
        return _CommitLog(self.spark, f"{self.root}/{name}/_log")

    def _committed(self) -> Mapping[str, int]:
        """Return the last committed manifest number of each dataset ever published in a multi-dataset transaction."""
        return (
            self._commits.entry(self._commits.length())
            if self._pinned is None
            else self._pinned
        )

    def _current(self, name: str) -> tuple[int, dict]:
        """Return the number and contents of the latest visible manifest, or `(0, {})` if there is none."""
        log = self._log(name)
        for number in range(log.length(), 0, -1):
            manifest = log.entry(number)
            if not manifest.get("awaits_commit"):
                return number, manifest
            # A concurrent commit may reference a manifest appended after the log length was read.
            if (committed := self._committed().get(name, 0)) >= number:
                return committed, log.entry(committed)
        return 0, {}

    def _next_version(self, name: str) -> str:
        return (
            f"{self.root}/{name}/v{self._log(name).length() + 1:09d}-{uuid4().hex[:8]}"
        )
