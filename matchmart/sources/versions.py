"""Versioned job output with atomic commits.

A job writes its datasets to new subfolders, then commits a small manifest listing the subfolders
of each dataset. Readers use the latest manifest. Partial output from a failed job is therefore
never visible, a rerun replaces data without deleting files, and readers get snapshot isolation.
Only one job may write to a folder at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, substring_index

from matchmart.sources import files


@dataclass(frozen=True)
class Version:
    """A snapshot of a folder: each dataset's subfolders, oldest first, and the job's progress."""

    spark: SparkSession
    root: str
    number: int = 0
    datasets: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def paths(self, dataset: str) -> list[str]:
        """Return the dataset's subfolder paths, or an empty list if it was never written."""
        return [
            f"{self.root}/{subfolder}" for subfolder in self.datasets.get(dataset, [])
        ]

    def table(self, dataset: str, schema: str) -> DataFrame:
        """Read all rows of a Parquet dataset."""
        return self.spark.read.schema(schema).parquet(*self.paths(dataset))

    def since(self, from_version: "Version") -> "Version":
        """Return this version restricted to the subfolders written after ``from_version``."""
        added = {
            dataset: [
                path
                for path in subfolders
                if path not in from_version.datasets.get(dataset, [])
            ]
            for dataset, subfolders in self.datasets.items()
        }
        return replace(self, datasets=added)


class Transaction:
    """Stages writes for the next version, ``after``, which starts as a copy of ``before``."""

    def __init__(self, before: Version):
        self.before = before
        self.after = Version(
            before.spark,
            before.root,
            before.number + 1,
            {**before.datasets},
            {**before.progress},
        )
        self._subfolder = f"{self.after.number:08d}-{uuid.uuid4().hex[:8]}"

    def replace(self, dataset: str) -> str:
        """Register and return an output path that replaces the dataset's subfolders."""
        return self._next_to(dataset, [])

    def extend(self, dataset: str) -> str:
        """Register and return an output path that is appended to the dataset's subfolders."""
        return self._next_to(dataset, self.before.datasets.get(dataset, []))

    def _next_to(self, dataset: str, retained_subfolders: list[str]) -> str:
        self.after.datasets[dataset] = [
            *retained_subfolders,
            f"{dataset}/{self._subfolder}",
        ]
        return self.after.paths(dataset)[-1]


def version_from_path(path_column: str = "_metadata.file_path") -> Column:
    """Extract the number of the version that wrote a row from its source file path."""
    subfolder = split_part(col(path_column), lit("/"), lit(-2))
    return substring_index(subfolder, "-", 1).cast("bigint")


@dataclass(frozen=True)
class VersionedFolder:
    """A folder of datasets that are committed together atomically."""

    spark: SparkSession
    root: str

    def current(self) -> Version:
        """Return the latest committed version, or an empty one if there are no commits."""
        file_names = files.list_names(self.spark, f"{self.root}/_versions")
        numbers = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        return self.at(max(numbers, default=0))

    def at(self, number: int) -> Version:
        """Return the committed version with this number. Version 0 is empty."""
        if number == 0:
            return Version(self.spark, self.root)
        if not files.exists(self.spark, self._manifest(number)):
            raise FileNotFoundError(f"There is no version {number} in {self.root}")
        manifest = json.loads(files.read_text(self.spark, self._manifest(number)))
        return Version(self.spark, self.root, number, **manifest)

    @contextmanager
    def change(self, from_scratch: bool = False) -> Iterator[Transaction]:
        """Open a transaction that commits unless the block raises or another job commits first.

        With ``from_scratch``, it starts from an empty snapshot and replaces all existing datasets.
        """
        current = self.current()
        txn = Transaction(
            replace(current, datasets={}, progress={}) if from_scratch else current
        )
        yield txn
        new_version = txn.after
        if (new_version.datasets, new_version.progress) != (
            txn.before.datasets,
            txn.before.progress,
        ):
            manifest = {
                "datasets": new_version.datasets,
                "progress": new_version.progress,
            }
            manifest_json = json.dumps(manifest, indent=2, sort_keys=True)
            files.create_text_atomically(
                self.spark, self._manifest(new_version.number), manifest_json
            )

    def _manifest(self, number: int) -> str:
        return f"{self.root}/_versions/{number:08d}.json"
