"""Parquet tables with atomic writes.

Spark's built-in overwrite deletes before writing, cannot overwrite its own input, and leaves a partition in
place when its new content is empty. Instead, every write goes to a new directory and is committed by publishing
a small, versioned manifest of the active directories. A job that fails before committing leaves only an orphaned
directory. Nothing is deleted, so a DataFrame remains a snapshot of the table at the time it was read.
Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import Columns, to_ddl, create_empty_df
from cardwatch.storage.folders import Folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_last_seen_versions: dict[str, int] = {}


class Part(NamedTuple):
    """A directory of Parquet files, with its partition date and batch ID, if any."""

    folder: str
    day: str | None
    batch: str | None


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table, optionally partitioned by the date column `partition_by`.

    `defaults` holds SQL expressions for columns that a write omits. `compression` overrides the session's Parquet codec.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    compression: str | None = None

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def create_if_missing(self) -> None:
        if not self.exists():
            self.publish([], replacing=lambda part: False)

    def notes(self) -> dict:
        """Return the metadata committed with the data, such as load progress."""
        return self._current()["notes"]

    def parts(self) -> list[Part]:
        return [Part(*part) for part in self._current()["parts"]]

    def read(self) -> DataFrame:
        """Read the committed rows. Return an empty DataFrame if the table has never been written."""
        return self.scan(self.parts())

    def has_batch(self, batch: str) -> bool:
        """Return whether the batch has an active part. In a partitioned table, an empty batch has none."""
        return any(part.batch == batch for part in self.parts())

    def read_batch(self, batch: str) -> DataFrame:
        return self.read_batches({batch})

    def read_batches(self, batches: Container[str]) -> DataFrame:
        return self.scan(part for part in self.parts() if part.batch in batches)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions. Other partitions are pruned before file listing."""
        requested_days = set(map(str, days))
        return self.scan(part for part in self.parts() if part.day in requested_days)

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> None:
        self.publish(self.write(df), lambda part: True, notes)

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows under a batch ID. Writing the same batch again replaces it, so retries are idempotent."""
        self.publish(self.write(df, batch), replacing=lambda part: part.batch == batch)

    def overwrite_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions present in `df`, and clear any others listed in `days`."""
        parts = self.write(df)
        replaced_days = set(map(str, days)) | {part.day for part in parts}
        self.publish(parts, replacing=lambda part: part.day in replaced_days)

    def write(self, df: DataFrame, batch: str | None = None) -> list[Part]:
        """Cast `df` to the table schema and write it to a new directory, invisible to readers until `publish`."""
        default_exprs = {
            name: sql for name, sql in self.defaults.items() if name not in df.columns
        }
        cast_exprs = (
            f"CAST({default_exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.columns.items()
        )
        folder = f"write=w{uuid4().hex}"
        typed_df = df.selectExpr(*cast_exprs)
        typed_df.write.parquet(
            f"{self.path}/{folder}",
            partitionBy=self.partition_by,
            compression=self.compression,
        )
        return self._parts_in(folder, batch)

    def write_dated(
        self, df: DataFrame, batch: str | None = None
    ) -> tuple[list[Part], DataFrame]:
        """Write `df` in one pass, returning the dated parts and a DataFrame of the rows with a null partition date."""
        parts = self.write(df, batch)
        return [part for part in parts if part.day], self.scan(
            part for part in parts if not part.day
        )

    def publish(
        self,
        parts: Iterable[Part],
        replacing: Callable[[Part], bool],
        notes: Mapping | None = None,
    ) -> None:
        """Atomically commit a version that adds `parts`, drops existing parts matching `replacing` and merges `notes`."""
        current = self._current()
        retained_parts = [
            part for part in current["parts"] if not replacing(Part(*part))
        ]
        version = current["number"] + 1
        manifest = {
            "number": version,
            "parts": [*retained_parts, *parts],
            "notes": {**current["notes"], **(notes or {})},
        }
        self._versions.publish_text(_version_file_name(version), json.dumps(manifest))

    def scan(self, parts: Iterable[Part]) -> DataFrame:
        """Read the given parts, whether or not they are committed."""
        parts = list(parts)
        return (
            self._files(parts).selectExpr(*self.columns)
            if parts
            else create_empty_df(self.spark, self.columns)
        )

    def scan_with_folder(self, parts: Iterable[Part]) -> DataFrame:
        """Read one or more dated parts, adding a `folder` column that identifies each row's part."""
        folder_expr = f"'write=' || write || '/{self.partition_by}=' || {self.partition_by} AS folder"
        return self._files(parts).selectExpr(*self.columns, folder_expr)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned parts, for a retention job to delete once no reader or writer needs them."""
        all_folders = (
            part.folder
            for name in Folder(self.spark, self.path).names()
            for part in self._parts_in(name)
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                set(all_folders) - {part.folder for part in self.parts()}
            )
        ]

    def _files(self, parts: Iterable[Part]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{part.folder}" for part in parts))

    def _parts_in(self, folder: str, batch: str | None = None) -> list[Part]:
        if not self.partition_by:
            return [Part(folder, None, batch)]
        days = {
            name: name.partition("=")[2]
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
        }
        return [
            Part(f"{folder}/{name}", None if day == NULL_PARTITION else day, batch)
            for name, day in days.items()
        ]

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_versions")

    def _current(self) -> dict:
        """Load the latest manifest. Start from this process's cached version, if valid, to avoid a full listing."""
        version = _last_seen_versions.get(self.path, 0)
        if not version or not self._versions.has(_version_file_name(version)):
            version = max(
                (int(name.removesuffix(".json")) for name in self._versions.names()),
                default=0,
            )
        while self._versions.has(_version_file_name(version + 1)):
            version += 1
        if not version:
            return {"number": 0, "parts": [], "notes": {}}
        _last_seen_versions[self.path] = version
        return json.loads(self._versions.read_text(_version_file_name(version)))


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"
