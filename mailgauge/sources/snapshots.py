"""Versioned snapshots of large tables that are updated a few partitions at a time.

Parquet folders are immutable. A version is a manifest of such folders, so a commit is one small, atomic write:
readers never see partial changes, a failed run loses no data, and old versions stay readable.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mailgauge import storage
from mailgauge.schemas import to_ddl
from mailgauge.sources.stamps import CorruptStateError
from mailgauge.sources.tables import STRICT_OPTIONS, create_empty_table
from mailgauge.sources.versions import VersionStore

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """A manifest entry: one folder of a ``table``, its ``partition`` value as a string, and its data file count."""

    table: str
    folder: str
    partition: str | None
    files: int


@dataclass(frozen=True)
class SnapshotStore:
    """Snapshots of one or more tables that are committed together. Versions start at 1; version 0 is empty."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        latest = VersionStore(self.spark, f"{self.path}/current").latest()
        return latest.version if latest else 0

    def parts(self, version: int | None = None) -> list[Part]:
        """Return the parts in a version's manifest, defaulting to the current version."""
        current_version = self.version()
        version = current_version if version is None else version
        if not 0 <= version <= current_version:
            raise ValueError(f"{self.path} has no version {version}")
        manifest_json = (
            storage.read_text(self.spark, self._list_of(version)) if version else "[]"
        )
        try:
            return [Part(*part) for part in json.loads(manifest_json)]
        except (ValueError, TypeError) as error:
            raise CorruptStateError(
                f"Version {version} of {self.path} cannot be read"
            ) from error

    def publish(self, parts: Sequence[Part]) -> int:
        """Commit the parts as the next version and return its number."""
        version = self.version() + 1
        storage.write_text(self.spark, self._list_of(version), json.dumps(parts))
        VersionStore(self.spark, f"{self.path}/current").store(
            lambda _folder: None, version
        )
        return version

    def write(
        self, df: DataFrame, table: str, partition_column: str | None = None
    ) -> list[Part]:
        """Write new parts, which are not visible to readers until published."""
        folder = f"{table}/write={uuid.uuid4().hex}"
        writer = df.write.option("maxRecordsPerFile", 0)
        writer.parquet(f"{self.path}/{folder}", partitionBy=partition_column)
        if partition_column is None:
            return [self._part(table, folder, None)]
        names = [
            name
            for name in storage.iter_folder_names(self.spark, f"{self.path}/{folder}")
            if name.startswith(partition_column)
        ]
        return [
            self._part(table, f"{folder}/{name}", name.partition("=")[2])
            for name in sorted(names)
        ]

    def read(
        self, parts: Sequence[Part], table: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the parts that belong to the table. Raise if their file count does not match the manifest."""
        parts = [part for part in parts if part.table == table]
        if not parts:
            return create_empty_table(self.spark, columns)
        reader = self.spark.read.schema(to_ddl({**columns, "write": "string"})).options(
            **STRICT_OPTIONS
        )
        folders = [storage.escape_glob(f"{self.path}/{part.folder}") for part in parts]
        with storage.batched_listing(self.spark):
            df = reader.option("basePath", f"{self.path}/{table}").parquet(*folders)
        if storage.count_input_files(df) != sum(part.files for part in parts):
            raise CorruptStateError(
                f"{self.path}/{table} no longer has the files it was published with"
            )
        return df.select(*columns)

    def _list_of(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _part(self, table: str, folder: str, partition_value: str | None) -> Part:
        file_count = storage.count_glob_matches(
            self.spark, storage.escape_glob(f"{self.path}/{folder}") + "/part-*"
        )
        return Part(
            table,
            folder,
            None if partition_value == NULL_PARTITION else partition_value,
            file_count,
        )
