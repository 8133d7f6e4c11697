"""The log of processed files, and the changes that a run makes to it.

Writing the next log version is the last step of a run and its commit point. All other outputs of the run are
tagged with that version number, so an interrupted run does not affect any data the log references.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge import storage
from mailgauge.schemas import PATH_COLUMNS
from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.sources.manifests import (
    merge_manifests,
    read_manifest,
    write_name_arrays,
)
from mailgauge.sources.tables import create_empty_table
from mailgauge.sources.versions import VersionStore, get_data_path


@dataclass(frozen=True)
class FileSet:
    """A summary of one log ``version``: the file ``count`` and a ``checksum`` of the file names."""

    version: int
    count: int
    checksum: int

    @property
    def note(self) -> str:
        """The note recorded in the version metadata of an output that covers exactly these files."""
        return f"log version {self.version} with {self.count} files, checksum {self.checksum}"


@dataclass(frozen=True)
class LogChange:
    """A planned change to a log. ``files`` has ``logged_before`` and ``logged_after`` flags for each ``path``."""

    files: DataFrame
    before: FileSet
    after: FileSet

    @property
    def size(self) -> int:
        """The number of files added or removed."""
        return abs(self.after.count - self.before.count)

    def added(self) -> DataFrame:
        return self.files.filter("logged_after AND NOT logged_before").select("path")

    def logged(self) -> DataFrame:
        return self.files.filter("logged_after").select("path")

    def withdrawn(self) -> DataFrame:
        return self.files.filter("logged_before AND NOT logged_after").select("path")


@dataclass(frozen=True)
class FileLog:
    """A versioned log of file names, stored as JSON string arrays under ``path``.

    Version 0 is an externally created log (a single array in ``<path>.json``), or empty if there is none.
    From version 1 on, that file is a copy of the current log for external readers.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        latest = VersionStore(self.spark, self.path).latest()
        return latest.version if latest else 0

    def read(self) -> DataFrame:
        """Return the logged file names. A missing log is treated as empty; a corrupt log raises an error."""
        if latest := VersionStore(self.spark, self.path).latest():
            return read_manifest(self.spark, get_data_path(latest.folder))
        if storage.exists(self.spark, f"{self.path}.json"):
            return read_manifest(self.spark, f"{self.path}.json")
        return create_empty_table(self.spark, PATH_COLUMNS)

    def plan_additions(self, listing_df: DataFrame) -> LogChange:
        """Plan to add each listed ``path`` that is not yet logged. Entries for deleted files are retained."""
        return self._plan(listing_df, logged_after="logged_before OR listed")

    def plan_withdrawals(self, listing_df: DataFrame) -> LogChange:
        """Plan to remove each logged ``path`` that is missing from the listing."""
        return self._plan(listing_df, logged_after="logged_before AND listed")

    def plan_rebuild(self, listing_df: DataFrame) -> LogChange:
        """Like ``plan_withdrawals``, but increment the version even if no files are missing."""
        change = self.plan_withdrawals(listing_df)
        return replace(
            change, after=replace(change.after, version=change.before.version + 1)
        )

    def commit(self, change: LogChange) -> None:
        """Write a new log version unless the change is a no-op, and sync the ``<path>.json`` copy."""
        versions = VersionStore(self.spark, self.path)
        copy_path = f"{self.path}.json"
        write_log = partial(write_name_arrays, change.logged(), change.after.count)
        if changed := change.after != change.before:
            versions.store(write_log, change.after.version)
        latest = versions.latest()
        # The sizes differ if a run stopped after committing the log but before updating the copy.
        if latest and (changed or storage.size(self.spark, copy_path) != latest.size):
            if storage.is_folder(self.spark, copy_path):
                write_log(copy_path)
            else:
                merge_manifests(self.spark, get_data_path(latest.folder), copy_path)

    def _plan(self, listing_df: DataFrame, logged_after: str) -> LogChange:
        all_paths_df = (
            self.read()
            .selectExpr("path", "true AS in_log")
            .union(listing_df.selectExpr("path", "false"))
        )
        status_df = all_paths_df.groupBy("path").agg(
            F.expr("bool_or(in_log) AS logged_before"),
            F.expr("bool_or(NOT in_log) AS listed"),
        )
        count_and_checksum = (
            "array(count_if({0}), coalesce(bit_xor(if({0}, xxhash64(path), 0)), 0))"
        )
        files_df, metrics = checkpoint_with_metrics(
            status_df.selectExpr(
                "path", "logged_before", f"{logged_after} AS logged_after"
            ),
            before=F.expr(count_and_checksum.format("logged_before")),
            after=F.expr(count_and_checksum.format("logged_after")),
        )
        before = FileSet(self.version(), *metrics["before"])
        after = (
            before
            if metrics["after"] == metrics["before"]
            else FileSet(before.version + 1, *metrics["after"])
        )
        return LogChange(files_df, before, after)
