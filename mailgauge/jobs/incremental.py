"""Incrementally update the published summaries as files are added or removed, reading each file only once.

A store is a folder containing:

* ``processed/processed_files/``: the processed-file log, and its copy ``processed_files.json``;
* ``results/<name>_summary/``: the published CSV summaries, with a version marker identifying the files they cover;
* ``_state/``: the state for the next run, with the same version number as the log;
* ``rebuilds/``: the summaries and log replaced by each rebuild, and the list of files it found missing.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge import storage
from mailgauge.functions.measures import sum_or_zero
from mailgauge.jobs.file_log import FileLog, FileSet, LogChange
from mailgauge.operators import summaries
from mailgauge.operators.classification import (
    compute_flags_checksum,
    join_endpoint_flags,
    build_flag_lookup,
)
from mailgauge.operators.cleaning import KEEP_NAN, CleaningRules
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import (
    ALL_SUMMARIES,
    STACKED_COLUMNS,
    TOTAL_COLUMNS,
    SummarySpec,
)
from mailgauge.scratch import checkpoint, checkpoint_with_metrics
from mailgauge.sources.deliveries import ExtractSource, FolderExtractSource
from mailgauge.sources.manifests import write_name_arrays
from mailgauge.sources.stamps import (
    VERSION_MARKER_FILE,
    CorruptStateError,
    VersionMarker,
    read_version_marker,
    validate_version_size,
    stamping,
    has_version_marker,
)
from mailgauge.sources.summary_folders import (
    get_summary_path,
    has_summary,
    read_summaries,
    write_summaries,
)
from mailgauge.sources.tables import create_empty_table, read_table
from mailgauge.sources.versions import VersionedTable
from mailgauge.sources.zip_list import read_zip_list

logger = logging.getLogger(__name__)

# Paths of the log, the state and the default ZIP list, relative to the store root.
LOG_FOLDER = "processed/processed_files"
TOTALS_FOLDER = "_state/totals"
FILE_TOTALS_FOLDER = "_state/file_totals"
AVERAGES_FOLDER = "_state/averages"
ZIP_LIST_FILE = "zips/rural_zips.csv"
_EDITION = ", ZIP edition "


@dataclass(frozen=True)
class Update:
    """Result of a run. ``rows_read`` is the row count before cleaning; ``per_file`` breaks it down by ``path``."""

    change: LogChange
    rows_read: int
    per_file: DataFrame

    @classmethod
    def without_reading(cls, change: LogChange) -> "Update":
        return cls(
            change,
            0,
            create_empty_table(
                change.files.sparkSession, {"path": "string", "rows": "bigint"}
            ),
        )

    @property
    def new_files(self) -> int:
        return self.change.size


@dataclass(frozen=True)
class Store(ABC):
    """Base class for the exact and unweighted merge strategies."""

    spark: SparkSession
    root: str
    kinds: Sequence[SummarySpec] = ALL_SUMMARIES
    rules: CleaningRules = KEEP_NAN

    @property
    def log(self) -> FileLog:
        return FileLog(self.spark, f"{self.root}/{LOG_FOLDER}")

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def keys(self) -> list[str]:
        """The grouping keys used to aggregate new rows."""
        return summaries.get_grain_keys(self.kinds)

    def total_columns(self, *extra_keys: str) -> dict[str, str]:
        return {
            **dict.fromkeys(
                [*summaries.get_grain_keys(self.kinds), *extra_keys], "string"
            ),
            **TOTAL_COLUMNS,
        }

    def published(self) -> DataFrame:
        """Read the published CSV summaries into one stacked DataFrame."""
        return read_summaries(self.spark, self.results, self.kinds)

    def update(self, source: ExtractSource, flags: Lookup) -> Update:
        """Merge unprocessed files and commit them to the log. Writes nothing if there are no new files."""
        change = self.log.plan_additions(source.files())
        update = self.merge(change, source, flags)
        self.log.commit(change)
        logger.info(
            "%d new files, %d rows read, %d files logged",
            change.size,
            update.rows_read,
            change.after.count,
        )
        return update

    def receipts(self, update: Update) -> DataFrame:
        """Return the stored log, with ``is_new`` marking the update's files and ``rows_read`` their row counts."""
        counts = update.per_file.union(update.change.added().selectExpr("path", "0L"))
        by_path = counts.union(self.log.read().selectExpr("path", "NULL")).groupBy(
            "path"
        )
        return by_path.agg(
            F.expr("count(rows) > 0 AS is_new"), F.expr("sum(rows) AS rows_read")
        )

    @abstractmethod
    def merge(self, change: LogChange, source: ExtractSource, flags: Lookup) -> Update:
        """Apply the change and publish the resulting summaries, without committing the log."""

    def _read(
        self, change: LogChange, chunks: Iterable[DataFrame], flags: Lookup
    ) -> tuple[DataFrame, Update]:
        """Aggregate the chunks into totals and, in the same pass, count each file's rows before cleaning."""
        totals = create_empty_table(self.spark, self.total_columns(*self.keys))
        update = Update.without_reading(change)
        for chunk in chunks:
            helper_cols = {"usable": self.rules.usable(), "path": F.col("file_name")}
            flagged = join_endpoint_flags(
                self.rules.settle_nans(chunk), flags, self.keys
            ).withColumns(helper_cols)
            grouped = flagged.groupingSets(
                [("usable", *self.keys), ("path",)], "usable", *self.keys, "path"
            )
            aggregated, metrics = checkpoint_with_metrics(
                grouped.agg(F.count("*").alias("rows"), *summaries.total_agg_exprs()),
                rows=sum_or_zero(F.when(F.isnotnull("path"), F.col("rows"))),
            )
            totals = totals.unionByName(
                aggregated.filter("usable").drop(*helper_cols, "rows")
            )
            per_file = update.per_file.union(aggregated.select("path", "rows").dropna())
            update = Update(change, update.rows_read + metrics["rows"], per_file)
        return totals, update

    def _require_log(self, change: LogChange) -> None:
        """Raise if the log has been lost. An interrupted run leaves the summaries at most one version ahead of it."""
        marker = read_version_marker(self.spark, self.results)
        if marker and marker.version > change.before.version + 1:
            raise CorruptStateError(
                f"{self.results} is of {marker.note}, but the log is at {change.before.version}"
            )

    def _is_published(self, files: FileSet) -> bool:
        """Return whether the summaries already cover these files (nothing is new, or an interrupted run wrote them).

        Raises if the summary folders have lost data since they were written.
        """
        marker = read_version_marker(self.spark, self.results)
        if marker is None:
            # Summaries migrated from elsewhere are assumed to match the log migrated with them.
            return files.version == 0 and not has_version_marker(
                self.spark, self.results
            )
        validate_version_size(self.spark, marker)
        return marker.note == files.note


@dataclass(frozen=True)
class SummaryStore(Store):
    """Store that merges counts and sums, so its summaries always match a full recompute over the logged files.

    The totals record the cleaning rules and ZIP edition used to compute them. An update with different ones fails
    before writing, until the store is rebuilt.

    A ``retractable`` store also keeps per-file totals, so a file can be retracted after it is deleted. They are
    partitioned by *load*, the log version that wrote them, and a run rewrites only the loads with retracted files.
    """

    retractable: bool = False

    @property
    def keys(self) -> list[str]:
        return super().keys + (["file_name"] if self.retractable else [])

    def totals_of(self, files: FileSet, edition: str | None = None) -> DataFrame:
        """Return the totals for a log version. Raises unless they match its files, these rules and the edition."""
        return self._totals.rows_of(self._stamp_of(files, edition))

    def merge(self, change: LogChange, source: ExtractSource, flags: Lookup) -> Update:
        self._require_log(change)
        edition = compute_flags_checksum(flags)
        old = self.totals_of(change.before, edition)
        latest = self._totals.latest()
        # An interrupted run may have published the same files with different rules.
        is_compatible = not change.size or (
            latest and latest.note == self._describe(change.after, edition)
        )
        if self._is_published(change.after) and is_compatible:
            return Update.without_reading(change)
        new, update = self._read(change, source.portions(change.added()), flags)
        with stamping(
            self.spark, self.results, change.after.version, change.after.note
        ):
            self._write_summaries(
                self._store(change.after, edition, old, new) if change.size else old,
                self.results,
            )
        return update

    def retract(self, present: DataFrame) -> DataFrame:
        """Retract the logged files whose ``path`` is not in ``present``, and return their totals.

        The remaining totals are re-aggregated instead of subtracting the retracted ones, so a retracted NaN
        or very large value cannot affect the result.
        """
        if not self.retractable:
            raise ValueError(
                "Only a retractable store knows what each file has contributed"
            )
        change = self.log.plan_withdrawals(present)
        self._require_log(change)
        marker = self._stamp_of(change.before)
        removed = change.withdrawn().toDF("file_name")
        totals = self._totals.rows_of(marker)
        retracted = checkpoint(
            self._file_totals(totals).join(removed, "file_name", "left_semi")
        )
        if not self._is_published(change.after):
            with stamping(
                self.spark, self.results, change.after.version, change.after.note
            ):
                if change.size:
                    affected = F.col("load").isin(_get_load_ids(retracted))
                    remaining = (
                        self._file_totals(totals.filter(affected))
                        .join(removed, "file_name", "left_anti")
                        .drop("load")
                    )
                    totals = self._store(
                        change.after,
                        marker.note.partition(_EDITION)[2],
                        totals.filter(~affected),
                        remaining,
                    )
                self._write_summaries(totals, self.results)
        self.log.commit(change)
        logger.info(
            "%d files withdrawn, %d files logged", change.size, change.after.count
        )
        return retracted

    def rebuild(self, source: ExtractSource, flags: Lookup) -> str:
        """Re-read the logged files and recompute totals and summaries with this store's rules and the given flags.

        Only the log is required, so this can also migrate an externally maintained store. Files that no longer exist
        are dropped from the log. Returns the archive folder holding their ``missing_files`` table and the previous
        ``results`` and ``processed_files``. A failed rebuild leaves the summaries and log unchanged.
        """
        change = self.log.plan_rebuild(source.files())
        new, update = self._read(change, source.portions(change.logged()), flags)
        archive = f"{self.root}/rebuilds/{storage.make_timestamped_name(f'version-{change.after.version}')}"
        change.withdrawn().write.parquet(f"{archive}/missing_files")
        write_name_arrays(
            change.files.filter("logged_before"),
            change.before.count,
            f"{archive}/processed_files",
        )
        totals = self._store(
            change.after, compute_flags_checksum(flags), self._totals.rows_of(None), new
        )
        with stamping(
            self.spark, f"{archive}/draft", change.after.version, change.after.note
        ):
            self._write_summaries(totals, f"{archive}/draft")

        archived, current, staged = (
            [
                f"{folder}/{VERSION_MARKER_FILE}",
                *[get_summary_path(folder, spec) for spec in ALL_SUMMARIES],
            ]
            for folder in (f"{archive}/results", self.results, f"{archive}/draft")
        )
        # Move the version marker out first and in last, so it never marks a mix of old and new summaries as valid.
        with storage.moving(
            self.spark,
            [*zip(current, archived), *zip(reversed(staged), reversed(current))],
        ):
            self.log.commit(change)
        logger.info(
            "%d rows of %d files read; %d files are gone",
            update.rows_read,
            change.after.count,
            change.size,
        )
        return archive

    @property
    def _totals(self) -> VersionedTable:
        columns = (
            self.total_columns("load") if self.retractable else self.total_columns()
        )
        return VersionedTable(self.spark, f"{self.root}/{TOTALS_FOLDER}", columns)

    def _describe(self, files: FileSet, edition: str) -> str:
        rules = f"margins up to {self.rules.max_margin}, NaN {'skipped' if self.rules.nan_is_missing else 'kept'}"
        return f"{files.note}, {rules}, by {' and '.join(self.keys)}{_EDITION}{edition}"

    def _stamp_of(
        self, files: FileSet, edition: str | None = None
    ) -> VersionMarker | None:
        if not files.count:
            return None
        marker = self._totals.latest(before=files.version + 1)
        actual = marker.note if marker else "none"
        expected = self._describe(files, edition or actual.partition(_EDITION)[2])
        if actual != expected:
            raise CorruptStateError(
                f"Rebuild the store: {self._totals.path} should be of {expected}; found {actual}"
            )
        return marker

    def _file_totals(self, totals: DataFrame) -> DataFrame:
        """Return the per-file breakdown of ``totals``. Raises if the record counts do not reconcile."""
        columns = self.total_columns("file_name", "load")
        loads = _get_load_ids(totals)
        if not loads:
            return create_empty_table(self.spark, columns)
        per_file = read_table(
            self.spark, f"{self.root}/{FILE_TOTALS_FOLDER}", columns
        ).filter(F.col("load").isin(loads))
        if (
            per_file.agg(F.sum("records")).first()
            != totals.agg(F.sum("records")).first()
        ):
            raise CorruptStateError(f"{self.root}/{FILE_TOTALS_FOLDER} has lost data")
        return per_file

    def _store(
        self, files: FileSet, edition: str, old: DataFrame, new: DataFrame
    ) -> DataFrame:
        """Merge the old and new totals and write them under the version of ``files``."""
        if self.retractable:
            folder = f"{self.root}/{FILE_TOTALS_FOLDER}/load={files.version}"
            new.write.mode("overwrite").parquet(folder)
            new = read_table(self.spark, folder, self.total_columns()).withColumn(
                "load", F.lit(str(files.version))
            )
        keys = [name for name in self._totals.columns if name not in TOTAL_COLUMNS]
        totals = summaries.merge_totals(old.unionByName(new), *keys)
        return self._totals.write(totals, files.version, self._describe(files, edition))

    def _write_summaries(self, totals: DataFrame, results: str) -> None:
        write_summaries(summaries.roll_up(totals, self.kinds), results, self.kinds)


def _get_load_ids(totals: DataFrame) -> list[str]:
    """Collect the distinct load IDs. Each run adds at most one, regardless of its file or row count."""
    return [row.load for row in totals.select("load").distinct().collect()]


@dataclass(frozen=True)
class UnweightedSummaryStore(Store):
    """Store that updates each average to the unweighted mean of its previous value and the new files' average.

    It requires only the log and the CSV folders, so it can continue an existing series computed this way.
    It keeps no totals, so switching to exact updates requires a rebuild.
    """

    def merge(self, change: LogChange, source: ExtractSource, flags: Lookup) -> Update:
        if storage.exists(self.spark, f"{self.root}/{TOTALS_FOLDER}"):
            raise ValueError(
                f"{self.root} holds exact summaries, which an unweighted merge would spoil for good"
            )
        self._require_log(change)
        if self._is_published(change.after):
            return Update.without_reading(change)
        old = self._saved_copy(change.before)
        new, update = self._read(change, source.portions(change.added()), flags)
        merged = summaries.merge_unweighted(old, summaries.roll_up(new, self.kinds))
        with stamping(
            self.spark, self.results, change.after.version, change.after.note
        ):
            write_summaries(merged, self.results, self.kinds)
        return update

    def _saved_copy(self, files: FileSet) -> DataFrame:
        """Get or create a backup of the summaries for these files, so a restart can read them after the overwrite.

        Existing summaries are included even if they have no accompanying log.
        """
        backups = VersionedTable(
            self.spark, f"{self.root}/{AVERAGES_FOLDER}", STACKED_COLUMNS
        )
        latest = backups.latest()
        if latest and latest.note == files.note:
            return backups.rows_of(latest)
        if (
            len({has_summary(self.spark, self.results, spec) for spec in self.kinds})
            > 1
        ):
            raise CorruptStateError(f"{self.results} has lost some of its summaries")
        return backups.write(self.published(), files.version, files.note)


def load_store_flags(
    spark: SparkSession, root: str, zip_list_path: str | None = None
) -> Lookup:
    return build_flag_lookup(
        read_zip_list(spark, zip_list_path or f"{root}/{ZIP_LIST_FILE}")
    )


def run_update(
    spark: SparkSession,
    root: str,
    zip_list_path: str | None = None,
    kinds: Sequence[SummarySpec] = ALL_SUMMARIES,
    listing: DataFrame | None = None,
) -> Update:
    """Run the incremental job for a store whose gzip extracts land in its root folder.

    If ``listing`` (the store's inventory table) is given, it is used instead of listing the folder.
    """
    source = FolderExtractSource(spark, root, listing)
    return SummaryStore(spark, root, kinds).update(
        source, load_store_flags(spark, root, zip_list_path)
    )


def run_rebuild(
    spark: SparkSession,
    root: str,
    zip_list_path: str | None = None,
    kinds: Sequence[SummarySpec] = ALL_SUMMARIES,
    listing: DataFrame | None = None,
) -> str:
    """Rebuild a store from the logged files in its root folder, so that ``run_update`` can resume."""
    source = FolderExtractSource(spark, root, listing)
    return SummaryStore(spark, root, kinds).rebuild(
        source, load_store_flags(spark, root, zip_list_path)
    )
