"""Versioned table of joined rows, partitioned by reporting week, with appends, relabelling and compaction."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.functions.zips import is_rural, pad_zip
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import SKIP_NAN, CleaningRules, filter_valid_rows
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import (
    RURAL_URBAN,
    averages,
    roll_up,
    aggregate_totals,
)
from mailgauge.schemas import JOINED_COLUMNS, PATH_COLUMNS
from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.session import overridden
from mailgauge.sources.deliveries import ExtractSource
from mailgauge.sources.snapshots import Part, SnapshotStore
from mailgauge.sources.summary_folders import replace_summary
from mailgauge.sources.tables import repartition_for_write

# More writers would further reduce skew for a hot week, but create more small files for all other weeks.
WRITERS_PER_WEEK = 4
ROWS_PER_FILE = 5_000_000
WEEK = "period_start"
_ROWS, _FILES = "rows", "files"
# Spark sorts a task's rows before a partitioned write, unless the task stays below this number of open files.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": 2}


@dataclass(frozen=True)
class JoinedTable:
    """Table in which every change commits a new snapshot of the rows and their source file names.

    Late-arriving rows are appended to their week's partition, whose existing files are not rewritten until compaction.
    """

    spark: SparkSession
    path: str
    rules: CleaningRules = SKIP_NAN

    @property
    def snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.path)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of a version (default: the current one). Raises if that version is corrupt."""
        return self.snapshots.read(self.snapshots.parts(version), _ROWS, JOINED_COLUMNS)

    def restore(self, version: int) -> int:
        """Roll back to a version by republishing it. Files added after it are treated as new again."""
        return self.snapshots.publish(self.snapshots.parts(version))

    def start_from(self, df: DataFrame, flags: Lookup) -> None:
        """Overwrite the table with ``df``, cleaned and flagged. Use for history whose files will not be ingested."""
        self.snapshots.publish(self._write([df], flags))

    def add_new_files(self, source: ExtractSource, flags: Lookup) -> int:
        """Append the files not yet ingested, and return the version number before the append."""
        base_version = self.snapshots.version()
        parts = self.snapshots.parts(base_version)
        unprocessed = source.files().subtract(
            self.snapshots.read(parts, _FILES, PATH_COLUMNS)
        )
        new_files, metrics = checkpoint_with_metrics(unprocessed, files=F.count("*"))
        if metrics["files"]:
            new_parts = self._write(
                source.portions(new_files), flags
            ) + self.snapshots.write(new_files, _FILES)
            self.snapshots.publish(parts + new_parts)
        return base_version

    def weekly_growth(self, since_version: int) -> DataFrame:
        """Return each week's row count at ``since_version``, the rows added since, and the current rural metrics."""
        previous = self.read(since_version).select(WEEK, F.lit(True).alias("old"))
        current = self.read().select(
            WEEK,
            F.lit(False).alias("old"),
            F.when(is_rural(), F.col("score")).alias("rural"),
        )
        by_week = current.unionByName(previous, allowMissingColumns=True).groupBy(WEEK)
        return by_week.agg(
            F.count_if("old").alias("records_before"),
            F.expr("count_if(NOT old) - count_if(old) AS records_added"),
            F.count("rural").alias("rural_records"),
            F.avg("rural").alias("rural_avg_score"),
        )

    def relabel(self, flags: Lookup, results: str) -> DataFrame:
        """Apply revised flags to the stored rows and rewrite the rural/urban summary in ``results``.

        Returns the origin ZIP count and mail metrics for each pair of old and new flag.
        """
        stored = self.read().withColumnRenamed("rural_urban", "old_flag")
        per_origin = aggregate_totals(
            stored, pad_zip("orgn_zip_5").alias("orgn_zip_5"), "old_flag"
        )
        origins, metrics = checkpoint_with_metrics(
            join_origin_flag(per_origin, flags),
            zips=F.count_if(~F.equal_null("old_flag", "rural_urban")),
        )
        if metrics["zips"]:
            # The files are already partitioned by week, so they are rewritten without a shuffle.
            relabelled = self.snapshots.write(
                join_origin_flag(stored.drop("old_flag"), flags), _ROWS, WEEK
            )
            self.snapshots.publish(
                [part for part in self.snapshots.parts() if part.table != _ROWS]
                + relabelled
            )
        replace_summary(roll_up(origins, [RURAL_URBAN]), results, RURAL_URBAN)
        transitions = origins.groupBy(
            "old_flag", F.col("rural_urban").alias("new_flag")
        )
        return transitions.agg(
            F.count("*").alias("zips"), *averages("avg_score", "avg_days")
        )

    def files_by_week(self) -> Counter[str | None]:
        """Count the data files in each week's partition, keyed by date string."""
        file_counts: Counter[str | None] = Counter()
        for part in self.snapshots.parts():
            if part.table == _ROWS:
                file_counts[part.partition] += part.files
        return file_counts

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact the weekly partitions that have more files than their row count requires.

        Each output file gets its own task, which streams its rows instead of buffering them for a sort.
        """
        sizes = (
            self.read()
            .groupBy(WEEK)
            .agg(F.ceil(F.count("*") / rows_per_file).alias("needed"))
        )
        # Safe to collect: one row per week, regardless of table size.
        target_counts = dict(
            sizes.select(F.col(WEEK).cast("string"), "needed").collect()
        )
        file_counts = self.files_by_week()
        parts = self.snapshots.parts()
        fragmented = {
            p
            for p in parts
            if p.table == _ROWS
            and file_counts[p.partition] > target_counts[p.partition]
        }
        if not fragmented:
            return
        weeks = sorted({part.partition for part in fragmented}, key=str)
        *offsets, num_tasks = accumulate(
            (target_counts[week] for week in weeks), initial=0
        )
        task_ranges = self.spark.createDataFrame(
            [(w, start, target_counts[w]) for w, start in zip(weeks, offsets)],
            "week string, start int, needed int",
        ).select(F.col("week").cast("date").alias(WEEK), "start", "needed")
        # Salting by file name and row index spreads even identical rows and is deterministic across task retries.
        df = self.snapshots.read(list(fragmented), _ROWS, JOINED_COLUMNS)
        df = df.withColumn(
            "ticket", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        task_id = F.expr("int(start + pmod(ticket, needed))")
        assigned = (
            Lookup.of(task_ranges, WEEK, null_keys=True)
            .attach(df)
            .withColumn("task", task_id)
        )
        compacted = assigned.repartitionById(num_tasks, "task").select(*JOINED_COLUMNS)
        with overridden(self.spark, _UNSORTED_WRITE):
            new_parts = self.snapshots.write(compacted, _ROWS, WEEK)
        unchanged_parts = [part for part in parts if part not in fragmented]
        self.snapshots.publish(unchanged_parts + new_parts)

    def _write(self, chunks: Iterable[DataFrame], flags: Lookup) -> list[Part]:
        parts = []
        for chunk in chunks:
            joined = join_origin_flag(
                filter_valid_rows(chunk, self.rules), flags
            ).select(*JOINED_COLUMNS)
            parts += self.snapshots.write(
                repartition_for_write(joined, WEEK, WRITERS_PER_WEEK), _ROWS, WEEK
            )
        return parts
