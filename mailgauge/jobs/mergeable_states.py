"""Compact, mergeable aggregates for computing metrics over any time range without rescanning the source rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators import history, sketches
from mailgauge.sources.tables import (
    repartition_for_write,
    read_partitioned,
    overwrite_partitions,
    replace_table,
)
from mailgauge.sources.versions import VersionedTable


@dataclass(frozen=True)
class DailyTotals:
    """Counts and sums partitioned by arrival date. ``summaries.roll_up`` turns any subset of days into summaries."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, history.DAILY_COLUMNS)

    def store(self, df: DataFrame) -> None:
        """Overwrite the partition of each arrival date in ``df``, which must hold all its valid, flagged rows."""
        overwrite_partitions(
            repartition_for_write(history.daily_totals(df), "batch_day"),
            self.path,
            "batch_day",
        )

    def replay(self, df: DataFrame, day: date) -> None:
        """Overwrite only the partition for ``day``. If ``df`` has no rows for that day, the partition is emptied."""
        totals = history.daily_totals(df.filter(history.batch_day() == day))
        replace_table(
            totals.drop("batch_day"), f"{self.path}/batch_day={day.isoformat()}"
        )


@dataclass(frozen=True)
class LaneSketches:
    """Sketches of the distinct lanes measured, one per flag and week, each at most 16 KB."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, sketches.WEEKLY_SKETCH_COLUMNS)

    def add(self, flagged: DataFrame, batch: int = 0) -> DataFrame:
        """Merge a batch of valid, flagged rows into the weekly sketches and return the stored sketches.

        Batch IDs must increase. A batch whose ID is not above the latest is treated as already merged and skipped.
        """
        latest = self.table.latest()
        stored = self.table.rows_of(latest)
        if latest and batch <= latest.version:
            return stored
        combined = stored.unionByName(sketches.build_weekly_lane_sketches(flagged))
        return self.table.write(sketches.merge_lane_sketches(combined), batch)
