"""Versioned ZIP classification table, with one row per ZIP, and its change history."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.operators.classification import (
    CLASSIFICATION_COLUMNS,
    classify_zips,
    compare_editions,
)
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.sources.tables import read_partitioned, replace_table
from mailgauge.sources.versions import VersionedTable

CHANGE_COLUMNS = dict.fromkeys(("zip_code", "old_flag", "new_flag", "action"), "string")


@dataclass(frozen=True)
class ZipTable:
    """Stores each ZIP list edition as a version of ``zips``. The change log is retained indefinitely."""

    spark: SparkSession
    path: str

    @property
    def zips(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/zips", CLASSIFICATION_COLUMNS)

    def flags(self) -> Lookup:
        """Return the current edition's flag lookup, which jobs can use instead of a published list."""
        current = self.zips.latest()
        if current is None:
            raise FileNotFoundError(
                f"There is no stored ZIP classification at {self.path}"
            )
        return Lookup.of(
            self.zips.rows_of(current).select("zip_code", "rural_urban"), "zip_code"
        )

    def changes(self) -> DataFrame:
        """Read the change log: every insert, update and delete made by a merge, with its ``edition`` number."""
        return read_partitioned(
            self.spark, f"{self.path}/changes", {**CHANGE_COLUMNS, "edition": "int"}
        )

    def load(self, zip_list: DataFrame) -> DataFrame:
        """Store a published list, marking conflicts, missing flags and invalid codes, and return the table."""
        return self.zips.write(classify_zips(zip_list))

    def merge(self, zip_list: DataFrame) -> DataFrame:
        """Sync the table to a full snapshot of a new edition, and return the action for each ZIP in either edition.

        Writes nothing if the new edition matches the current one.
        """
        current = self.zips.latest()
        diff, metrics = checkpoint_with_metrics(
            compare_editions(self.zips.rows_of(current), classify_zips(zip_list)),
            zips=F.count_if(~F.equal_null("old", "new")),
        )
        actions = diff.select(
            "zip_code", "old.rural_urban", "new.rural_urban", "action"
        ).toDF(*CHANGE_COLUMNS)
        if metrics["zips"]:
            edition = current.version + 1 if current else 1
            replace_table(
                actions.filter("action != 'same'"),
                f"{self.path}/changes/edition={edition}",
            )
            self.zips.write(
                diff.filter("action != 'delete'").select("zip_code", "new.*"), edition
            )
        return actions
