"""The current scores table: one row per lane, product and week, partitioned by week."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mailgauge.functions.dates import is_in_dates
from mailgauge.operators.restatements import (
    SCORE_COLUMNS,
    upsert_latest_scores,
    aggregate_scores_by_file,
)
from mailgauge.scratch import materialize
from mailgauge.sources.snapshots import SnapshotStore
from mailgauge.sources.tables import repartition_for_write

_SCORES = "scores"


@dataclass(frozen=True)
class CurrentScores:
    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        snapshots = SnapshotStore(self.spark, self.path)
        return snapshots.read(snapshots.parts(), _SCORES, SCORE_COLUMNS)

    def upsert(self, valid_df: DataFrame) -> None:
        """Upsert valid rows with an ``arrived_at`` column: insert new keys and update restated ones.

        Only the affected weekly partitions are read and rewritten, as a new version. Each stored score
        records its source file's arrival time, so merges are idempotent and independent of file order.
        """
        updates_df = materialize(aggregate_scores_by_file(valid_df))
        snapshots = SnapshotStore(self.spark, self.path)
        # Safe to collect: the size is bounded by the number of calendar dates, not the row count.
        weeks = [
            row.period_start
            for row in updates_df.select("period_start").distinct().collect()
        ]
        merged_df = upsert_latest_scores(
            self.read().filter(is_in_dates("period_start", weeks)), updates_df
        )
        new_parts = snapshots.write(
            repartition_for_write(merged_df, "period_start"), _SCORES, "period_start"
        )
        if replaced_partitions := {part.partition for part in new_parts}:
            snapshots.publish(
                [
                    part
                    for part in snapshots.parts()
                    if part.partition not in replaced_partitions
                ]
                + new_parts
            )
