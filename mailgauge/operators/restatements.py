"""Score restatements: a later file's score for a lane, product and week supersedes an earlier file's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import round_for_comparison
from mailgauge.operators.lanes import LANE_KEYS, pad_lane_zips

SCORE_KEYS = {
    **dict.fromkeys(LANE_KEYS, "string"),
    "prodt": "string",
    "period_start": "date",
}
SCORE_COLUMNS = {
    **SCORE_KEYS,
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "records": "bigint",
    "avg_score": "double",
}


def aggregate_scores_by_file(df: DataFrame) -> DataFrame:
    """Aggregate scores by file, lane, product and week. Expects usable rows with ``arrived_at``."""
    by_file = pad_lane_zips(df).groupBy(*SCORE_KEYS, "file_name", "arrived_at")
    return by_file.agg(F.count("*").alias("records"), F.avg("score").alias("avg_score"))


def upsert_latest_scores(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Keep each key's score from the latest-arriving file, regardless of merge order. Ties keep the current row."""
    union_df = current_df.withColumn("incoming", F.lit(False)).unionByName(
        incoming_df.withColumn("incoming", F.lit(True))
    )
    latest_first = Window.partitionBy(*SCORE_KEYS).orderBy(
        F.desc("arrived_at"), F.desc("file_name"), "incoming"
    )
    # Spark applies this filter within each task before the shuffle, so a frequently restated key causes no skew.
    return (
        union_df.withColumn("place", F.row_number().over(latest_first))
        .filter("place = 1")
        .drop("place", "incoming")
    )


def compute_weekly_revisions(df: DataFrame) -> DataFrame:
    """Count restated scores per week and measure how much they changed from their initial values."""
    arrival_order = F.struct("arrived_at", "file_name")
    by_key = aggregate_scores_by_file(df).groupBy(*SCORE_KEYS)
    scores_df = by_key.agg(
        F.count("*").alias("files"),
        F.min_by("avg_score", arrival_order).alias("first"),
        F.max_by("avg_score", arrival_order).alias("current"),
    )
    revision = F.when(F.col("files") > 1, F.abs(F.col("current") - F.col("first")))
    return scores_df.groupBy("period_start").agg(
        F.count("*").alias("scores"),
        F.count(revision).alias("restated"),
        F.count_if(round_for_comparison(revision) > 0).alias("changed"),
        F.avg("first").alias("first_score"),
        F.avg("current").alias("current_score"),
        F.avg(revision).alias("avg_revision"),
    )
