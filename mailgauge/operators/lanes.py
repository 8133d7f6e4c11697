"""Metrics for lanes, the ordered pairs of origin and destination ZIP. All functions expect usable rows.

Each report first aggregates by lane, which also reduces skew by spreading a hub ZIP across its lanes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import (
    TARGET,
    round_for_comparison,
    mean_from_totals,
    reaches,
    sum_or_zero,
)
from mailgauge.functions.zips import is_known_zip, is_rural, pad_zip
from mailgauge.operators.classification import join_origin_dest_flags, join_zip_flag
from mailgauge.operators.components import connected_components
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.ordering import get_top_n
from mailgauge.operators.summaries import TOTAL_COLUMNS, aggregate_totals
from mailgauge.scratch import materialize

LANE_KEYS = ("orgn_zip_5", "dest_zip_5")
# Minimum number of rows required to score a lane.
MIN_LANE_RECORDS = 3


def pad_lane_zips(df: DataFrame) -> DataFrame:
    return df.withColumns({zip_col: pad_zip(zip_col) for zip_col in LANE_KEYS})


def prepare_lane_rows(usable_df: DataFrame) -> DataFrame:
    """Keep rows with a known destination and pad both ZIPs."""
    return pad_lane_zips(usable_df.filter(is_known_zip("dest_zip_5")))


def compute_lane_scores(
    usable_df: DataFrame, min_records: int = MIN_LANE_RECORDS
) -> DataFrame:
    by_lane = prepare_lane_rows(usable_df).groupBy(*LANE_KEYS)
    scores_df = by_lane.agg(
        F.count("*").alias("records"),
        F.avg("score").alias("avg_score"),
        F.avg("avg_days_to_delr").alias("avg_days"),
    )
    return scores_df.filter(F.col("records") >= min_records)


def build_zip_scorecard(usable_df: DataFrame, flags: Lookup) -> DataFrame:
    """Compute delivery metrics for the mail sent and received by each ZIP."""
    lanes_df = aggregate_totals(pad_lane_zips(usable_df), *LANE_KEYS)
    endpoints_df = lanes_df.select(
        F.stack(
            F.lit(2), F.lit("sent"), "orgn_zip_5", F.lit("received"), "dest_zip_5"
        ).alias("side", "zip"),
        is_known_zip("dest_zip_5").alias("is_lane"),
        *TOTAL_COLUMNS,
    )

    def build_metrics(side: str) -> list[Column]:
        side_totals = {
            name: F.when(F.col("side") == side, F.col(name)) for name in TOTAL_COLUMNS
        }
        return [
            sum_or_zero(side_totals["records"]).alias(f"{side}_records"),
            mean_from_totals(side_totals["score_sum"], side_totals["records"]).alias(
                f"{side}_score"
            ),
            mean_from_totals(side_totals["days_sum"], side_totals["days_count"]).alias(
                f"{side}_days"
            ),
        ]

    destination_count = F.count_if((F.col("side") == "sent") & F.col("is_lane")).alias(
        "destinations"
    )
    zips_df = (
        endpoints_df.filter(is_known_zip("zip"))
        .groupBy("zip")
        .agg(*build_metrics("sent"), *build_metrics("received"), destination_count)
    )
    return join_zip_flag(zips_df, flags, "zip", "flag").select(
        "zip", "flag", *zips_df.columns[1:]
    )


def find_worst_rural_lanes(
    usable_df: DataFrame, flags: Lookup, top_n: int = 100
) -> DataFrame:
    """Return the lanes with the lowest on-time rate among those with a rural origin or destination."""
    lanes_df = compute_lane_scores(usable_df)
    rural_df = (
        join_origin_dest_flags(lanes_df, flags)
        .filter(is_rural() | is_rural("dest_rural_urban"))
        .select(*lanes_df.columns)
    )
    return get_top_n(rural_df, [round_for_comparison("avg_score"), *LANE_KEYS], top_n)


def compute_direction_gaps(
    usable_df: DataFrame, min_records: int = MIN_LANE_RECORDS
) -> DataFrame:
    """Compare both directions of each ZIP pair. Grouping by the unordered pair avoids a self-join."""
    origin, destination = map(F.col, LANE_KEYS)
    directions = {"ab": origin < destination, "ba": origin > destination}
    metrics = {
        "records": (F.count, "score"),
        "score": (F.avg, "score"),
        "days": (F.avg, "avg_days_to_delr"),
    }
    pairs_df = (
        prepare_lane_rows(usable_df)
        .groupBy(
            F.least(*LANE_KEYS).alias("zip_a"), F.greatest(*LANE_KEYS).alias("zip_b")
        )
        .agg(
            *[
                agg_func(F.when(condition, F.col(measure))).alias(
                    f"{metric}_{direction}"
                )
                for metric, (agg_func, measure) in metrics.items()
                for direction, condition in directions.items()
            ]
        )
    )
    score_ab = round_for_comparison("score_ab")
    score_ba = round_for_comparison("score_ba")
    worse_direction = (
        F.when(score_ab < score_ba, "ab")
        .when(score_ba < score_ab, "ba")
        .otherwise("equal")
    )
    return pairs_df.filter(
        F.least("records_ab", "records_ba") >= min_records
    ).withColumn("worse_direction", worse_direction)


def compute_weekly_turnover(usable_df: DataFrame) -> DataFrame:
    """Count the lanes per week that are new, continuing from the previous week, or returning after a gap.

    The national rate is affected by changes in lane mix. ``like_for_like_change`` controls for this: it is
    the mean change in score over the continuing lanes.
    """
    by_lane_week = (
        prepare_lane_rows(usable_df)
        .dropna(subset="period_start")
        .groupBy(*LANE_KEYS, "period_start")
    )
    # Each window partition holds one lane, with only one row per week.
    lane_window = Window.partitionBy(*LANE_KEYS).orderBy("day")
    changes_df = by_lane_week.agg(
        F.unix_date("period_start").alias("day"), F.avg("score").alias("score")
    ).select(
        "period_start",
        (F.row_number().over(lane_window) == 1).alias("is_new"),
        (F.col("score") - F.max("score").over(lane_window.rangeBetween(-7, -7))).alias(
            "change"
        ),
    )
    return changes_df.groupBy("period_start").agg(
        F.count("*").alias("lanes"),
        F.count_if("is_new").alias("new_lanes"),
        F.count("change").alias("continuing_lanes"),
        F.count_if(~F.col("is_new") & F.isnull("change")).alias("returning_lanes"),
        F.avg("change").alias("like_for_like_change"),
    )


def late_lane_clusters(usable_df: DataFrame, target: float = TARGET) -> DataFrame:
    """Find connected components of ZIPs linked, in either direction, by lanes that miss the target.

    One large cluster suggests a network-wide problem; many small ones suggest local problems. Each cluster is
    identified by its smallest ZIP.
    """
    late_lanes_df = compute_lane_scores(usable_df).filter(
        ~reaches("avg_score", target) & (F.col("orgn_zip_5") != F.col("dest_zip_5"))
    )
    edges_df = materialize(late_lanes_df.select(*LANE_KEYS))
    out_degrees_df = edges_df.groupBy(F.col("orgn_zip_5").alias("node")).count()
    members_df = materialize(
        connected_components(edges_df).join(out_degrees_df, "node", "left")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("node").alias("cluster"),
        F.count("*").alias("cluster_zips"),
        F.sum("count").alias("cluster_lanes"),
    )
    enriched_df = Lookup.of(clusters_df, "component", bound=members_df).attach(
        members_df
    )
    return enriched_df.select(
        F.col("node").alias("zip"), "cluster", "cluster_zips", "cluster_lanes"
    )
