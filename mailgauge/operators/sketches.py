"""Single-pass approximate aggregations with fixed memory per group, avoiding a full shuffle of all lanes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.zips import is_classified, is_known_zip
from mailgauge.operators.lanes import LANE_KEYS, prepare_lane_rows, pad_lane_zips
from mailgauge.operators.service import DISTRICT_KEYS, PERCENTILES
from mailgauge.scratch import checkpoint
from mailgauge.session import overridden

# 2^14 HyperLogLog registers: 8 KB per sketch and a standard error of 0.8 percent.
HLL_BITS = 14
WEEKLY_SKETCH_COLUMNS = {
    "rural_urban": "string",
    "period_start": "date",
    "records": "bigint",
    "sketch": "binary",
}
# By default, Spark falls back to sort-based aggregation at 128 groups per task. Grouping by district and flag exceeds that.
SKETCH_AGG_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": 512}


def _checkpoint_with_hash_aggregation(agg_df: DataFrame) -> DataFrame:
    with overridden(agg_df.sparkSession, SKETCH_AGG_SETTINGS):
        return checkpoint(agg_df)


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch aggregate over the ZIP columns, skipping rows where the last column's ZIP is unknown."""
    return F.hll_sketch_agg(
        F.when(is_known_zip(columns[-1]), F.xxhash64(*columns)), HLL_BITS
    )


def estimate_distinct_lanes(flagged_df: DataFrame) -> DataFrame:
    """Estimate distinct origin, destination and lane counts per district and rural flag."""
    distinct_columns = {
        "origins": LANE_KEYS[:1],
        "destinations": LANE_KEYS[1:],
        "lanes": LANE_KEYS,
    }
    estimates = [
        F.hll_sketch_estimate(_distinct_sketch(*columns)).alias(name)
        for name, columns in distinct_columns.items()
    ]
    grouped = pad_lane_zips(flagged_df).groupBy(*DISTRICT_KEYS)
    return _checkpoint_with_hash_aggregation(
        grouped.agg(F.count("*").alias("records"), *estimates)
    )


def build_weekly_lane_sketches(flagged_df: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of distinct lanes per rural flag and week."""
    lanes_df = prepare_lane_rows(
        flagged_df.filter(is_classified() & F.isnotnull("period_start"))
    )
    return lanes_df.groupBy("rural_urban", "period_start").agg(
        F.count("*").alias("records"), _distinct_sketch(*LANE_KEYS).alias("sketch")
    )


def merge_lane_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge weekly sketches built from disjoint sets of rows. A lane in multiple sketches is counted once."""
    return sketches_df.groupBy("rural_urban", "period_start").agg(
        F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_cumulative_lanes(sketches_df: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct lane counts using only the weekly sketches."""
    cumulative_window = Window.partitionBy("rural_urban").orderBy("period_start")
    return sketches_df.select(
        "rural_urban",
        "period_start",
        "records",
        F.hll_sketch_estimate("sketch").alias("week_lanes"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "lanes_to_date"
        ),
    )


def estimate_days_percentiles(
    flagged_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate delivery-day percentiles per product and rural flag, with relative rank error at most ``rank_error``."""
    days = F.col("avg_days_to_delr")
    quantiles = F.percentile_approx(
        days,
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    estimates = [
        quantiles[i].alias(f"p{percentile}_days")
        for i, percentile in enumerate(percentiles)
    ]
    grouped = flagged_df.filter(days.isNotNull()).groupBy("prodt", "rural_urban")
    return _checkpoint_with_hash_aggregation(
        grouped.agg(F.count("*").alias("records"), *estimates)
    )


def find_heavy_hitter_lanes(
    valid_df: DataFrame, share: float = 0.0005, num_merge_groups: int = 256
) -> DataFrame:
    """Return every lane with at least ``share`` of the rows, and none with less than ``share / 2``.

    Frequent-items sketches avoid shuffling all lanes. They are sized to keep the frequency error below
    ``share / 4``, and the reporting threshold is ``0.75 * share``. Per-task sketches are first merged
    into ``num_merge_groups`` groups, so no single task has to read them all.
    """
    # A sketch that tracks n items has a count error of at most 3.5 / n of the total row count.
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    origin, destination = map(F.col, LANE_KEYS)
    lanes_df = prepare_lane_rows(valid_df).select(
        (F.spark_partition_id() % num_merge_groups).alias("group"),
        F.concat(F.length(origin), F.lit(":"), origin, destination).alias("lane"),
    )
    partial_sketches_df = lanes_df.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(lane, {max_items_tracked})").alias("sketch"),
    )
    # Unlike a global aggregate, grouping by a constant returns no row for empty input. Spark cannot combine zero sketches.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_records"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    counts_df = merged_df.select(
        "total_records", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )

    origin_length = F.split("item", ":", 2)[0].cast("int")
    zip_pair = F.split("item", ":", 2)[1]
    return counts_df.filter(
        F.col("count") >= 0.75 * share * F.col("total_records")
    ).select(
        F.left(zip_pair, origin_length).alias("orgn_zip_5"),
        F.substr(zip_pair, origin_length + 1).alias("dest_zip_5"),
        F.col("count").alias("records"),
        "total_records",
    )
