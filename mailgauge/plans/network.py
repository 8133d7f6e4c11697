"""Queries on individual ZIPs and lanes (origin-destination pairs)."""

from pyspark.sql import DataFrame, SparkSession

from mailgauge.models import effects, segments
from mailgauge.operators import lanes
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.plans.inputs import InputTables


def zip_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute outbound and inbound delivery performance for each ZIP."""
    inputs = InputTables(spark, tables)
    return lanes.build_zip_scorecard(inputs.usable(SKIP_NAN), inputs.flags)


def worst_rural_lanes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 100 worst-performing lanes with a rural origin or destination."""
    inputs = InputTables(spark, tables)
    return lanes.find_worst_rural_lanes(inputs.usable(SKIP_NAN), inputs.flags)


def lane_direction_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Compare service in the two directions between each pair of ZIPs."""
    return lanes.compute_direction_gaps(InputTables(spark, tables).usable(SKIP_NAN))


def late_lane_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of ZIPs linked by late lanes, to distinguish network-wide problems from local ones."""
    return lanes.late_lane_clusters(InputTables(spark, tables).usable(SKIP_NAN))


def zip_send_receive_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each ZIP's origin and destination effects, controlling for the ZIPs it exchanges mail with."""
    return effects.estimate_send_receive_effects(
        InputTables(spark, tables).usable(SKIP_NAN)
    )


def zip_service_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster origin ZIPs into four segments by on-time rate, delivery days and next-day rate."""
    return segments.cluster_origin_zips(InputTables(spark, tables).usable(SKIP_NAN))
