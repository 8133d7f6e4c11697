"""Service profiles: k-means clustering of origin ZIPs by on-time rate, delivery days and next-day rate.

Centroids are initialised from equal-sized buckets of on-time rate rather than at random, so results are deterministic
and fit at least as well as that bucketing. Spark's ``KMeans`` does not support custom initialisation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import DECIMALS, round_for_comparison
from mailgauge.functions.zips import pad_zip
from mailgauge.models.linear_system import ConvergenceError
from mailgauge.operators.ordering import add_running_total
from mailgauge.scratch import checkpoint, checkpoint_with_metrics, collect_metrics

# The clustering features are the per-ZIP means of these measures.
PROFILE_METRICS = {
    "avg_score": "score",
    "avg_days": "avg_days_to_delr",
    "avg_score_plus_1": "score_plus_1",
}
SCALED_FEATURES = tuple(f"standard_{name}" for name in PROFILE_METRICS)
MAX_STEPS = 500

# Maps each non-empty cluster to its coordinates in ``SCALED_FEATURES`` order.
Centroids = dict[int, list[float]]


def _standardise_features(zips: DataFrame) -> DataFrame:
    """Add the ``SCALED_FEATURES`` columns, standardised across ZIPs to mean 0 and variance 1."""
    moments = {
        name: F.array(F.avg(name), F.stddev_pop(name)) for name in PROFILE_METRICS
    }
    zips, metrics = checkpoint_with_metrics(zips, **moments)

    def standardise(name: str) -> Column:
        mean, stddev = metrics[name]
        return (
            (F.col(name) - mean) / stddev
            if (stddev or 0.0) > 10**-DECIMALS
            else F.lit(0.0)
        )

    return zips.withColumns(
        dict(zip(SCALED_FEATURES, map(standardise, PROFILE_METRICS)))
    )


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Return a SQL expression for the ID of the cluster whose centroid is nearest to the row."""

    def squared_distance_sql(centroid: list[float]) -> str:
        return " + ".join(
            f"pow({feature} - ({value}D), 2)"
            for feature, value in zip(SCALED_FEATURES, centroid)
        )

    candidates = [
        f"struct({squared_distance_sql(centroid)} AS distance, {cluster} AS group)"
        for cluster, centroid in centroids.items()
    ]
    return f"array_min(array({', '.join(candidates)})).group"


def _update_centroids(
    zips: DataFrame, k: int, assignment_sql: str, previous_sql: str
) -> tuple[Centroids, float]:
    """Return the centroids for a cluster assignment, and the fraction of ZIPs reassigned since the previous one."""

    def centroid_sql(cluster: int) -> str:
        return f"array({', '.join(f'avg(if(group = {cluster}, {feature}, NULL))' for feature in SCALED_FEATURES)})"

    metrics = collect_metrics(
        zips.selectExpr(
            *SCALED_FEATURES,
            f"{assignment_sql} AS group",
            f"{previous_sql} AS previous",
        ),
        centres=F.expr(f"array({', '.join(map(centroid_sql, range(k)))})"),
        moved=F.expr("coalesce(avg(int(group != previous)), 0)"),
    )
    return {
        cluster: centroid
        for cluster, centroid in enumerate(metrics["centres"])
        if None not in centroid
    }, metrics["moved"]


def cluster_origin_zips(
    valid_df: DataFrame, k: int = 4, min_records: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the origin ZIPs into ``k`` segments, numbered from 1 by ascending on-time rate.

    Converges when the fraction of ZIPs that would change cluster is at most ``tolerance``.
    """
    by_zip = valid_df.dropna(subset=list(PROFILE_METRICS.values())).groupBy(
        pad_zip("orgn_zip_5").alias("zip")
    )
    means = [F.avg(source).alias(name) for name, source in PROFILE_METRICS.items()]
    profiles = by_zip.agg(F.count("*").alias("records"), *means).filter(
        F.col("records") >= min_records
    )
    ranked = add_running_total(
        _standardise_features(profiles),
        F.lit(1),
        [round_for_comparison("avg_score"), "zip"],
    )
    zips = checkpoint(
        ranked.withColumn("cut", F.expr(f"int((running - 1) * {k} div total)"))
    )

    assignment_sql = "cut"
    centroids, _ = _update_centroids(zips, k, assignment_sql, assignment_sql)
    for _ in range(MAX_STEPS):
        next_assignment_sql = (
            _nearest_centroid_sql(centroids) if centroids else assignment_sql
        )
        next_centroids, reassigned_fraction = _update_centroids(
            zips, k, next_assignment_sql, assignment_sql
        )
        if reassigned_fraction <= tolerance:
            # Centroids sort by their first feature, the on-time rate.
            sorted_ids = ", ".join(map(str, sorted(centroids, key=centroids.get)))
            return zips.selectExpr(
                *profiles.columns,
                f"int(array_position(array({sorted_ids}), {assignment_sql})) AS segment",
            )
        assignment_sql = next_assignment_sql
        centroids = next_centroids
    raise ConvergenceError(f"The segments still change after {MAX_STEPS} steps")
