"""Imputation of missing or invalid rural/urban flags from neighbouring ZIPs and each ZIP's outbound mail."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import TARGET, clamp, nan_to_null
from mailgauge.functions.zips import is_classified, is_five_digits, is_rural, pad_zip
from mailgauge.models.logistic import fit_log_odds, sigmoid
from mailgauge.operators.classification import deduplicate_zip_flags
from mailgauge.scratch import checkpoint_with_metrics

# Prefix lengths used to group neighbouring ZIPs, from coarsest to finest.
PREFIX_LENGTHS = (2, 3, 4)
# Pseudo-count that shrinks a ZIP's mean score towards the on-time target.
DAMPING_RECORDS = 10


def _prefix_log_odds(length: int) -> Column:
    """Return the leave-one-out log odds of being rural among training ZIPs with the same prefix (fewer than 1,000).

    Excluding the ZIP's own ``label`` avoids target leakage, keeping labelled and unlabelled ZIPs comparable.
    """
    # Partitioning by the shorter prefixes too lets all prefix lengths share one shuffle.
    prefix_window = Window.partitionBy(
        *[F.substring("zip", 1, size) for size in PREFIX_LENGTHS if size <= length]
    )

    def count_neighbours(label: int) -> Column:
        indicator = F.col("label").eqNullSafe(label).cast("int")
        return F.sum(indicator).over(prefix_window) - indicator

    return F.log((count_neighbours(1) + 1) / (count_neighbours(0) + 1))


def impute_flags(
    df: DataFrame, zip_list: DataFrame, held_out_digit: str = "7"
) -> DataFrame:
    """Predict ``rural_probability`` for each valid, unclassified ZIP that is in ``zip_list`` or appears as an origin.

    Classified ZIPs ending in ``held_out_digit`` are excluded from training and also scored, so that
    predictions can be evaluated against their ``known_flag``.
    """
    score = nan_to_null("score")
    surplus = F.sum(F.when(score.isNotNull(), clamp(score, 0.0, 1.0) - TARGET)) / (
        F.count(score) + DAMPING_RECORDS
    )
    origin_stats = df.groupBy(pad_zip("orgn_zip_5").alias("zip")).agg(
        F.log1p(F.count("*")).alias("volume"), (100 * surplus).alias("surplus_pct")
    )
    flags = deduplicate_zip_flags(zip_list).select(
        F.col("zip_code").alias("zip"),
        F.when(is_classified(), F.col("rural_urban")).alias("known_flag"),
    )
    zips = (
        flags.join(origin_stats, "zip", "full")
        .filter(is_five_digits("zip"))
        .fillna(0.0)
    )
    is_held_out = F.col("zip").endswith(held_out_digit)
    labelled = zips.withColumn(
        "label", F.when(~is_held_out, is_rural("known_flag").cast("int"))
    )

    features = F.array(*map(_prefix_log_odds, PREFIX_LENGTHS), "volume", "surplus_pct")
    features_df, metrics = checkpoint_with_metrics(
        labelled.withColumn("features", features), examples=F.count("label")
    )
    features_df = features_df.withColumns(
        {"features": array_to_vector(F.col("features")), "weight": F.lit(1.0)}
    )
    probability = sigmoid(
        fit_log_odds(features_df.filter("label IS NOT NULL"), metrics["examples"])
    )
    return features_df.filter("label IS NULL").select(
        "zip", "known_flag", probability.alias("rural_probability")
    )
