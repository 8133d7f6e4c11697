"""Predict the probability that a lane and product misses the target.

A logistic regression is fitted on product, district, distance and the origin and destination flags.
Per-ZIP origin and destination offsets are then fitted to its residuals.
"""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.digests import row_hash
from mailgauge.functions.measures import TARGET
from mailgauge.functions.zips import label_of, zones_crossed
from mailgauge.models.holdout import in_latest_periods
from mailgauge.models.logistic import fit_log_odds, sigmoid
from mailgauge.operators.classification import join_origin_dest_flags
from mailgauge.operators.lanes import LANE_KEYS, pad_lane_zips
from mailgauge.operators.lookup import Lookup
from mailgauge.scratch import checkpoint, checkpoint_with_metrics, materialize

KEYS = (*LANE_KEYS, "orgn_dist_name", "prodt", "period_start")
FEATURES = ("prodt", "orgn_dist_name", "origin_label", "dest_label", "zones")
HASHED_FEATURES = 1 << 13
# Prior precision (inverse variance) of the ZIP offsets: a zero-mean prior with standard deviation 0.5.
OFFSET_PRECISION = 4.0


def _fit_cell_log_odds(df: DataFrame) -> Lookup:
    """Fit on the training rows and return the ``log_odds`` of a miss for each feature combination (``cell``)."""
    counts = df.groupBy(*FEATURES).agg(
        F.expr("sum(if(held_out, 0, misses)) AS misses"),
        F.expr("sum(if(held_out, 0, records - misses)) AS hits"),
    )
    cells, metrics = checkpoint_with_metrics(counts, rows=F.expr("sum(misses + hits)"))
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    features_df = hasher.transform(cells).withColumn("cell", row_hash(FEATURES))
    examples = features_df.selectExpr(
        "features", "stack(2, 1D, misses, 0D, hits) AS (label, weight)"
    ).filter("weight > 0")
    log_odds = fit_log_odds(examples, metrics["rows"])
    return Lookup.of(
        checkpoint(features_df.select("cell", log_odds.alias("log_odds"))), "cell"
    )


def _fit_zip_offsets(training_df: DataFrame) -> Lookup:
    """Estimate an offset per ZIP and lane endpoint with one Newton step from zero on the penalised likelihood."""
    probability = sigmoid(F.col("log_odds"))
    endpoints = training_df.select(
        F.explode(
            F.array(*[F.xxhash64(F.lit(endpoint), endpoint) for endpoint in LANE_KEYS])
        ).alias("end"),
        (F.col("misses") - F.col("records") * probability).alias("surprise"),
        (F.col("records") * probability * (1 - probability)).alias("information"),
    )
    offset = F.sum("surprise") / (F.sum("information") + OFFSET_PRECISION)
    return Lookup.of(
        checkpoint(endpoints.groupBy("end").agg(offset.alias("offset"))), "end"
    )


def predict_target_misses(
    valid_df: DataFrame,
    flags: Lookup,
    held_out_periods: int = 8,
    target: float = TARGET,
) -> DataFrame:
    """Hold out the latest weeks, train on the rest, and predict ``miss_probability`` per held-out lane and product."""
    # Materialize the counts so that the input is scanned only once.
    grouped = pad_lane_zips(valid_df.filter(F.isnotnull("period_start"))).groupBy(*KEYS)
    counts = materialize(
        grouped.agg(
            F.count("*").alias("records"),
            F.count_if(F.col("score") < target).alias("misses"),
        )
    )
    features_df = join_origin_dest_flags(counts, flags).withColumns(
        {
            "origin_label": F.coalesce(label_of("rural_urban"), F.lit("Unknown")),
            "dest_label": F.coalesce(label_of("dest_rural_urban"), F.lit("Unknown")),
            "zones": zones_crossed(*LANE_KEYS).cast("string"),
            "held_out": in_latest_periods(counts, held_out_periods),
        }
    )
    log_odds_df = _fit_cell_log_odds(features_df).attach(
        features_df, row_hash(FEATURES)
    )
    offsets = _fit_zip_offsets(log_odds_df.filter("NOT held_out"))

    holdout_df = log_odds_df.filter("held_out")
    log_odds = F.col("log_odds")
    for endpoint in LANE_KEYS:
        holdout_df = offsets.attach(
            holdout_df,
            F.xxhash64(F.lit(endpoint), endpoint),
            values={f"{endpoint}_offset": "offset"},
        )
        log_odds += F.coalesce(f"{endpoint}_offset", F.lit(0.0))
    return holdout_df.select(
        *KEYS, "records", "misses", sigmoid(log_odds).alias("miss_probability")
    )
