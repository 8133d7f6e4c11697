"""The rural-urban service gap: its size, decomposition and statistical uncertainty.

All functions take valid, flagged rows. Window functions run on aggregates with one row per district or product.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import (
    round_for_comparison,
    mean_from_totals,
    sum_or_zero,
)
from mailgauge.functions.zips import (
    is_classified,
    is_known_zip,
    is_rural,
    is_urban,
    label_of,
    pad_zip,
    zones_crossed,
)
from mailgauge.operators.summaries import aggregate_totals
from mailgauge.scratch import checkpoint_with_metrics

# The two-sided 95 percent critical value of the standard normal distribution.
Z_95 = 1.96


def _aggregate_rural_urban(flagged_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return one row per group with the rural and urban count, mean score, score variance and mean delivery days."""
    agg_exprs = []
    for area_type, predicate in {"rural": is_rural(), "urban": is_urban()}.items():
        score = F.when(predicate, F.col("score"))
        agg_exprs += [
            F.count(score).alias(f"{area_type}_records"),
            F.avg(score).alias(f"{area_type}_score"),
            F.var_samp(score).alias(f"{area_type}_variance"),
            F.avg(F.when(predicate, F.col("avg_days_to_delr"))).alias(
                f"{area_type}_days"
            ),
        ]
    return flagged_df.filter(is_classified()).groupBy(*keys).agg(*agg_exprs)


def origin_dest_matrix(flagged_df: DataFrame) -> DataFrame:
    """Aggregate volume and service metrics by origin and destination label. Requires both endpoint flags."""
    label_sources = {"origin_label": "rural_urban", "dest_label": "dest_rural_urban"}
    by_labels = flagged_df.groupBy(
        *[
            F.coalesce(label_of(flag), F.lit("Unknown")).alias(name)
            for name, flag in label_sources.items()
        ]
    )
    return by_labels.agg(
        F.count("*").alias("records"),
        (F.count("*") / F.sum(F.count("*")).over(Window.partitionBy())).alias("share"),
        F.avg("score").alias("avg_score"),
        F.avg("avg_days_to_delr").alias("avg_days"),
    )


def district_gap(flagged_df: DataFrame) -> DataFrame:
    """Compute the gap per district. ``gap_rank`` is 1 where rural lags most, null if either area type has no mail."""
    districts = _aggregate_rural_urban(flagged_df, "orgn_dist_name").select(
        "orgn_dist_name",
        "rural_records",
        "urban_records",
        (100 * F.col("rural_score")).alias("rural_pct"),
        (100 * F.col("urban_score")).alias("urban_pct"),
        "rural_days",
        "urban_days",
    )
    rank = F.rank().over(
        Window.orderBy(round_for_comparison("gap_pct").asc_nulls_last())
    )
    with_gap = districts.withColumn("gap_pct", F.col("rural_pct") - F.col("urban_pct"))
    return with_gap.withColumn("gap_rank", F.when(F.isnotnull("gap_pct"), rank))


def product_gap_test(flagged_df: DataFrame) -> DataFrame:
    """Test each product's gap for significance at the 95 percent level, using a z-test with unequal variances."""
    products = _aggregate_rural_urban(flagged_df, "prodt").filter(
        "rural_records >= 2 AND urban_records >= 2"
    )
    rural_se_squared, urban_se_squared = [
        F.col(f"{area_type}_variance") / F.col(f"{area_type}_records")
        for area_type in ("rural", "urban")
    ]
    gaps = products.select(
        "prodt",
        "rural_records",
        "urban_records",
        (F.col("rural_score") - F.col("urban_score")).alias("gap"),
        F.sqrt(rural_se_squared + urban_se_squared).alias("std_error"),
    )
    return gaps.withColumn(
        "significant",
        round_for_comparison(F.abs("gap"))
        > round_for_comparison(Z_95 * F.col("std_error")),
    )


def gap_decomposition(flagged_df: DataFrame) -> DataFrame:
    """Decompose the gap into a mix effect and a service effect per product.

    Uses Kitagawa's decomposition; over the products with both rural and urban mail, the effects sum to the gap.
    """

    def volume_share(area_type: str) -> Column:
        return (
            F.col(f"{area_type}_records")
            / F.sum(f"{area_type}_records").over(Window.partitionBy())
        ).alias(f"{area_type}_share")

    common_products = _aggregate_rural_urban(flagged_df, "prodt").filter(
        "rural_records > 0 AND urban_records > 0"
    )
    products = common_products.select(
        "prodt",
        volume_share("rural"),
        volume_share("urban"),
        "rural_score",
        "urban_score",
    )
    rural_share, urban_share, rural_score, urban_score = map(
        F.col, products.columns[1:]
    )
    return products.withColumns(
        {
            "mix_effect": (rural_share - urban_share) * (rural_score + urban_score) / 2,
            "service_effect": (rural_score - urban_score)
            * (rural_share + urban_share)
            / 2,
        }
    )


def gap_by_distance(flagged_df: DataFrame) -> DataFrame:
    """Compare rural and urban service by ``zones`` crossed, as shorter distances alone can make either seem faster."""
    distance_bands = _aggregate_rural_urban(
        flagged_df, zones_crossed("orgn_zip_5", "dest_zip_5").alias("zones")
    )
    metric_columns = [
        f"{area_type}_{metric}"
        for metric in ("records", "score", "days")
        for area_type in ("rural", "urban")
    ]
    return distance_bands.select("zones", *metric_columns)


def matched_gap(flagged_df: DataFrame) -> DataFrame:
    """Compute the rural-urban gap per product, stratified by three-digit destination ZIP prefix and week.

    Each stratum is weighted by its rural row count. Comparing stratum aggregates avoids a pairwise join.
    """
    eligible_df = flagged_df.filter(
        is_known_zip("dest_zip_5") & F.isnotnull("period_start")
    )
    strata = _aggregate_rural_urban(
        eligible_df,
        "prodt",
        "period_start",
        F.substring(pad_zip("dest_zip_5"), 1, 3).alias("area"),
    )
    gap = F.col("rural_score") - F.col("urban_score")
    matched_records = F.when(gap.isNotNull(), F.col("rural_records"))

    def mean_score(area_type: str) -> Column:
        return mean_from_totals(
            F.col(f"{area_type}_records") * F.col(f"{area_type}_score"),
            f"{area_type}_records",
        )

    return strata.groupBy("prodt").agg(
        F.sum("rural_records").alias("rural_records"),
        sum_or_zero(matched_records).alias("matched_records"),
        F.count(gap).alias("matched_strata"),
        (mean_score("rural") - mean_score("urban")).alias("plain_gap"),
        mean_from_totals(matched_records * gap, matched_records).alias("matched_gap"),
    )


def _aggregate_origins(flagged_df: DataFrame) -> DataFrame:
    origins = aggregate_totals(
        flagged_df.filter(is_classified()),
        pad_zip("orgn_zip_5").alias("zip"),
        "rural_urban",
    )
    return origins.select("zip", "rural_urban", "records", "score_sum")


def gap_influence(flagged_df: DataFrame) -> DataFrame:
    """Compute the leave-one-out gap for each origin. A single bulk-mail hub can flip the sign of the gap."""
    area_predicates = {"rural": is_rural(), "urban": is_urban()}
    contributions = {
        f"{area_type}_{measure}": F.when(predicate, F.col(measure)).otherwise(0)
        for area_type, predicate in area_predicates.items()
        for measure in ("records", "score_sum")
    }
    origins, grand_totals = checkpoint_with_metrics(
        _aggregate_origins(flagged_df),
        **{name: sum_or_zero(contributions[name]) for name in contributions},
    )

    def compute_gap(totals: dict[str, Column]) -> Column:
        rural_score, urban_score = (
            F.try_divide(
                totals[f"{area_type}_score_sum"], totals[f"{area_type}_records"]
            )
            for area_type in area_predicates
        )
        return rural_score - urban_score

    gap = compute_gap({name: F.lit(grand_totals[name]) for name in contributions})
    leave_one_out_gap = compute_gap(
        {name: grand_totals[name] - contributions[name] for name in contributions}
    )
    return origins.select(
        "zip",
        "rural_urban",
        "records",
        (F.col("score_sum") / F.col("records")).alias("avg_score"),
        gap.alias("gap"),
        leave_one_out_gap.alias("gap_without"),
        (round_for_comparison(gap) * round_for_comparison(leave_one_out_gap) < 0).alias(
            "reverses_gap"
        ),
    )


def _poisson_draw(random_bits: Column) -> Column:
    """Sample a Poisson(1) count from a uniformly distributed 64-bit hash."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    bounds = [int((probability - 0.5) * 2**64) for probability in cdf]
    draw = F.when(random_bits < bounds[0], 0)
    for count, bound in enumerate(bounds[1:], start=1):
        draw = draw.when(random_bits < bound, count)
    return draw.otherwise(len(bounds))


def bootstrap_gap(
    flagged_df: DataFrame, num_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Estimate the gap, its standard error and 95 percent confidence interval; empty if either area type has no mail.

    Rows from the same origin are not independent, so this is a cluster bootstrap over origins. Each resample
    gives each origin a hash-derived Poisson(1) weight. This needs only per-origin totals, runs
    in parallel, and is deterministic across task retries.
    """
    origins = (
        _aggregate_origins(flagged_df)
        .repartition(flagged_df.sparkSession.sparkContext.defaultParallelism, "zip")
        .select(
            F.xxhash64(F.lit(seed), "zip").alias("origin"),
            is_rural().alias("rural"),
            "records",
            "score_sum",
        )
    )
    # Resample 0 is the original sample.
    is_original = F.col("resample") == 0
    draws = origins.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
    )
    draws = draws.withColumn("bits", F.xxhash64("origin", "resample"))
    draws = draws.withColumn(
        "times", F.when(is_original, 1).otherwise(_poisson_draw(F.col("bits")))
    )

    def mean_score(predicate: Column) -> Column:
        weight = F.when(predicate, F.col("times"))
        return mean_from_totals(weight * F.col("score_sum"), weight * F.col("records"))

    rural = F.col("rural")
    gaps = draws.groupBy("resample").agg(
        F.count_if(rural).alias("rural_zip_count"),
        F.count_if(~rural).alias("urban_zip_count"),
        (mean_score(rural) - mean_score(~rural)).alias("gap"),
    )
    resampled_gap = F.when(~is_original, F.col("gap"))
    return gaps.agg(
        *[
            F.max(F.when(is_original, F.col(name))).alias(name)
            for name in ("rural_zip_count", "urban_zip_count", "gap")
        ],
        F.stddev(resampled_gap).alias("std_error"),
        F.percentile(resampled_gap, 0.025).alias("low"),
        F.percentile(resampled_gap, 0.975).alias("high"),
    ).filter(F.isnotnull("gap"))
