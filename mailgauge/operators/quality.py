"""Data quality checks for the extract rows and ZIP list, and the impact of each issue on the metrics.

ZIP-level reports aggregate by ZIP before joining, so bulk-mail hubs do not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import (
    clamp,
    round_for_comparison,
    mean_from_totals,
    nan_to_null,
    sum_or_zero,
)
from mailgauge.functions.zips import (
    is_classified,
    is_five_digits,
    is_known_zip,
    pad_zip,
)
from mailgauge.operators.classification import (
    join_origin_flag,
    normalise_zip_list,
    deduplicate_zip_flags,
)
from mailgauge.operators.cleaning import KEEP_NAN, SKIP_NAN, CleaningRules
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import aggregate_totals
from mailgauge.schemas import EXTRACT_COLUMNS
from mailgauge.scratch import checkpoint

# Margin-of-error limits to compare, in percent.
MARGIN_LIMITS_PCT = (1, 2, 5, 10, 20, 100)
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
# With fewer files, a real weekly shift cannot be distinguished from bad data.
_MIN_FILES_PER_WEEK = 5


def ingest_counts(
    df: DataFrame, flags: Lookup, *keys: str, rules: CleaningRules = KEEP_NAN
) -> DataFrame:
    """Count rows per group: read, failing each rule (a row may fail several), kept, and kept without a flag."""
    is_usable = rules.usable()
    return (
        join_origin_flag(df, flags)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows_in"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in rules.faults().items()
            ],
            F.count_if(is_usable).alias("kept"),
            F.count_if(is_usable & F.isnull("rural_urban")).alias("unflagged"),
        )
    )


def find_unmatched_zips(usable_df: DataFrame, zip_list_df: DataFrame) -> DataFrame:
    """Return origin and destination ZIPs that have no flag, with the affected row count and the reason."""
    endpoints_df = usable_df.selectExpr(
        "stack(2, 'origin', orgn_zip_5, 'dest', dest_zip_5) AS (side, zip)"
    )
    by_side_zip = endpoints_df.filter(is_known_zip("zip")).groupBy(
        "side", pad_zip("zip").alias("zip")
    )
    counts_df = by_side_zip.agg(F.count("*").alias("records"))
    joined_df = counts_df.join(
        deduplicate_zip_flags(zip_list_df), F.col("zip") == F.col("zip_code"), "left"
    )
    reason = (
        F.when(F.isnull("zip_code"), "not_listed")
        .when(F.col("conflict"), "conflict")
        .otherwise("no_flag")
    )
    return joined_df.filter(F.isnull("rural_urban")).select(
        "side", "zip", "records", reason.alias("reason")
    )


def count_implausible_measures(usable_df: DataFrame) -> DataFrame:
    """Count the rows per product that pass cleaning but contain impossible values."""
    measures = ("score", "score_plus_1", "avg_days_to_delr")
    score, score_plus_1, days = map(nan_to_null, measures)
    violations = {
        "not_a_number": F.greatest(*map(F.isnan, measures)),
        "score_out_of_range": (score < 0) | (score > 1),
        "plus_1_below_score": score_plus_1 < score,
        "negative_days": days < 0,
    }
    return usable_df.groupBy("prodt").agg(
        F.count("*").alias("records"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
        F.count_if(F.greatest(*violations.values())).alias("faulty"),
    )


def _median(value: Column) -> Column:
    """Compute the median of a rate or rate difference. Rounding to four decimals bounds the state (one count per value)."""
    return (
        F.median(
            F.when(value.isNotNull(), F.floor(clamp(value, -1.0, 1.0) * 1e4 + 0.500001))
        )
        / 1e4
    )


def unusual_files(usable_df: DataFrame, max_std_errors: float = 5.0) -> DataFrame:
    """Compare each file's mean score with that expected for its products and latest week. Input must have no NaN.

    A file is ``unusual`` if the two differ by more than ``max_std_errors`` standard errors, e.g. when scores are
    percentages. A slow week across all files is not flagged. The error covers ordinary between-file variance and
    sampling error in small files. All baselines are medians over files, so they are robust to outliers.
    """
    file_product_df = checkpoint(
        usable_df.groupBy("file_name", "prodt").agg(
            F.count("*").alias("records"),
            F.sum("score").alias("total"),
            F.expr("sum(score * score) AS squares"),
            F.max("period_start").alias("week"),
        )
    )
    product_medians_df = file_product_df.groupBy("prodt").agg(
        _median(F.expr("total / records")).alias("typical")
    )
    by_file = (
        Lookup.of(checkpoint(product_medians_df), "prodt", null_keys=True)
        .attach(file_product_df)
        .groupBy("file_name")
    )
    files_df = by_file.agg(
        F.sum("records").alias("records"),
        mean_from_totals("total", "records").alias("avg_score"),
        mean_from_totals(F.expr("records * typical"), "records").alias(
            "expected_score"
        ),
        mean_from_totals(
            F.expr("squares - typical * (2 * total - records * typical)"), "records"
        ).alias("mean_square"),
        F.max("week").alias("week"),
    )
    files_df = checkpoint(files_df)
    residual = F.col("avg_score") - F.col("expected_score")
    median_residual, within_std = (
        files_df.agg(_median(residual), _median(F.sqrt(F.abs("mean_square"))))
        .fillna(0.0)
        .first()
    )
    week_effect = F.when(F.count("*") >= _MIN_FILES_PER_WEEK, _median(residual)).alias(
        "shared"
    )
    week_lookup = Lookup.of(
        checkpoint(files_df.groupBy("week").agg(week_effect)), "week", null_keys=True
    )
    expected_score = F.col("expected_score") + F.coalesce(
        "shared", F.lit(median_residual)
    )
    files_df = week_lookup.attach(files_df).withColumn("expected_score", expected_score)
    abs_residual = F.abs(residual)
    (between_std,) = (
        files_df.agg(_MAD_SCALE_FACTOR * _median(abs_residual)).fillna(0.0).first()
    )
    std_error = F.sqrt(between_std**2 + within_std**2 / F.col("records"))
    result_df = files_df.drop("mean_square", "week", "shared").withColumn(
        "std_error", std_error
    )
    return result_df.withColumn(
        "unusual",
        round_for_comparison(abs_residual)
        > round_for_comparison(max_std_errors * F.col("std_error") + 1e-4),
    )


def compute_duplicate_impact(usable_df: DataFrame, flags: Lookup) -> DataFrame:
    """Compute the row count and on-time rate per flag, before and after deduplication."""
    distinct_df = usable_df.groupBy(*EXTRACT_COLUMNS).agg(F.count("*").alias("copies"))
    return (
        join_origin_flag(distinct_df, flags)
        .groupBy("rural_urban")
        .agg(
            F.sum("copies").alias("records"),
            mean_from_totals(F.col("copies") * F.col("score"), "copies").alias(
                "avg_score"
            ),
            F.count("*").alias("distinct_records"),
            F.avg("score").alias("distinct_avg_score"),
        )
    )


def compute_fanout_impact(usable_df: DataFrame, zip_list_df: DataFrame) -> DataFrame:
    """Compute the row count and on-time rate per flag, with and without deduplicating the ZIP list.

    A plain join repeats a row for each listing of its origin. This fan-out is applied as a weight, not materialised.
    """
    listing_counts_df = (
        normalise_zip_list(zip_list_df)
        .groupBy("zip_code", "flag")
        .count()
        .toDF("zip_code", "rural_urban", "plain")
    )
    deduplicated_df = deduplicate_zip_flags(zip_list_df).select(
        "zip_code", "rural_urban", F.lit(1).alias("unique")
    )
    weights_df = listing_counts_df.unionByName(
        deduplicated_df, allowMissingColumns=True
    ).withColumn("listed", F.lit(True))
    origins_df = aggregate_totals(
        usable_df, pad_zip("orgn_zip_5").alias("zip_code")
    ).join(weights_df, "zip_code", "left")

    def build_metrics(weight_col: str) -> list[Column]:
        weight = F.when(F.col("listed"), F.col(weight_col)).otherwise(1)
        return [
            sum_or_zero(weight * F.col("records")).alias(f"{weight_col}_records"),
            mean_from_totals(
                weight * F.col("score_sum"), weight * F.col("records")
            ).alias(f"{weight_col}_avg_score"),
        ]

    return origins_df.groupBy("rural_urban").agg(
        *build_metrics("plain"), *build_metrics("unique")
    )


def find_district_conflicts(df: DataFrame) -> DataFrame:
    """Find origin ZIPs reported under multiple districts, along with each ZIP's most frequent district."""
    known_df = df.filter(is_known_zip("orgn_zip_5") & F.isnotnull("orgn_dist_name"))
    counts_df = known_df.groupBy(
        pad_zip("orgn_zip_5").alias("zip"), "orgn_dist_name"
    ).count()
    zips_df = counts_df.groupBy("zip").agg(
        F.count("*").alias("districts"),
        F.sum("count").alias("records"),
        F.min_by("orgn_dist_name", F.struct(-F.col("count"), "orgn_dist_name")).alias(
            "main_district"
        ),
        (F.sum("count") - F.max("count")).alias("other_records"),
    )
    return zips_df.filter("districts > 1")


def compute_zip_coverage(
    df: DataFrame, zip_list_df: DataFrame, rules: CleaningRules = KEEP_NAN
) -> DataFrame:
    """Count ZIPs per three-digit area and flag: listed, originating any rows, and originating usable rows."""
    origins_df = df.groupBy(pad_zip("orgn_zip_5").alias("zip_code")).agg(
        F.count_if(rules.usable()).alias("kept")
    )
    zips_df = deduplicate_zip_flags(zip_list_df).filter(
        is_five_digits("zip_code") & is_classified()
    )
    usable_count = F.count_if(F.col("kept") > 0)
    return (
        zips_df.join(origins_df, "zip_code", "left")
        .groupBy(
            F.substring("zip_code", 1, 3).alias("area"),
            F.col("rural_urban").alias("flag"),
        )
        .agg(
            F.count("*").alias("zips"),
            F.count("kept").alias("reported"),
            usable_count.alias("usable"),
            (usable_count / F.count("*")).alias("usable_share"),
        )
    )


def compute_margin_sensitivity(
    df: DataFrame, flags: Lookup, limits_pct: Sequence[int] = MARGIN_LIMITS_PCT
) -> DataFrame:
    """Compute the retained row count and on-time rate per flag and margin-of-error limit. NaN is treated as null."""
    requirements = SKIP_NAN.requirements()
    candidates_df = join_origin_flag(
        df.filter(requirements["unknown_origin"] & requirements["no_score"]), flags
    )

    def build_metrics(limit_pct: int) -> Column:
        score = F.when(F.col("overall_moe") <= limit_pct / 100, F.col("score"))
        return F.struct(
            F.lit(limit_pct).alias("max_moe_pct"),
            F.count(score).alias("kept"),
            F.avg(score).alias("avg_score"),
        )

    per_flag_df = candidates_df.groupBy("rural_urban").agg(
        F.count("*").alias("candidates"),
        F.array(*map(build_metrics, limits_pct)).alias("limits"),
    )
    kept_share = (F.col("kept") / F.col("candidates")).alias("kept_share")
    per_limit_df = per_flag_df.select("rural_urban", "candidates", F.inline("limits"))
    return per_limit_df.select(
        "max_moe_pct", "rural_urban", "candidates", "kept", kept_share, "avg_score"
    )
