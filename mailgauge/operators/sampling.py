"""Random samples for audits and quick estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.digests import row_hash
from mailgauge.operators.lookup import join_null_safe
from mailgauge.scratch import checkpoint
from mailgauge.session import overridden


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per stratum, or all rows of a smaller stratum, and add a sampling ``weight``.

    Each row gets a random sort key, and the smallest keys in each stratum are selected. The key depends only on the
    seed, the row's values and its index among its duplicates, so the sample is independent of order and partitioning.
    Only the first ``size`` duplicates of a row can be selected. Their keys are exponential order statistics, built
    by summing exponential spacings whose rate is the number of duplicates remaining.
    """
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    candidates_df = distinct_df.withColumn(
        "content", row_hash(df.columns, seed)
    ).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(size)) - 1))
    )

    def add_exponential_spacing(acc: Column, copy_index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("content", copy_index), 12) + 0.5
        ) / 2.0**52
        return acc - F.log(uniform) / (F.col("copies") - copy_index)

    keyed_df = candidates_df.withColumn(
        "time",
        F.aggregate(F.sequence(F.lit(0), "copy"), F.lit(0.0), add_exponential_spacing),
    )
    ranked_df = keyed_df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*strata).orderBy("time", "content")),
    )
    # The window group limit keeps only each task's top rows per stratum, so a large stratum causes no skew.
    with overridden(
        df.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": size}
    ):
        sample_df = checkpoint(
            ranked_df.filter(F.col("place") <= size).select(*df.columns)
        )
    joined_df = join_null_safe(
        sample_df,
        df.groupBy(*strata).agg(F.count("*").alias("stratum_records")),
        strata,
    )
    return joined_df.withColumn(
        "weight", F.col("stratum_records") / F.least("stratum_records", F.lit(size))
    )
