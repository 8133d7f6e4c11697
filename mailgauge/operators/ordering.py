"""Rankings and running totals that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.operators.lookup import join_null_safe
from mailgauge.scratch import checkpoint


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``position`` column. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def add_running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` within each group, and ``total``, the group's sum.

    A plain window would put each group into one task. Instead, the rows are range-partitioned into similar
    sizes; each partition is summed independently and offset by the subtotals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_keys, "_range"]

    group_window = Window.partitionBy(*group_keys)
    subtotals_df = partitioned_df.groupBy(*range_keys).agg(
        F.sum(value).alias("_subtotal")
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - F.col("_subtotal")
        ).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )

    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = join_null_safe(partitioned_df, offsets_df, range_keys).withColumn(
        "running", F.col("_offset") + F.sum(value).over(running_window)
    )
    return cumulative_df.select(*df.columns, "running", "total")
