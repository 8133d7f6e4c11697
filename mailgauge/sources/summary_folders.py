"""Read and write the published summaries: one CSV folder each, with the column names that consumers expect."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge import storage
from mailgauge.functions.zips import label_to_flag, label_of
from mailgauge.operators.summaries import (
    ALL_SUMMARIES,
    AVERAGES,
    STACKED_COLUMNS,
    SummarySpec,
    build_summary_predicate,
)
from mailgauge.scratch import checkpoint
from mailgauge.session import run_concurrently
from mailgauge.sources.csv_files import read_csv_folder, write_csv_folder


def get_summary_path(results_path: str, spec: SummarySpec) -> str:
    return f"{results_path}/{spec.name}_summary"


def _get_summary_columns(spec: SummarySpec) -> dict[str, str]:
    keys = [key for key in (spec.key, spec.label or "rural_urban") if key]
    return {
        **dict.fromkeys(keys, "string"),
        spec.count: "bigint",
        **dict.fromkeys(spec.averages, "double"),
    }


def select_published_summary(stacked_df: DataFrame, spec: SummarySpec) -> DataFrame:
    """Select one summary from the stacked table and apply its published column names."""
    keys = ["name"] if spec.key else []
    flag = label_of("rural_urban") if spec.label else "rural_urban"
    summary_df = stacked_df.filter(build_summary_predicate(spec))
    return summary_df.select(*keys, flag, "records", *spec.averages).toDF(
        *_get_summary_columns(spec)
    )


def has_summary(spark: SparkSession, results_path: str, spec: SummarySpec) -> bool:
    return storage.exists(spark, get_summary_path(results_path, spec))


def read_summary(
    spark: SparkSession, results_path: str, spec: SummarySpec
) -> DataFrame:
    """Read one stored summary, or return an empty DataFrame if it has not been written yet."""
    return read_csv_folder(
        spark, get_summary_path(results_path, spec), _get_summary_columns(spec)
    )


def read_summaries(
    spark: SparkSession, results_path: str, specs: Sequence[SummarySpec] = ALL_SUMMARIES
) -> DataFrame:
    """Read the stored summaries and union them into one stacked table."""

    def read_with_stacked_schema(spec: SummarySpec) -> DataFrame:
        return read_summary(spark, results_path, spec).select(
            F.lit(spec.name),
            spec.key or F.expr("string(NULL)"),
            label_to_flag(spec.label) if spec.label else "rural_urban",
            spec.count,
            *[
                name if name in spec.averages else F.expr("double(NULL)")
                for name in AVERAGES
            ],
        )

    return reduce(DataFrame.union, map(read_with_stacked_schema, specs)).toDF(
        *STACKED_COLUMNS
    )


def replace_summary(
    stacked_df: DataFrame, results_path: str, spec: SummarySpec
) -> DataFrame:
    """Overwrite one summary's folder and return the summary read back from storage."""
    write_csv_folder(
        select_published_summary(stacked_df, spec), get_summary_path(results_path, spec)
    )
    return read_summary(stacked_df.sparkSession, results_path, spec)


def write_summaries(
    stacked_df: DataFrame,
    results_path: str,
    specs: Sequence[SummarySpec] = ALL_SUMMARIES,
) -> None:
    """Overwrite the summary folders. All aggregates are computed before any folder is modified."""
    checkpointed_df = checkpoint(stacked_df)
    writes = [
        partial(
            write_csv_folder,
            select_published_summary(checkpointed_df, spec),
            get_summary_path(results_path, spec),
        )
        for spec in specs
    ]
    run_concurrently(stacked_df.sparkSession, writes)
