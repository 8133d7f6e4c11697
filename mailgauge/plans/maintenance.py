"""Maintenance queries that update stored tables from the processed log's state to the bucket's current state."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.functions.dates import date_literal
from mailgauge.functions.zips import is_rural
from mailgauge.jobs.current_scores import CurrentScores
from mailgauge.jobs.incremental import SummaryStore, UnweightedSummaryStore
from mailgauge.jobs.joined_table import JoinedTable
from mailgauge.jobs.mergeable_states import DailyTotals
from mailgauge.jobs.refresh import refresh
from mailgauge.jobs.zip_table import ZipTable
from mailgauge.operators.classification import build_flag_lookup
from mailgauge.operators.cleaning import KEEP_NAN, SKIP_NAN, CleaningRules
from mailgauge.operators.inventory import (
    discover_extracts,
    filter_extract_objects,
    select_extract_paths,
    with_arrival_time,
)
from mailgauge.operators.lookup import join_null_safe
from mailgauge.operators.summaries import DISTRICT, MAIN_SUMMARIES, get_grain_keys
from mailgauge.plans.inputs import InputTables
from mailgauge.scratch import checkpoint, create_scratch_folder
from mailgauge.sources.deliveries import TableExtractSource
from mailgauge.sources.summary_folders import read_summary


def end_to_end_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Refresh summaries and dashboard data with new files, and return the headline metrics before and after."""
    inputs = InputTables(spark, tables)
    store = SummaryStore(spark, output or create_scratch_folder(spark, "store"))
    store.update(inputs.logged_files(), inputs.flags)
    return refresh(store, inputs.stored_files(), inputs.flags)


def incremental_update_unweighted(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge new files into the three main summaries using a mean of means, to reproduce results computed that way."""
    inputs = InputTables(spark, tables)
    store = UnweightedSummaryStore(
        spark, output or create_scratch_folder(spark, "store"), MAIN_SUMMARIES
    )
    store.update(inputs.logged_files(), inputs.flags)
    store.update(inputs.stored_files(), inputs.flags)
    return store.published()


def summary_file_retraction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Retract processed files from the district summary if they are no longer in the bucket."""
    inputs = InputTables(spark, tables)
    store = SummaryStore(
        spark,
        output or create_scratch_folder(spark, "store"),
        [DISTRICT],
        SKIP_NAN,
        retractable=True,
    )
    store.update(inputs.logged_files(), inputs.flags)
    retracted_df = store.retract(
        present=inputs["bucket_objects"].selectExpr("object_name AS path")
    )

    keys = get_grain_keys([DISTRICT])
    removed_counts_df = retracted_df.groupBy(*keys).agg(
        F.sum("records").alias("removed_records")
    )
    districts_df = join_null_safe(
        read_summary(spark, store.results, DISTRICT), removed_counts_df, keys
    ).fillna(0, "removed_records")
    return districts_df.select(*keys, "records", "removed_records", *DISTRICT.averages)


def store_rules_change(
    spark: SparkSession, tables: str, output: str | None = None, max_margin: float = 0.1
) -> DataFrame:
    """Rebuild a store with the revised ZIP list, then a higher margin threshold, and return each stage's district summary."""
    inputs = InputTables(spark, tables)
    store = SummaryStore(spark, output or create_scratch_folder(spark, "store"))
    revised_flags = build_flag_lookup(inputs["rural_zips_revised"])
    bucket_source = TableExtractSource(
        inputs["extracts"], inputs["bucket_objects"].selectExpr("object_name AS path")
    )

    def snapshot_districts(stage: str) -> DataFrame:
        return checkpoint(
            read_summary(spark, store.results, DISTRICT).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    store.update(
        replace(
            bucket_source,
            offered=bucket_source.offered.intersect(inputs["processed_log"]),
        ),
        inputs.flags,
    )
    snapshots = [snapshot_districts("start")]
    store.rebuild(bucket_source, revised_flags)
    store.update(inputs.stored_files(), revised_flags)
    snapshots.append(snapshot_districts("new_zips"))
    replace(store, rules=CleaningRules(max_margin)).rebuild(
        bucket_source, revised_flags
    )
    return reduce(DataFrame.union, [*snapshots, snapshot_districts("new_limit")])


def daily_summary_state(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write counts and sums by arrival date, so they can be merged into summaries and any day can be reprocessed."""
    state = DailyTotals(spark, output or create_scratch_folder(spark, "daily-totals"))
    state.store(InputTables(spark, tables).arrived(KEEP_NAN))
    return state.read()


def restated_scores_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert scores by lane, product and week, keeping the score from the latest file."""
    inputs = InputTables(spark, tables)
    scores = CurrentScores(
        spark, output or create_scratch_folder(spark, "current-scores")
    )
    files_df = checkpoint(
        discover_extracts(inputs["bucket_objects"], inputs["processed_log"])
    )
    for batch_df in (files_df.filter("NOT is_new"), files_df.filter("is_new")):
        scores.upsert(with_arrival_time(inputs.usable(SKIP_NAN), batch_df))
    return scores.read().drop("arrived_at")


def joined_table_late_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Append new files to the week-partitioned joined table, and report the growth of each week."""
    inputs = InputTables(spark, tables)
    table = JoinedTable(spark, output or create_scratch_folder(spark, "joined"))
    table.add_new_files(inputs.logged_files(), inputs.flags)
    return table.weekly_growth(table.add_new_files(inputs.stored_files(), inputs.flags))


def joined_table_relabel(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Relabel the joined table using the revised ZIP list, and report how much mail is reclassified."""
    inputs = InputTables(spark, tables)
    table = JoinedTable(spark, output or create_scratch_folder(spark, "joined"))
    table.start_from(inputs["extracts"], inputs.flags)
    return table.relabel(
        build_flag_lookup(inputs["rural_zips_revised"]), results=f"{table.path}/results"
    )


def joined_table_compaction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the joined table in monthly batches, compact it, and return weekly metrics with file counts before and after."""
    inputs = InputTables(spark, tables)
    table = JoinedTable(
        spark, output or create_scratch_folder(spark, "joined"), KEEP_NAN
    )
    files_df = filter_extract_objects(inputs["bucket_objects"]).withColumn(
        "month", F.trunc("updated_at", "month")
    )
    for (month,) in sorted(files_df.select("month").distinct().collect()):
        month_paths_df = select_extract_paths(
            files_df.filter(F.col("month") == date_literal(month))
        )
        table.add_new_files(
            TableExtractSource(inputs["extracts"], month_paths_df), inputs.flags
        )

    def snapshot_file_counts() -> Column:
        map_args = [
            F.lit(item)
            for week, count in table.files_by_week().items()
            for item in (week or "", count)
        ]
        return F.create_map(*map_args).cast("map<string, bigint>")[
            F.expr("coalesce(string(period_start), '')")
        ]

    files_before = snapshot_file_counts()
    table.compact()
    grouped = table.read().groupBy("period_start")
    metrics_df = grouped.agg(
        F.count("*").alias("records"),
        F.avg("score").alias("avg_score"),
        F.count_if(is_rural()).alias("rural_records"),
    )
    return metrics_df.withColumns(
        {"files_before": files_before, "files_after": snapshot_file_counts()}
    )


def zip_classification_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge the revised ZIP list into the classification table, and report the outcome for each ZIP."""
    inputs = InputTables(spark, tables)
    table = ZipTable(spark, output or create_scratch_folder(spark, "zips"))
    table.load(inputs["rural_zips"])
    return table.merge(inputs["rural_zips_revised"])
