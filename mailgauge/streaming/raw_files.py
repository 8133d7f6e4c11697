"""Streaming ingestion of raw files. Each file is parsed with its own header, and malformed lines never fail the query.

Every data line is routed to exactly one of three tables: ``rows`` if it is valid, ``rejected`` if it fails the
cleaning rules, or the quarantine if it cannot be parsed. Each micro-batch writes its own partition of each table and
its own version of the running totals, so replays are idempotent. Other streaming jobs can consume the valid rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailgauge.functions.file_names import without_part
from mailgauge.operators import summaries
from mailgauge.operators.classification import join_endpoint_flags, join_origin_flag
from mailgauge.operators.cleaning import (
    KEEP_NAN,
    CleaningRules,
    filter_valid_rows,
    get_rejected_rows,
)
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.summaries import MAIN_SUMMARIES, TOTAL_COLUMNS, SummarySpec
from mailgauge.schemas import ROW_COLUMNS
from mailgauge.session import run_concurrently
from mailgauge.sources.deliveries import parse_and_split_malformed
from mailgauge.sources.extract_files import add_line_numbers, stream_raw_lines
from mailgauge.sources.summary_folders import write_summaries
from mailgauge.sources.tables import add_batch, read_partitioned, stream_batches
from mailgauge.sources.versions import VersionedTable
from mailgauge.streaming.rows import read_joined_rows
from mailgauge.streaming.runner import CATCH_UP, Schedule


@dataclass(frozen=True)
class RawFileStream:
    spark: SparkSession
    output: str
    quarantine: str
    rules: CleaningRules = KEEP_NAN
    kinds: Sequence[SummarySpec] = MAIN_SUMMARIES

    def start(
        self, input_dir: str, flags: Lookup, schedule: Schedule = CATCH_UP
    ) -> StreamingQuery:
        """Start a query that updates the tables and summary CSVs as extracts arrive in ``input_dir``."""
        writer = stream_raw_lines(self.spark, input_dir).writeStream.foreachBatch(
            partial(self._store, flags=flags)
        )
        return schedule.start(self.spark, writer, self.output)

    def kept_rows(self) -> DataFrame:
        """Return a streaming DataFrame that emits each parsed, valid row exactly once."""
        return stream_batches(self.spark, f"{self.output}/rows", ROW_COLUMNS)

    def outcomes(self) -> DataFrame:
        """Return line counts and average scores by file, outcome (kept, rejected or malformed) and rural/urban flag."""
        lines_df = read_joined_rows(self.spark, self.output).withColumn(
            "outcome", F.lit("kept")
        )
        for outcome, table_path in {
            "rejected": f"{self.output}/rejected",
            "malformed": self.quarantine,
        }.items():
            files_df = read_partitioned(self.spark, table_path, {"file_name": "string"})
            labeled_df = files_df.select(
                without_part(F.col("file_name")).alias("file_name"),
                F.lit(outcome).alias("outcome"),
            )
            lines_df = lines_df.unionByName(labeled_df, allowMissingColumns=True)
        grouped = lines_df.groupBy("file_name", "outcome", "rural_urban")
        return grouped.agg(
            F.count("*").alias("records"), F.avg("score").alias("avg_score")
        )

    def _store(self, lines_df: DataFrame, batch_id: int, flags: Lookup) -> None:
        parsed_df, malformed_df = parse_and_split_malformed(add_line_numbers(lines_df))
        valid_df = filter_valid_rows(parsed_df, self.rules)
        keys = summaries.get_grain_keys(self.kinds)
        state_table = VersionedTable(
            self.spark,
            f"{self.output}/_totals",
            {**dict.fromkeys(keys, "string"), **TOTAL_COLUMNS},
        )

        def write_partition(df: DataFrame, table_path: str) -> None:
            df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

        def publish_summaries() -> None:
            combined_df = state_table.read(before=batch_id).unionByName(
                summaries.aggregate_totals(
                    join_endpoint_flags(valid_df, flags, keys), *keys
                )
            )
            totals_df = state_table.write(
                summaries.merge_totals(combined_df, *keys), batch_id
            )
            write_summaries(
                summaries.roll_up(totals_df, self.kinds), self.output, self.kinds
            )

        write_tasks = [
            partial(
                add_batch,
                join_origin_flag(valid_df, flags),
                f"{self.output}/rows",
                batch_id,
            ),
            partial(
                write_partition,
                get_rejected_rows(parsed_df, self.rules),
                f"{self.output}/rejected",
            ),
            partial(write_partition, malformed_df, self.quarantine),
        ]
        run_concurrently(self.spark, [*write_tasks, publish_summaries])
