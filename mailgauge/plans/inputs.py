"""Input table access and preprocessing steps shared by most queries."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mailgauge.operators.classification import (
    join_origin_dest_flags,
    join_origin_flag,
    build_flag_lookup,
)
from mailgauge.operators.cleaning import CleaningRules, filter_valid_rows
from mailgauge.operators.inventory import select_extract_paths, with_arrival_time
from mailgauge.operators.lookup import Lookup
from mailgauge.schemas import TABLE_SCHEMAS
from mailgauge.sources.deliveries import TableExtractSource
from mailgauge.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class InputTables:
    """Reader for the tables in ``schemas.TABLE_SCHEMAS``, each a ``<name>.parquet`` file or directory in ``folder``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, f"{self.folder}/{name}.parquet", TABLE_SCHEMAS[name]
        )

    @cached_property
    def flags(self) -> Lookup:
        return build_flag_lookup(self["rural_zips"])

    def usable(self, rules: CleaningRules) -> DataFrame:
        return filter_valid_rows(self["extracts"], rules)

    def flagged(self, rules: CleaningRules) -> DataFrame:
        return join_origin_flag(self.usable(rules), self.flags)

    def flagged_at_both_ends(self, rules: CleaningRules) -> DataFrame:
        return join_origin_dest_flags(self.usable(rules), self.flags)

    def arrived(self, rules: CleaningRules) -> DataFrame:
        """Return flagged rows from the extracts in the bucket, with their arrival time."""
        return with_arrival_time(self.flagged(rules), self["bucket_objects"])

    def logged_files(self) -> TableExtractSource:
        """Return a source for the files in the processed log, as of the last run."""
        return TableExtractSource(self["extracts"], self["processed_log"])

    def stored_files(self) -> TableExtractSource:
        """Return a source for the extracts in the current bucket listing."""
        return TableExtractSource(
            self["extracts"], select_extract_paths(self["bucket_objects"])
        )
