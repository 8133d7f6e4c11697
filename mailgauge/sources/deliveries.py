"""Extract sources for the incremental jobs: a landing folder or an already ingested table."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.functions.file_names import without_part
from mailgauge.operators.inventory import select_extract_paths, filter_rows_by_files
from mailgauge.operators.ordering import add_running_total
from mailgauge.operators.raw_lines import (
    parse_lines,
    filter_malformed_lines,
    filter_valid_rows,
)
from mailgauge.schemas import PATH_COLUMNS
from mailgauge.scratch import (
    checkpoint_with_metrics,
    materialize,
    create_scratch_folder,
)
from mailgauge.sources.extract_files import list_extracts, read_extracts, read_raw_lines
from mailgauge.sources.tables import read_table, replace_table


def parse_and_split_malformed(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered lines once and return the typed rows (with their ``added`` columns) and the malformed lines."""
    parsed_df = materialize(parse_lines(lines_df, keep_added=True))
    valid_df = (
        filter_valid_rows(parsed_df)
        .drop("line_no")
        .withColumn("file_name", without_part(F.col("file_name")))
    )
    return valid_df, filter_malformed_lines(parsed_df)


def _collect_paths(files_df: DataFrame) -> list[str]:
    return sorted(row.path for row in files_df.collect())


class ExtractSource(Protocol):
    def files(self) -> DataFrame:
        """Return the ``path`` of every available extract."""

    def portions(self, files_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the typed, uncleaned rows of the extracts listed in ``path``, in as many chunks as needed."""


@dataclass(frozen=True)
class FolderExtractSource:
    """Extract source backed by gzip CSV files under a folder. Only the requested files are opened.

    For a store with too many objects to list, pass its inventory as ``listing``: a table with
    each ``object_name`` relative to the folder.

    Mismatched headers and malformed lines fail the job unless ``quarantine`` is set. In that case each file is parsed
    with its own header, which is slower, malformed lines are quarantined at least once, and values of
    unknown columns are preserved in the ``added`` map.
    """

    spark: SparkSession
    folder: str
    listing: DataFrame | None = None
    quarantine: str | None = None
    files_per_portion: int = 100_000

    def files(self) -> DataFrame:
        return select_extract_paths(
            list_extracts(self.spark, self.folder)
            if self.listing is None
            else self.listing
        )

    def portions(self, files_df: DataFrame) -> Iterator[DataFrame]:
        return map(self._read, self._pages(files_df))

    def _pages(self, files_df: DataFrame) -> Iterator[list[str]]:
        """Collect paths to the driver one bounded page at a time, since Spark's reader needs them as a list."""
        files_df, metrics = checkpoint_with_metrics(
            files_df.select("path").distinct(), files=F.count("*")
        )
        if metrics["files"] > self.files_per_portion:
            folder = f"{create_scratch_folder(self.spark, 'pages')}/names"
            numbered_df = add_running_total(files_df, F.lit(1), ["path"])
            paged_df = numbered_df.selectExpr(
                "path", f"(running - 1) DIV {self.files_per_portion} AS page"
            )
            paged_df.repartition("page").write.parquet(folder, partitionBy="page")
            for page in range(math.ceil(metrics["files"] / self.files_per_portion)):
                yield _collect_paths(
                    read_table(self.spark, f"{folder}/page={page}", PATH_COLUMNS)
                )
        elif metrics["files"]:
            yield _collect_paths(files_df)

    def _read(self, file_names: list[str]) -> DataFrame:
        if self.quarantine is None:
            return read_extracts(self.spark, self.folder, file_names)
        valid_df, malformed_df = parse_and_split_malformed(
            read_raw_lines(self.spark, self.folder, file_names)
        )
        chunk_id = sha256("\n".join(file_names).encode()).hexdigest()
        replace_table(malformed_df, f"{self.quarantine}/portion={chunk_id}")
        return valid_df


@dataclass(frozen=True)
class TableExtractSource:
    """Extract source backed by ingested ``rows`` with a ``file_name``. ``offered`` lists each available ``path``."""

    rows: DataFrame
    offered: DataFrame

    def files(self) -> DataFrame:
        return self.offered

    def portions(self, files_df: DataFrame) -> Iterator[DataFrame]:
        yield filter_rows_by_files(self.rows, files_df)
