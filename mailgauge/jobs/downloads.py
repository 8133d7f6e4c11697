"""Download planning. The file transfer itself is left to an external tool."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.operators.inventory import build_download_worklist
from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.sources.manifests import read_file_index, read_tracker

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Worklist:
    files: DataFrame
    finished: int
    remaining: int


def plan_downloads(spark: SparkSession, index_path: str, tracker_path: str) -> Worklist:
    """Return the entries of the publisher's JSON index that are not in the tracker, in download order."""
    # Read the tracker only once, because a running download keeps appending to it.
    finished_df, finished_metrics = checkpoint_with_metrics(
        read_tracker(spark, tracker_path).distinct(), files=F.count("*")
    )
    worklist_df = build_download_worklist(
        read_file_index(spark, index_path), finished_df
    )
    pending_df, pending_metrics = checkpoint_with_metrics(
        worklist_df, files=F.count("*")
    )
    logger.info(
        "%d downloads finished, %d remaining",
        finished_metrics["files"],
        pending_metrics["files"],
    )
    return Worklist(pending_df, finished_metrics["files"], pending_metrics["files"])
