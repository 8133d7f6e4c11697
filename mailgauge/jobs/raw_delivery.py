"""Summarise files that the strict reader rejects because of inconsistent headers or malformed lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import KEEP_NAN, CleaningRules
from mailgauge.operators.lookup import Lookup
from mailgauge.operators.raw_lines import QUARANTINE_COLUMNS, parse_lines
from mailgauge.operators.summaries import RURAL_URBAN, roll_up, aggregate_totals
from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.sources.extract_files import read_raw_lines
from mailgauge.sources.summary_folders import read_summary, write_summaries
from mailgauge.sources.tables import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawSummary:
    summary: DataFrame
    quarantine: DataFrame
    malformed_lines: int


def summarise_raw_files(
    spark: SparkSession,
    folder: str,
    flags: Lookup,
    output: str,
    rules: CleaningRules = KEEP_NAN,
) -> RawSummary:
    """Parse each gzip file using its own header, and write ``quarantine`` and the rural/urban summary to ``output``."""
    parsed = rules.settle_nans(parse_lines(read_raw_lines(spark, folder)))
    is_malformed = F.isnotnull("reason")
    # Each malformed line forms its own group, so a single parsing pass produces both outputs.
    error = F.when(is_malformed, F.struct(*QUARANTINE_COLUMNS)).alias("fault")
    totals = aggregate_totals(
        join_origin_flag(parsed.filter(is_malformed | rules.usable()), flags),
        error,
        "rural_urban",
    )
    totals, metrics = checkpoint_with_metrics(totals, malformed=F.count("fault"))

    quarantine = replace_table(
        totals.filter("fault IS NOT NULL").select("fault.*"), f"{output}/quarantine"
    )
    write_summaries(
        roll_up(totals.filter("fault IS NULL"), [RURAL_URBAN]), output, [RURAL_URBAN]
    )
    logger.info(
        "%d malformed lines set aside in %s/quarantine", metrics["malformed"], output
    )
    return RawSummary(
        read_summary(spark, output, RURAL_URBAN), quarantine, metrics["malformed"]
    )
