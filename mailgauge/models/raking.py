"""Raking: reweighting rural and urban mail to the same mix of products and the same mix of districts.

The weights of the cells (flag, product, district) are scaled to fit one mix and then the other until
both hold. This is the iterative proportional fitting of Deming and Stephan (1940).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import mean_from_totals
from mailgauge.functions.zips import RURAL, URBAN, is_classified
from mailgauge.models.linear_system import ConvergenceError
from mailgauge.scratch import checkpoint_with_metrics

MARGINS = ("prodt", "orgn_dist_name")
SIDES = {"rural": RURAL, "urban": URBAN}
# A table of up to this many pairs of product and district, under 10 MB, is fitted without a job per sweep.
MAX_LOCAL_CELLS = 100_000
MAX_SWEEPS = 100_000


def _aggregate_shared_cells(flagged: DataFrame) -> DataFrame:
    """Count and mean score of both sides, for the pairs of product and district that have both."""
    figures = []
    for side, flag in SIDES.items():
        score = F.when(F.col("rural_urban") == flag, F.col("score"))
        figures += [
            F.count(score).alias(f"{side}_records"),
            F.avg(score).alias(f"{side}_score"),
        ]
    cells = flagged.filter(is_classified()).groupBy(*MARGINS).agg(*figures)
    shared = cells.filter("rural_records > 0 AND urban_records > 0")
    return shared.withColumns({margin: F.xxhash64(margin) for margin in MARGINS})


def _rake_locally(cells: DataFrame, tolerance: float) -> DataFrame:
    table = cells.toArrow()
    records = {
        side: table[f"{side}_records"].to_numpy().astype(float) for side in SIDES
    }
    levels = [
        np.unique(table[margin].to_numpy(), return_inverse=True)[1]
        for margin in MARGINS
    ]
    wanted = [np.bincount(level, sum(records.values())) for level in levels]

    def fitted(weights: np.ndarray) -> np.ndarray:
        for _ in range(MAX_SWEEPS):
            misfit = 0.0
            for level, totals in zip(levels, wanted):
                factors = totals / np.bincount(level, weights)
                weights = weights * factors[level]
                misfit = np.abs(factors - 1).max(initial=misfit)
            if misfit <= tolerance:
                return weights
        raise ConvergenceError(f"The mixes do not agree after {MAX_SWEEPS} sweeps")

    for side in SIDES:
        table = table.append_column(f"{side}_weight", pa.array(fitted(records[side])))
    return cells.sparkSession.createDataFrame(table)


def _rake_distributed(cells: DataFrame, tolerance: float) -> DataFrame:
    cells = cells.withColumns(
        {f"{side}_weight": F.col(f"{side}_records").cast("double") for side in SIDES}
    )
    for _ in range(MAX_SWEEPS):
        cells = cells.withColumn("misfit", F.lit(0.0))
        for margin in MARGINS:
            level = Window.partitionBy(margin)
            wanted = F.sum(F.expr("rural_records + urban_records")).over(level)
            factors = {
                f"{side}_weight": wanted / F.sum(f"{side}_weight").over(level)
                for side in SIDES
            }
            misfit = F.greatest(
                "misfit", *[F.abs(factor - 1) for factor in factors.values()]
            )
            weights = {name: F.col(name) * factor for name, factor in factors.items()}
            cells = cells.withColumns({**weights, "misfit": misfit})
        cells, seen = checkpoint_with_metrics(cells, misfit=F.max("misfit"))
        if seen["misfit"] <= tolerance:
            return cells
    raise ConvergenceError(f"The mixes do not agree after {MAX_SWEEPS} sweeps")


def raked_rates(flagged: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Each side's on-time rate as it is, and as it would be with the product and district mix of both together."""
    cells, counted = checkpoint_with_metrics(
        _aggregate_shared_cells(flagged), cells=F.count("*")
    )
    rake = _rake_locally if counted["cells"] <= MAX_LOCAL_CELLS else _rake_distributed
    sides = ", ".join(
        f"'{flag}', {side}_records, {side}_score, {side}_weight"
        for side, flag in SIDES.items()
    )
    weighted = rake(cells, tolerance).selectExpr(
        f"stack(2, {sides}) AS (rural_urban, records, score, weight)"
    )
    return weighted.groupBy("rural_urban").agg(
        F.sum("records").alias("records"),
        mean_from_totals(F.col("records") * F.col("score"), "records").alias(
            "avg_score"
        ),
        mean_from_totals(F.col("weight") * F.col("score"), "weight").alias(
            "raked_score"
        ),
    )
