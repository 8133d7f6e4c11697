"""Imputation of missing delivery days."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import clamp, nan_to_null
from mailgauge.functions.zips import zones_crossed
from mailgauge.models import additive
from mailgauge.models.additive import INTERCEPT, Term, aggregate_cells
from mailgauge.models.holdout import in_latest_periods

TERMS = (
    INTERCEPT,
    Term("product", "prodt"),
    Term("distance", "zones"),
    Term("punctuality", "score_band"),
)
SCORE_BANDS = 20


def impute_days(usable_df: DataFrame, held_out_periods: int = 8) -> DataFrame:
    """Return rows whose delivery days are null, NaN or ``held_out``, with original values plus ``predicted_days``.

    The features are product, distance and the row's own on-time score. The model is trained on all remaining
    rows with a signed log transform of the target, so it predicts typical delivery times and is robust to a
    few negative or extreme values. Predictions are finite and non-negative.
    """
    df = usable_df.withColumns(
        {
            "held_out": in_latest_periods(usable_df, held_out_periods),
            "zones": zones_crossed("orgn_zip_5", "dest_zip_5"),
            "score_band": F.floor(clamp("score", 0.0, 1.0) * SCORE_BANDS),
        }
    )
    is_held_out = F.col("held_out")
    actual_days = nan_to_null("avg_days_to_delr")
    train_df = df.filter(~is_held_out & actual_days.isNotNull())
    signed_log = F.signum(actual_days) * F.log1p(
        F.least(F.abs(actual_days), F.lit(sys.float_info.max))
    )
    cells = aggregate_cells(train_df, ["prodt", "zones", "score_band"], signed_log)
    predictions = additive.predict(
        df.filter(is_held_out | actual_days.isNull()), additive.fit(cells, TERMS), TERMS
    )
    predicted_days = clamp(F.expm1("prediction"), 0.0, sys.float_info.max)
    return predictions.select(
        *usable_df.columns, "held_out", predicted_days.alias("predicted_days")
    )
