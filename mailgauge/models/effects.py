"""Regression estimates of effects on the on-time rate that simple averages confound."""

from pyspark.sql import DataFrame

from mailgauge.functions.zips import is_classified, is_rural
from mailgauge.models import additive
from mailgauge.models.additive import INTERCEPT, Term, aggregate_cells
from mailgauge.operators.lanes import LANE_KEYS, prepare_lane_rows


def estimate_rural_effect(flagged_df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate the effects of a rural origin and destination on the score, controlling for product and district.

    Expects usable rows with origin and destination flags, and keeps those where each flag is rural or urban.
    """
    indicators = {
        "rural_origin": is_rural(),
        "rural_dest": is_rural("dest_rural_urban"),
    }
    classified = flagged_df.filter(
        is_classified() & is_classified("dest_rural_urban")
    ).withColumns(indicators)
    terms = [
        INTERCEPT,
        *[Term(name, where=name, penalty=penalty) for name in indicators],
        Term("product", "prodt", penalty=penalty),
        Term("district", "orgn_dist_name", penalty=penalty),
    ]
    coefficients = additive.fit(
        aggregate_cells(classified, ["prodt", "orgn_dist_name", *indicators]), terms
    )
    return coefficients.select("term", "level", "records", "coefficient")


def estimate_send_receive_effects(
    usable_df: DataFrame, penalty: float = 50.0, max_error: float = 2.5e-4
) -> DataFrame:
    """Estimate each ZIP's score as an origin and as a destination, adjusted for the ZIPs it exchanges mail with.

    The penalty acts as that many pseudo-observations at the mean, shrinking low-volume ZIPs towards it.
    It is also the matrix's margin of diagonal dominance, so the error in each effect is bounded by the
    largest residual divided by the penalty. This makes ``max_error`` a guaranteed bound.
    """
    terms = [
        Term(side, zip_col, penalty=penalty)
        for side, zip_col in zip(("origin", "dest"), LANE_KEYS)
    ]
    effects = additive.fit(
        aggregate_cells(prepare_lane_rows(usable_df), LANE_KEYS),
        terms,
        centred=True,
        tolerance=max_error * penalty,
    )
    return effects.selectExpr(
        "term AS side",
        "level AS zip",
        "records",
        "total / records AS avg_score",
        "centre + coefficient AS adjusted_score",
    )
