"""Validation rules and filters for extract rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import nan_to_null
from mailgauge.functions.zips import is_known_zip
from mailgauge.schemas import MEASURES


@dataclass(frozen=True)
class CleaningRules:
    """A valid row has a known origin, a score, and a margin of error of at most ``max_margin``.

    By default NaN is kept, so it propagates through averages and is visible in the published
    metrics. With ``nan_is_missing`` it is treated as null.
    """

    max_margin: float = 0.05
    nan_is_missing: bool = False

    def requirements(self) -> dict[str, Column]:
        """Return the predicates a row must satisfy, keyed by rejection reason."""
        has_score = F.col("score").isNotNull()
        return {
            "unknown_origin": is_known_zip("orgn_zip_5"),
            "no_score": (
                has_score & ~F.isnan("score") if self.nan_is_missing else has_score
            ),
            # Spark orders NaN above every number, so it fails this check just as null does.
            "bad_margin": F.col("overall_moe") <= self.max_margin,
        }

    def faults(self) -> dict[str, Column]:
        """Return a non-null boolean column per rule that is true when the row fails it."""
        return {
            reason: ~predicate.eqNullSafe(True)
            for reason, predicate in self.requirements().items()
        }

    def usable(self) -> Column:
        """Combine the rules into a single filter that supports predicate pushdown."""
        has_known_origin, has_score, has_valid_margin = self.requirements().values()
        return has_known_origin & has_score & has_valid_margin

    def settle_nans(self, df: DataFrame) -> DataFrame:
        if not self.nan_is_missing:
            return df
        return df.withColumns(
            {name: nan_to_null(name) for name in MEASURES if name in df.columns}
        )


KEEP_NAN = CleaningRules()
SKIP_NAN = CleaningRules(nan_is_missing=True)


def filter_valid_rows(df: DataFrame, rules: CleaningRules = KEEP_NAN) -> DataFrame:
    """Return the rows that pass validation, keeping duplicates."""
    return rules.settle_nans(df.filter(rules.usable()))


def get_rejected_rows(df: DataFrame, rules: CleaningRules = KEEP_NAN) -> DataFrame:
    """Return the rows that ``filter_valid_rows`` drops, with a boolean column per rejection reason."""
    return df.filter(~rules.usable().eqNullSafe(True)).withColumns(rules.faults())
