"""Root cause analysis that attributes a drop in the national on-time rate to a few mail segments.

Each row in the slow weeks gets an expected score from its district, product and flag in the baseline weeks.
The national drop then decomposes exactly into the mean shortfall against that score plus a mix effect.
Segments are selected greedily where the shortfall is most concentrated, and no row is counted in two segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from statistics import median

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from mailgauge.functions.dates import is_in_dates
from mailgauge.functions.measures import DECIMALS, mean_from_totals
from mailgauge.models import additive
from mailgauge.models.additive import INTERCEPT, Term, aggregate_cells
from mailgauge.operators.lanes import LANE_KEYS, pad_lane_zips
from mailgauge.operators.trends import aggregate_weekly_scores
from mailgauge.scratch import checkpoint_with_metrics

DISTRICT, PRODUCT, FLAG = BROAD = ("orgn_dist_name", "prodt", "rural_urban")
DIMENSIONS = (*BROAD, *LANE_KEYS)
# The dimension combinations that can define a segment. A lane almost always determines its district and flag.
SEGMENT_GROUPING_SETS = (
    (DISTRICT,),
    (PRODUCT,),
    (FLAG,),
    LANE_KEYS[:1],
    LANE_KEYS[1:],
    (DISTRICT, PRODUCT),
    (DISTRICT, FLAG),
    (PRODUCT, FLAG),
    LANE_KEYS,
    BROAD,
    (PRODUCT, *LANE_KEYS),
)
BASELINE_TERMS = (
    INTERCEPT,
    Term("district", DISTRICT),
    Term("product", PRODUCT),
    Term("flag", FLAG),
)


@dataclass(frozen=True)
class Slowdown:
    """The reporting weeks of a slowdown and the baseline weeks it is compared with."""

    slow_weeks: Sequence[date]
    usual_weeks: Sequence[date]


def find_latest_slowdown(
    rates: dict[date, float], mad_multiplier: float = 3.0, max_baseline_weeks: int = 8
) -> Slowdown:
    """Find the latest consecutive weeks well below the median rate, with the preceding normal weeks as baseline.

    Falls back to the largest week-over-week drop, or to an empty ``Slowdown`` if the rate never dropped.
    """
    weeks = sorted(rates)
    if len(weeks) < 2:
        return Slowdown([], [])
    median_rate = median(rates.values())
    threshold = (
        median_rate
        - mad_multiplier * median(abs(rate - median_rate) for rate in rates.values())
        - 10**-DECIMALS
    )
    last_slow_week = max(
        (week for week in weeks if rates[week] < threshold), default=weeks[0]
    )
    normal_weeks = [
        week for week in weeks if week < last_slow_week and rates[week] >= threshold
    ]
    if normal_weeks:
        return Slowdown(
            [week for week in weeks if normal_weeks[-1] < week <= last_slow_week],
            normal_weeks[-max_baseline_weeks:],
        )
    before, after = max(
        zip(weeks, weeks[1:]), key=lambda pair: rates[pair[0]] - rates[pair[1]]
    )
    return (
        Slowdown([after], [before])
        if rates[before] - rates[after] > 10**-DECIMALS
        else Slowdown([], [])
    )


def _filter_weeks(df: DataFrame, weeks: Sequence[date]) -> DataFrame:
    return df.filter(is_in_dates("period_start", weeks))


def _matches_segment(segment: Row) -> Column:
    return reduce(
        Column.__and__,
        [F.col(name).eqNullSafe(segment[name]) for name in segment.shape],
    )


def _find_best_segment(cells: DataFrame, min_shortfall: float) -> Row | None:
    """Return the segment whose mean shortfall reduces squared error the most, preferring fewer dimensions on ties."""
    grouped_columns = F.array_compact(
        F.array(
            *[
                F.expr(f"if(grouping({name}) = 0, '{name}', NULL)")
                for name in DIMENSIONS
            ]
        )
    )
    segments = cells.groupingSets(SEGMENT_GROUPING_SETS, *DIMENSIONS).agg(
        grouped_columns.alias("shape"),
        F.sum("records").alias("records"),
        F.expr("sum(expected - total) AS shortfall"),
    )
    gain = F.expr("round(shortfall * shortfall / records, 6)")
    candidates = segments.filter(F.col("shortfall") >= min_shortfall)
    return candidates.orderBy(
        gain.desc(), F.size("shape"), "shape", *DIMENSIONS
    ).first()


def _pick_segments(
    cells: DataFrame, target_shortfall: float, min_shortfall: float, max_segments: int
) -> list[Row]:
    selected: list[Row] = []
    while (
        len(selected) < max_segments
        and sum(segment.shortfall for segment in selected) < target_shortfall
    ):
        segment = _find_best_segment(cells, min_shortfall)
        if segment is None:
            break
        selected.append(segment)
        cells = cells.filter(~_matches_segment(segment))
    return selected


def _build_cause_struct(
    position: int, name: str, segment_columns: Sequence[str] = ()
) -> Column:
    values = [
        (
            column
            if column in segment_columns
            else F.lit(None).cast("string").alias(column)
        )
        for column in DIMENSIONS
    ]
    return F.struct(
        F.lit(position).alias("position"), F.lit(name).alias("cause"), *values
    )


def _shortfall_by_cause(
    cells: DataFrame, segments: Sequence[Row], baseline_rate: Column
) -> DataFrame:
    """Attribute each cell's shortfall to its first matching segment or ``elsewhere``, and add the ``mix`` effect."""
    cause = _build_cause_struct(len(segments) + 1, "elsewhere")
    for position, segment in reversed(list(enumerate(segments, start=1))):
        cause = F.when(
            _matches_segment(segment),
            _build_cause_struct(position, "+".join(segment.shape), segment.shape),
        ).otherwise(cause)
    service_effects = cells.select(cause.alias("cause"), "records", "expected", "total")
    mix_effects = cells.select(
        _build_cause_struct(len(segments) + 2, "mix"),
        "records",
        baseline_rate * F.col("records"),
        "expected",
    )
    by_cause = service_effects.union(mix_effects).groupBy("cause")
    return by_cause.agg(
        F.sum("records").alias("records"),
        mean_from_totals("expected", "records").alias("expected_score"),
        mean_from_totals("total", "records").alias("avg_score"),
        F.expr("sum(expected - total) AS shortfall"),
    )


def explain_slowdown(
    flagged_df: DataFrame,
    slowdown: Slowdown | None = None,
    max_segments: int = 5,
    target_share: float = 0.8,
    min_share: float = 0.02,
) -> DataFrame:
    """Return one row per ``cause`` of a slowdown (the latest by default), with shares that sum to 1.

    A segment's cause names the columns that define it, such as ``orgn_dist_name+prodt``. Segments are added until
    they explain ``target_share`` of the drop. ``elsewhere`` covers all other mail, and ``mix`` is the shift towards
    mail that was already slow. The result is empty if the rate did not drop.
    """
    padded_df = pad_lane_zips(flagged_df)
    rate = mean_from_totals("total", "records")
    if slowdown is None:
        # Safe to collect: there is only one row per reporting week.
        slowdown = find_latest_slowdown(
            dict(
                aggregate_weekly_scores(flagged_df)
                .select("period_start", "avg_score")
                .collect()
            )
        )
    baseline_cells, baseline_metrics = checkpoint_with_metrics(
        aggregate_cells(_filter_weeks(padded_df, slowdown.usual_weeks), BROAD),
        rate=rate,
    )
    baseline_model = additive.fit(baseline_cells, BASELINE_TERMS)
    slow_cells = additive.predict(
        aggregate_cells(_filter_weeks(padded_df, slowdown.slow_weeks), DIMENSIONS),
        baseline_model,
        BASELINE_TERMS,
    )
    slow_cells, slow_metrics = checkpoint_with_metrics(
        slow_cells.withColumn("expected", F.expr("prediction * records")),
        rate=rate,
        records=F.sum("records"),
    )

    total_shortfall = (
        (baseline_metrics["rate"] - slow_metrics["rate"]) * slow_metrics["records"]
        if baseline_metrics["rate"] and slow_metrics["records"]
        else 0.0
    )
    segments = _pick_segments(
        slow_cells,
        target_share * total_shortfall,
        min_share * total_shortfall,
        max_segments,
    )
    baseline_rate, slow_rate = (
        F.lit(metrics["rate"]).cast("double")
        for metrics in (baseline_metrics, slow_metrics)
    )
    causes = _shortfall_by_cause(slow_cells, segments, baseline_rate).filter(
        F.lit(total_shortfall > 0)
    )
    return causes.select(
        "cause.*",
        "records",
        "expected_score",
        "avg_score",
        F.try_divide("shortfall", F.lit(total_shortfall)).alias("share_of_fall"),
        F.lit(min(slowdown.slow_weeks, default=None))
        .cast("date")
        .alias("first_period"),
        F.lit(max(slowdown.slow_weeks, default=None)).cast("date").alias("last_period"),
        baseline_rate.alias("national_before"),
        slow_rate.alias("national_during"),
    )
