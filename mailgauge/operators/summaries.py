"""On-time rate and delivery-day summaries, and the partial aggregates they are computed from.

Averages cannot be merged, but counts and sums can. Rows are therefore pre-aggregated once into *totals* at the
finest grain any summary needs. Totals are additive across files and days, and every summary is a rollup
of that small table. Multiple summaries are *stacked* in one table, with ``summary`` as the discriminator column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions.measures import round_for_comparison
from mailgauge.functions.zips import is_classified, is_rural

# Averages ignore nulls, so each measure needs its own count. Every valid row has a score.
TOTAL_COLUMNS = {
    "records": "bigint",
    "score_sum": "double",
    "days_sum": "double",
    "days_count": "bigint",
    "plus_1_sum": "double",
    "plus_1_count": "bigint",
}
AVERAGES = {
    "avg_score": ("score_sum", "records"),
    "avg_days": ("days_sum", "days_count"),
    "avg_score_plus_1": ("plus_1_sum", "plus_1_count"),
}
STACKED_KEYS = ("summary", "name", "rural_urban")
STACKED_COLUMNS = {
    **dict.fromkeys(STACKED_KEYS, "string"),
    "records": "bigint",
    **dict.fromkeys(AVERAGES, "double"),
}


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary grouped by a rural ``flag`` column and an optional additional ``key``.

    ``count`` is the output name of the row count column. If ``label`` is set, the summary is published with
    display labels in that column instead of flags, and so contains only the rural and urban groups.
    """

    name: str
    averages: tuple[str, ...]
    key: str | None = None
    flag: str = "rural_urban"
    count: str = "records"
    label: str | None = None


RURAL_URBAN = SummarySpec(
    "rural_urban", ("avg_score", "avg_days", "avg_score_plus_1"), count="total_records"
)
DISTRICT = SummarySpec("district", ("avg_score", "avg_days"), key="orgn_dist_name")
MAILTYPE = SummarySpec("mailtype", ("avg_score",), key="prodt")
ORIGIN = SummarySpec("origin", ("avg_score",), label="origin_rural_label")
DESTINATION = SummarySpec(
    "dest", ("avg_score",), flag="dest_rural_urban", label="dest_rural_label"
)

MAIN_SUMMARIES = (RURAL_URBAN, DISTRICT, MAILTYPE)
ALL_SUMMARIES = (*MAIN_SUMMARIES, ORIGIN, DESTINATION)


def get_grain_keys(specs: Sequence[SummarySpec] = ALL_SUMMARIES) -> list[str]:
    """Return the grouping keys that totals need in order to roll up to the given summaries."""
    keys = [spec.key for spec in specs if spec.key] + [spec.flag for spec in specs]
    return list(dict.fromkeys(keys))


def total_agg_exprs() -> list[Column]:
    """Return the aggregate expressions that compute totals from valid rows."""
    return [
        F.expr("count(score) AS records"),
        F.expr("coalesce(sum(score), 0) AS score_sum"),
        F.expr("coalesce(sum(avg_days_to_delr), 0) AS days_sum"),
        F.expr("count(avg_days_to_delr) AS days_count"),
        F.expr("coalesce(sum(score_plus_1), 0) AS plus_1_sum"),
        F.expr("count(score_plus_1) AS plus_1_count"),
    ]


def aggregate_totals(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute counts and sums per group. Map-side partial aggregation keeps hot keys from causing skew."""
    return df.groupBy(*keys).agg(*total_agg_exprs())


def merge_totals(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Merge totals computed from disjoint sets of rows."""
    return totals_df.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS]
    )


def averages(*names: str) -> list[Column]:
    """Return aggregates that compute ``records`` and the named averages from totals. An average with no values is null."""
    avg_exprs = [
        "try_divide(sum({}), sum({})) AS {}".format(*AVERAGES[name], name)
        for name in names
    ]
    return [F.expr(agg_expr) for agg_expr in ("sum(records) AS records", *avg_exprs)]


def build_summary_predicate(*specs: SummarySpec) -> str:
    """Build a SQL predicate that filters a stacked table to the given summaries."""
    return (
        f"summary IN ({', '.join(repr(spec.name) for spec in specs)})"
        if specs
        else "false"
    )


def _explode_by_summary(
    totals_df: DataFrame, specs: Sequence[SummarySpec]
) -> DataFrame:
    """Emit each row once per summary, with that summary's grouping values in ``STACKED_KEYS``."""
    key_exprs = [
        (
            f"'{spec.name}' AS summary",
            f"string({spec.key or 'NULL'}) AS name",
            f"{spec.flag} AS rural_urban",
        )
        for spec in specs
    ]
    if len(key_exprs) == 1:
        # Aliasing preserves the partitioning of the totals, which avoids a shuffle.
        return totals_df.selectExpr(*key_exprs[0], *TOTAL_COLUMNS)
    structs = ", ".join(f"struct({', '.join(keys)})" for keys in key_exprs)
    return totals_df.selectExpr(f"inline(array({structs}))", *TOTAL_COLUMNS)


def roll_up(
    totals_df: DataFrame, specs: Sequence[SummarySpec] = ALL_SUMMARIES
) -> DataFrame:
    """Roll totals up into stacked summaries. Averages not listed in a summary's spec are null."""
    has_label = F.expr(build_summary_predicate(*[spec for spec in specs if spec.label]))
    grouped = (
        _explode_by_summary(totals_df, specs)
        .filter(~has_label | is_classified())
        .groupBy(*STACKED_KEYS)
    )
    avg_predicates = {
        name: build_summary_predicate(
            *[spec for spec in specs if name in spec.averages]
        )
        for name in AVERAGES
    }
    return grouped.agg(*averages(*AVERAGES)).selectExpr(
        *STACKED_KEYS,
        "records",
        *[f"if({avg_predicates[name]}, {name}, NULL) AS {name}" for name in AVERAGES],
    )


def summarise(
    flagged_df: DataFrame, specs: Sequence[SummarySpec] = ALL_SUMMARIES
) -> DataFrame:
    """Compute stacked summaries from valid, flagged rows in a single pass."""
    return roll_up(aggregate_totals(flagged_df, *get_grain_keys(specs)), specs)


def merge_unweighted(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge stacked summaries using the unweighted mean of their averages.

    A single new row gets the same weight as the entire history. Use only to reproduce results published that way.
    """
    avg_exprs = [F.avg(name).alias(name) for name in AVERAGES]
    return (
        existing_df.unionByName(new_df)
        .groupBy(*STACKED_KEYS)
        .agg(F.sum("records").alias("records"), *avg_exprs)
    )


def cube(flagged_df: DataFrame) -> DataFrame:
    """Compute a cube over district, product and rural flag. The ``by_`` columns distinguish null keys from subtotals."""
    indicator_to_key = {
        "by_district": "orgn_dist_name",
        "by_product": "prodt",
        "by_flag": "rural_urban",
    }
    # Pre-aggregate before the cube to avoid expanding every input row eight times.
    grouped = aggregate_totals(flagged_df, *indicator_to_key.values()).cube(
        *indicator_to_key.values()
    )
    cube_df = grouped.agg(
        *[
            (F.grouping(key) == 0).alias(indicator)
            for indicator, key in indicator_to_key.items()
        ],
        *averages(*AVERAGES),
    )
    return cube_df.select(
        *indicator_to_key, *indicator_to_key.values(), "records", *AVERAGES
    )


def build_overview_reports(
    stacked_df: DataFrame, max_rows: int = 20
) -> dict[str, DataFrame]:
    """Build the three sorted reports of the full analysis, keyed by name."""

    def select_report(name: str, spec: SummarySpec) -> DataFrame:
        return (
            stacked_df.filter(build_summary_predicate(spec))
            .select(F.lit(name).alias("report"), "*")
            .drop("summary")
        )

    rural_districts_df = select_report("worst_districts", DISTRICT).filter(is_rural())
    return {
        "rural_urban": select_report("rural_urban", RURAL_URBAN).orderBy("rural_urban"),
        "mail_type": select_report("mail_type", MAILTYPE)
        .orderBy("name", "rural_urban")
        .limit(max_rows),
        "worst_districts": rural_districts_df.orderBy(
            round_for_comparison("avg_score"), "name"
        ).limit(max_rows),
    }
