"""Datasets for the dashboard panels. Every panel is built from the output of ``prepare_dashboard_data``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailgauge.functions.measures import DECIMALS, TARGET_PCT, round_for_comparison
from mailgauge.functions.zips import RURAL, URBAN, label_of
from mailgauge.operators.ordering import get_top_n
from mailgauge.operators.summaries import (
    DESTINATION,
    DISTRICT,
    MAILTYPE,
    ORIGIN,
    RURAL_URBAN,
    SummarySpec,
    build_summary_predicate,
)

# Product names are truncated to these lengths for the product table and the ranking chart's axis.
SIMPLE_NAME_LENGTH, SHORT_NAME_LENGTH = 45, 50
# Allowed and default number of districts in the ranking.
DISTRICT_COUNTS = range(5, 21)
DEFAULT_DISTRICTS = 10
# Display labels for the mail direction and for the group with the higher on-time rate.
SENDING = "Sending (Origin)"
RECEIVING = "Receiving (Destination)"
RURAL_HIGHER = "Rural higher"
URBAN_HIGHER = "Urban higher"


def _group_filter_sql(flag: str, *summaries: SummarySpec) -> str:
    """Return a SQL predicate matching the groups with ``flag`` in the given summaries."""
    return f"{build_summary_predicate(*summaries)} AND flag = '{flag}'"


def _is_below_sql(value: str, threshold: str | float) -> str:
    return f"round({value}, {DECIMALS}) < round(double({threshold}), {DECIMALS})"


def prepare_dashboard_data(summaries_df: DataFrame) -> DataFrame:
    """Add labels, percentages and short names to stacked summaries, and drop groups that cannot be displayed.

    NaN averages are converted to null.
    """
    return summaries_df.select(
        "summary",
        "name",
        F.expr("rural_urban AS flag"),
        label_of("rural_urban").alias("label"),
        "records",
        F.expr("100 * nanvl(avg_score, NULL) AS avg_score_pct"),
        F.expr(
            f"if({build_summary_predicate(MAILTYPE)}, left(name, {SIMPLE_NAME_LENGTH}), NULL) AS mail_simple"
        ),
        F.expr("nanvl(avg_score, NULL) AS avg_score"),
        F.expr("nanvl(avg_days, NULL) AS avg_days"),
    ).filter(
        f"if({build_summary_predicate(DISTRICT)}, avg_score IS NOT NULL, flag IS NOT NULL)"
    )


def overview(dashboard_df: DataFrame) -> DataFrame:
    """Return exactly one row with national metrics and the worst rural district and product; null where missing."""
    agg_exprs = [
        f"coalesce(sum(records) FILTER (WHERE {build_summary_predicate(RURAL_URBAN)}), 0) AS total_records"
    ]
    for area_type, flag in {"rural": RURAL, "urban": URBAN}.items():
        national_filter = f"FILTER (WHERE {_group_filter_sql(flag, RURAL_URBAN)})"
        agg_exprs += [
            f"max(avg_score_pct) {national_filter} AS {area_type}_pct",
            f"max(avg_days) {national_filter} AS {area_type}_days",
        ]
    for dimension, summary in {"district": DISTRICT, "product": MAILTYPE}.items():
        eligible_filter = f"FILTER (WHERE {_group_filter_sql(RURAL, summary)} AND name IS NOT NULL AND avg_score IS NOT NULL)"
        worst_sql = f"(min(struct(round(avg_score, {DECIMALS}), name, avg_score_pct)) {eligible_filter})"
        agg_exprs += [
            f"{worst_sql}.name AS worst_{dimension}",
            f"{worst_sql}.avg_score_pct AS worst_{dimension}_pct",
        ]
    return dashboard_df.selectExpr(*agg_exprs)


def key_figures(dashboard_df: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Compare rural and urban on-time rates with the target and each other, adding delivery days and flagged counts."""
    rural_higher_sql = _is_below_sql("urban_pct", "rural_pct")
    return overview(dashboard_df).selectExpr(
        "rural_pct",
        "urban_pct",
        f"rural_pct - {target_pct} AS rural_vs_target",
        f"urban_pct - {target_pct} AS urban_vs_target",
        "abs(rural_pct - urban_pct) AS gap_pct",
        f"CASE {rural_higher_sql} WHEN true THEN '{RURAL_HIGHER}' WHEN false THEN '{URBAN_HIGHER}' END AS higher",
        "rural_days",
        "rural_days - urban_days AS days_vs_urban",
        "total_records",
        "total_records / 1e6 AS records_millions",
    )


def headline_findings(
    dashboard_df: DataFrame, target_pct: float = TARGET_PCT
) -> DataFrame:
    """Report whether rural and urban mail both miss the target, which is faster, and where rural service is worst."""
    both_below_target_sql = _is_below_sql(
        "greatest(rural_pct, urban_pct) / 100", target_pct / 100
    )
    return overview(dashboard_df).selectExpr(
        "rural_pct",
        "urban_pct",
        f"if(rural_pct IS NULL OR urban_pct IS NULL, NULL, {both_below_target_sql}) AS both_below_target",
        "rural_days",
        "urban_days",
        f"{_is_below_sql('rural_days', 'urban_days')} AS rural_faster",
        "worst_district",
        "worst_district_pct",
        "worst_product",
        "worst_product_pct",
    )


def sending_vs_receiving(dashboard_df: DataFrame) -> DataFrame:
    """Return on-time rates for mail sent from and received in rural and urban areas."""
    return dashboard_df.filter(build_summary_predicate(ORIGIN, DESTINATION)).selectExpr(
        f"if({build_summary_predicate(ORIGIN)}, '{SENDING}', '{RECEIVING}') AS type",
        "label AS origin_rural_label",
        "records",
        "avg_score_pct",
    )


def rural_urban_panels(dashboard_df: DataFrame) -> DataFrame:
    """Return the on-time rate and delivery days per flag, with the min and max days for the chart's axis."""
    return dashboard_df.filter(build_summary_predicate(RURAL_URBAN)).selectExpr(
        "flag AS rural_urban",
        "label",
        "avg_score_pct",
        "avg_days",
        "min(avg_days) OVER (PARTITION BY summary) AS min_avg_days",
        "max(avg_days) OVER (PARTITION BY summary) AS max_avg_days",
    )


def worst_rural_districts(
    dashboard_df: DataFrame,
    count: int = DEFAULT_DISTRICTS,
    target_pct: float = TARGET_PCT,
) -> DataFrame:
    """Return the districts with the lowest rural on-time rate, compared with the target and the rural average."""
    if count not in DISTRICT_COUNTS:
        raise ValueError(
            f"count must be from {DISTRICT_COUNTS[0]} to {DISTRICT_COUNTS[-1]}, not {count}"
        )
    sort_keys = [round_for_comparison("avg_score_pct"), "name"]
    # Sort the national row before the districts so that a single top-k returns both.
    rural_df = dashboard_df.filter(_group_filter_sql(RURAL, RURAL_URBAN, DISTRICT))
    top_rows = rural_df.orderBy(
        F.expr(build_summary_predicate(DISTRICT)), *sort_keys
    ).limit(count + 1)
    national_avg_sql = f"max(if({build_summary_predicate(RURAL_URBAN)}, avg_score_pct, NULL)) OVER (PARTITION BY flag)"
    districts = top_rows.withColumn("rural_avg_pct", F.expr(national_avg_sql)).filter(
        build_summary_predicate(DISTRICT)
    )
    return get_top_n(districts, sort_keys, count).selectExpr(
        "position",
        "name AS orgn_dist_name",
        "records",
        "avg_score_pct",
        f"avg_score_pct - {target_pct} AS vs_target",
        "rural_avg_pct",
    )


def worst_rural_mail_types(dashboard_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the products with the lowest rural on-time rate, excluding invalid rates above 100 percent.

    Products with the same truncated name would share a bar, so only the worst of them is kept.
    """
    rate = round_for_comparison("avg_score_pct")
    valid_df = dashboard_df.filter(_group_filter_sql(RURAL, MAILTYPE)).filter(
        rate <= 100
    )
    products = valid_df.selectExpr(
        f"left(name, {SHORT_NAME_LENGTH}) AS mail_short",
        "name AS prodt",
        "avg_score_pct",
    )
    row_number = F.row_number().over(
        Window.partitionBy("mail_short").orderBy(rate, "prodt")
    )
    return get_top_n(
        products.withColumn("place", row_number).filter("place = 1").drop("place"),
        [rate, "prodt"],
        count,
    )


def build_all_panels(
    dashboard_df: DataFrame, district_count: int = DEFAULT_DISTRICTS
) -> dict[str, DataFrame]:
    return {
        "key_figures": key_figures(dashboard_df),
        "sending_vs_receiving": sending_vs_receiving(dashboard_df),
        "rural_urban": rural_urban_panels(dashboard_df),
        "worst_rural_districts": worst_rural_districts(dashboard_df, district_count),
        "worst_rural_mail_types": worst_rural_mail_types(dashboard_df),
        "headline_findings": headline_findings(dashboard_df),
    }
