"""Tests that compare sketch, sample and bootstrap estimates with exact results."""

import math
from collections import Counter

import pytest

from mailgauge.operators import sampling, sketches
from mailgauge.plans import comparisons, estimates
from mailgauge.schemas import JOINED_COLUMNS
from tests import made_up
from tests.comparing import rows_of, fetch_sql_df, fetch_sql_rows


def index_by_key(rows, num_key_columns=2):
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_counts_are_close(actual, expected):
    """Assert that the first count after the key is exact and the rest are within 5% or 2, whichever is larger."""
    actual = index_by_key(rows_of(actual))
    expected = index_by_key(expected)
    assert actual.keys() == expected.keys()
    for key, (record_count, *counts) in expected.items():
        assert actual[key] == (
            record_count,
            *[pytest.approx(count, rel=0.05, abs=2) for count in counts],
        )


def test_approx_distinct_lanes_within_tolerance(spark, tables):
    exact_sql = """
        SELECT orgn_dist_name, rural_urban, count(*), count(DISTINCT origin),
               count(DISTINCT nullif(dest, '-1')), count(DISTINCT (origin, dest)) FILTER (dest <> '-1')
        FROM measured GROUP BY ALL"""
    assert_counts_are_close(
        estimates.approx_distinct_lanes(spark, tables),
        fetch_sql_rows(tables, exact_sql),
    )


def test_approx_cumulative_lanes_within_tolerance(spark, tables):
    exact_sql = """
        SELECT rural_urban, period_start, sum(records), count(*),
               sum(count_if(place = 1)) OVER (PARTITION BY rural_urban ORDER BY period_start)
        FROM (
            SELECT rural_urban, period_start, count(*) AS records,
                   row_number() OVER (PARTITION BY origin, dest ORDER BY period_start) AS place
            FROM measured WHERE dest <> '-1' AND period_start IS NOT NULL AND rural_urban IN ('Yes', 'No')
            GROUP BY rural_urban, period_start, origin, dest
        ) GROUP BY rural_urban, period_start"""
    assert_counts_are_close(
        estimates.approx_cumulative_lanes(spark, tables),
        fetch_sql_rows(tables, exact_sql),
    )


def test_approx_percentiles_within_rank_tolerance(spark, tables):
    sorted_days_sql = """
        SELECT prodt, rural_urban, list(avg_days_to_delr ORDER BY avg_days_to_delr)
        FROM measured WHERE avg_days_to_delr IS NOT NULL GROUP BY ALL"""
    result = index_by_key(rows_of(estimates.approx_days_percentiles(spark, tables)))
    exact = index_by_key(fetch_sql_rows(tables, sorted_days_sql))
    assert result.keys() == exact.keys()
    for key, (days,) in exact.items():
        count = len(days)
        rank_tolerance = 0.005 * len(days) + 1
        assert result[key][0] == count
        for quantile, estimate in zip((0.5, 0.9, 0.99), result[key][1:]):
            assert (
                estimate
                in days[
                    max(
                        math.ceil(quantile * count - rank_tolerance) - 1, 0
                    ) : math.floor(quantile * count + rank_tolerance)
                ]
            )


def test_approx_heavy_lanes_within_tolerance(spark, tables):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(tables, "SELECT origin, dest, records FROM lanes")
    }
    result = index_by_key(rows_of(estimates.approx_heavy_lanes(spark, tables)))
    total = sum(exact.values())
    assert {
        lane for lane, count in exact.items() if count >= 0.0005 * total
    } <= result.keys()
    for lane, counts in result.items():
        assert exact[lane] >= 0.00025 * total
        assert counts == (pytest.approx(exact[lane], abs=0.00025 * total), total)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    origin_expr = "CASE WHEN id % 3 = 0 THEN 'hub' WHEN id % 99 = 1 THEN '1:b' ELSE string(id) END AS orgn_zip_5"
    heavy_hitters_df = sketches.find_heavy_hitter_lanes(
        spark.range(99_000).selectExpr(origin_expr, "'20002' AS dest_zip_5"), share=0.01
    )
    counts = {row.orgn_zip_5: row.records for row in heavy_hitters_df.collect()}
    assert counts == pytest.approx({"hub": 33_000, "1:b": 1000}, abs=250)


def test_stratified_sample_is_complete_deterministic_and_representative(
    spark, filled_tables
):
    rows = fetch_sql_rows(
        filled_tables,
        f"SELECT {', '.join(JOINED_COLUMNS)} FROM kept WHERE NOT isnan(score)",
    )
    sample = rows_of(estimates.stratified_audit_sample(spark, filled_tables))
    assert Counter(repr(row[:-2]) for row in sample) <= Counter(map(repr, rows))

    stratum_sizes = Counter((row[3], row[10]) for row in rows)
    assert Counter((row[3], *row[10:]) for row in sample) == {
        (*stratum, size, size / min(size, 25)): min(size, 25)
        for stratum, size in stratum_sizes.items()
    }

    stratified_stats_sql = """
        SELECT sum(n * mean) / sum(n), sqrt(sum(n * greatest(n - 25, 0) * variance / 25)) / sum(n)
        FROM (SELECT count(*) AS n, avg(score) AS mean, var_samp(score) AS variance
              FROM measured GROUP BY orgn_dist_name, rural_urban)"""
    ((mean, std_error),) = fetch_sql_rows(filled_tables, stratified_stats_sql)
    assert sum(row[6] * row[-1] for row in sample) / len(rows) == pytest.approx(
        mean, abs=4 * std_error
    )

    assert repr(
        rows_of(estimates.stratified_audit_sample(spark, filled_tables))
    ) == repr(sample)
    assert repr(
        rows_of(estimates.stratified_audit_sample(spark, filled_tables, seed=1))
    ) != repr(sample)


def test_sample_is_independent_of_row_order_and_partitioning(
    spark, odd_tables, tmp_path
):
    tables = made_up.make_edge_case_tables()
    made_up.make_df(spark, tables.pop("extracts")[::-1]).repartition(3).write.parquet(
        str(tmp_path / "extracts.parquet")
    )
    sample_df = estimates.stratified_audit_sample(
        spark, made_up.write_tables(tmp_path, tables)
    )
    assert repr(rows_of(sample_df)) == repr(
        rows_of(estimates.stratified_audit_sample(spark, odd_tables))
    )


def test_duplicate_rows_have_equal_sampling_probability(spark):
    df = spark.range(40_000).selectExpr(
        "id DIV 100 AS stratum", "if(id % 100 < 30, -1, id) AS value"
    )
    sample = sampling.stratified_sample(df, ["stratum"], size=10).collect()
    assert len(sample) == 4000 and sum(
        row.value == -1 for row in sample
    ) == pytest.approx(1200, abs=100)


def test_bootstrap_matches_clustered_standard_error(spark, filled_tables):
    totals_sql = "SELECT origin, rural_urban, count(*) AS n, sum(score) AS s FROM measured GROUP BY ALL"
    origin_totals = fetch_sql_df(filled_tables, totals_sql)
    rural, urban = (
        origin_totals[origin_totals.rural_urban == flag] for flag in ("Yes", "No")
    )
    means = [group.s.sum() / group.n.sum() for group in (rural, urban)]
    scaled_residuals = [
        (group.s - group.n * mean) / group.n.sum()
        for group, mean in zip((rural, urban), means)
    ]
    std_error = math.sqrt(sum((residuals**2).sum() for residuals in scaled_residuals))

    (result,) = comparisons.bootstrap_rural_gap(spark, filled_tables).collect()
    assert result[:3] == (len(rural), len(urban), pytest.approx(means[0] - means[1]))
    assert result.low < result.gap < result.high
    # The clustered standard error formula is only valid for large samples.
    if min(len(rural), len(urban)) >= 100:
        assert result.std_error == pytest.approx(std_error, rel=0.3)
        assert (
            std_error <= result.gap - result.low <= 3 * std_error
            and std_error <= result.high - result.gap <= 3 * std_error
        )
