"""Test the models against dense reference solutions and check their accuracy on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailgauge.models import additive, raking
from mailgauge.models.delivery_days import impute_days
from mailgauge.models.forecast import forecast_districts
from mailgauge.models.rural_flags import impute_flags
from mailgauge.models.slowdown import Slowdown, explain_slowdown, find_latest_slowdown
from mailgauge.models.target_miss import predict_target_misses
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.cleaning import SKIP_NAN
from mailgauge.plans import comparisons, network, predictions, sql, trends
from mailgauge.plans.catalog import discover_queries
from mailgauge.plans.inputs import InputTables
from tests.comparing import assert_same_rows, fetch_sql_df, fetch_sql_rows
from tests.made_up import RURAL_ZIP, URBAN_ZIP, ExtractRow, make_df, week


def build_holdout_sql(periods, condition="true"):
    """Build a subquery of valid rows matching ``condition``, flagging the latest periods as ``held_out``."""
    latest_periods = f"SELECT DISTINCT period_start FROM measured WHERE {condition} ORDER BY 1 DESC NULLS LAST LIMIT {periods}"
    return f"(SELECT *, coalesce(period_start IN ({latest_periods}), false) AS held_out FROM measured WHERE {condition})"


@pytest.mark.parametrize(
    "name",
    [name for name in discover_queries() if name not in sql.load_sql_statements()],
)
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert discover_queries()[name](spark, empty_tables).collect() == []


def test_regression_matches_dense_ridge_solution(spark, filled_tables):
    query = """
        SELECT score, prodt, orgn_dist_name, rural_urban = 'Yes', dest_flag = 'Yes'
        FROM measured WHERE rural_urban IN ('Yes', 'No') AND dest_flag IN ('Yes', 'No')"""
    scores, products, districts, rural_origin, rural_dest = zip(
        *fetch_sql_rows(filled_tables, query)
    )
    features = {("intercept", None): [True] * len(scores)}
    features |= {("rural_origin", None): rural_origin, ("rural_dest", None): rural_dest}
    for term, values in {"product": products, "district": districts}.items():
        features |= {
            (term, level): [value == level for value in values] for level in set(values)
        }
    design = np.array(list(features.values()), dtype=float)
    coefficients = np.linalg.solve(
        design @ design.T + np.diag([0] + [1] * (len(features) - 1)), design @ scores
    )

    expected = [
        (*key, sum(features[key]), value)
        for key, value in zip(features, coefficients.tolist())
    ]
    assert_same_rows(
        comparisons.rural_effect_regression(spark, filled_tables),
        expected,
        tolerance=1e-6,
    )


def test_direct_and_iterative_solvers_agree(spark, odd_tables, monkeypatch):
    direct_result = comparisons.rural_effect_regression(spark, odd_tables).collect()
    monkeypatch.setattr(additive, "MAX_DIRECT_COEFFICIENTS", 0)
    assert_same_rows(
        comparisons.rural_effect_regression(spark, odd_tables),
        direct_result,
        tolerance=1e-6,
    )


def test_impute_days_fits_large_values_and_clips_negatives(spark):
    days_by_product = {"Slow": 900.0, "Negative": -5.0}
    rows = [
        ExtractRow(prodt=name, avg_days_to_delr=days)
        for name, days in days_by_product.items()
    ] * 1000
    rows += [ExtractRow(prodt=name, period_start=week(1)) for name in days_by_product]
    predicted_df = impute_days(make_df(spark, rows), held_out_periods=1).select(
        "prodt", "predicted_days"
    )
    assert_same_rows(predicted_df, [("Slow", 900.0), ("Negative", 0.0)], tolerance=0.01)


def test_zip_effects_match_backfitting(spark, filled_tables, monkeypatch):
    monkeypatch.delattr(additive, "solve_directly")
    pdf = fetch_sql_df(
        filled_tables, "SELECT origin, dest, score FROM measured WHERE dest <> '-1'"
    )
    mean = pdf.score.mean()
    codes = {side: pd.factorize(pdf[side])[0] for side in ("origin", "dest")}
    effects = dict.fromkeys(codes, 0.0)
    for side, other_side in [("origin", "dest"), ("dest", "origin")] * 300:
        residuals = pdf.score.to_numpy() - mean - effects[other_side]
        effects[side] = (
            np.bincount(codes[side], residuals) / (np.bincount(codes[side]) + 50)
        )[codes[side]]

    expected = []
    for side, effect in effects.items():
        zips_pdf = (
            pdf.assign(adjusted=mean + effect)
            .groupby(side)
            .agg({"score": ["size", "mean"], "adjusted": "first"})
        )
        expected += [(side, *row) for row in zips_pdf.itertuples()]
    assert_same_rows(
        network.zip_send_receive_effects(spark, filled_tables), expected, tolerance=5e-4
    )


def test_raking_matches_row_level_proportional_fitting(spark, filled_tables):
    query = """
        SELECT rural_urban, score, hash(prodt) AS product, hash(orgn_dist_name) AS district
        FROM measured WHERE rural_urban IN ('Yes', 'No')
        QUALIFY count(DISTINCT rural_urban) OVER (PARTITION BY prodt, orgn_dist_name) = 2"""
    pdf = fetch_sql_df(filled_tables, query)
    expected = []
    margins = [pd.factorize(pdf[name])[0] for name in ("product", "district")]
    for flag, group in pdf.groupby("rural_urban"):
        weights = (pdf.rural_urban == flag).to_numpy(dtype=float)
        for levels in margins * 200:
            weights *= (np.bincount(levels) / np.bincount(levels, weights))[levels]
        expected.append(
            (
                flag,
                len(group),
                group.score.mean(),
                np.average(pdf.score, weights=weights),
            )
        )
    assert_same_rows(
        comparisons.raked_rural_urban_rates(spark, filled_tables),
        expected,
        tolerance=1e-6,
    )


def test_distributed_raking_removes_gap_caused_by_product_mix(
    spark, flags, monkeypatch
):
    monkeypatch.setattr(raking, "MAX_LOCAL_CELLS", 0)
    slow_row = ExtractRow(prodt=None, score=0.6)
    fast_row = ExtractRow(score=1.0)
    rows = (
        [slow_row] * 3
        + [fast_row]
        + [row._replace(orgn_zip_5=URBAN_ZIP) for row in [slow_row] + [fast_row] * 3]
    )
    rates_df = raking.raked_rates(join_origin_flag(make_df(spark, rows), flags))
    assert_same_rows(rates_df, [("Yes", 4, 0.7, 0.8), ("No", 4, 0.9, 0.8)])


def test_segments_are_converged_ordered_and_no_worse_than_score_quartiles(
    spark, filled_tables
):
    profiles_sql = """
        SELECT origin, count(*), avg(score), avg(avg_days_to_delr), avg(score_plus_1)
        FROM measured WHERE avg_days_to_delr + score_plus_1 IS NOT NULL GROUP BY ALL HAVING count(*) >= 5"""
    zips_pdf = (
        network.zip_service_segments(spark, filled_tables)
        .toPandas()
        .sort_values("avg_score")
    )
    assert_same_rows(
        zips_pdf.drop(columns="segment").itertuples(index=False),
        fetch_sql_rows(filled_tables, profiles_sql),
    )

    features = zips_pdf[["avg_score", "avg_days", "avg_score_plus_1"]]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(zips_pdf.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.avg_score.is_monotonic_increasing
    )
    nearest_segment = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_segment == zips_pdf.segment).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert compute_inertia(zips_pdf.segment) <= compute_inertia(
        np.arange(len(zips_pdf)) * 4 // len(zips_pdf)
    )


def test_classifier_beats_product_miss_rate_baseline(spark, filled_tables):
    holdout_sql = f"""(
        SELECT *, (score < 0.89)::INT AS miss, if(held_out, NULL, miss) AS seen,
               coalesce(avg(seen) OVER (PARTITION BY prodt), avg(seen) OVER ()) AS guess
        FROM {build_holdout_sql(8, "period_start IS NOT NULL")} QUALIFY held_out)"""
    expected_sql = f"SELECT origin, dest, orgn_dist_name, prodt, period_start, count(*), sum(miss) FROM {holdout_sql} GROUP BY ALL"
    scored_rows = predictions.target_miss_classifier(spark, filled_tables).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows], fetch_sql_rows(filled_tables, expected_sql)
    )
    assert all(0 <= row.miss_probability <= 1 for row in scored_rows)

    model_sse = sum(
        misses * (1 - prob) ** 2 + (records - misses) * prob**2
        for *_, records, misses, prob in scored_rows
    )
    ((baseline_sse,),) = fetch_sql_rows(
        filled_tables, f"SELECT sum((miss - guess) ** 2) FROM {holdout_sql}"
    )
    assert model_sse / baseline_sse <= 0.95


def test_classifier_distinguishes_null_product_from_null_district(spark, flags):
    rows = [
        ExtractRow(prodt=None, orgn_dist_name="Other"),
        ExtractRow(prodt="Other", orgn_dist_name=None),
    ]
    assert_same_rows(
        predict_target_misses(make_df(spark, rows), flags).select(
            "records", "miss_probability"
        ),
        [(1, 0.5)] * 2,
    )


def test_imputed_days_beat_product_median_baseline(spark, filled_tables):
    baseline_sql = f"""
        SELECT count(*), count_if(held_out), avg(abs(avg_days_to_delr - guess))
        FROM (SELECT *, if(held_out, NULL, avg_days_to_delr) AS seen,
                     coalesce(median(seen) FILTER (prodt IS NOT NULL) OVER (PARTITION BY prodt),
                              median(seen) OVER ()) AS guess
              FROM {build_holdout_sql(8)})
        WHERE seen IS NULL"""
    ((row_count, holdout_count, baseline_mae),) = fetch_sql_rows(
        filled_tables, baseline_sql
    )
    pdf = (
        predictions.delivery_days_imputation(spark, filled_tables).toArrow().to_pandas()
    )
    assert (len(pdf), pdf.held_out.sum()) == (row_count, holdout_count)
    assert pdf.predicted_days.between(0, 365).all()
    assert (
        pdf.predicted_days - pdf.avg_days_to_delr
    ).abs().mean() / baseline_mae <= 0.95


def test_rural_flag_imputation_meets_holdout_auc_threshold(spark, filled_tables):
    expected_sql = """
        SELECT zip, if(flag IN ('Yes', 'No'), flag, NULL) AS known
        FROM zip_flags FULL JOIN (SELECT DISTINCT origin AS zip FROM padded) USING (zip)
        WHERE regexp_full_match(zip, '[0-9]{5}') AND (known IS NULL OR zip LIKE '%7')"""
    scored_rows = predictions.rural_flag_imputation(spark, filled_tables).collect()
    assert_same_rows(
        [row[:2] for row in scored_rows], fetch_sql_rows(filled_tables, expected_sql)
    )
    assert all(0 <= row.rural_probability <= 1 for row in scored_rows)
    rural_probs, urban_probs = (
        [row.rural_probability for row in scored_rows if row.known_flag == flag]
        for flag in ("Yes", "No")
    )
    assert (np.sign(np.subtract.outer(rural_probs, urban_probs)).mean() + 1) / 2 >= 0.75


def forecast_error_ratio(spark, tables):
    """Return the forecast's weighted absolute error relative to a per-district historical mean baseline."""
    baseline_sql = f"""
        SELECT orgn_dist_name, period_start, count(*) AS records, avg(score) AS actual, any_value(guess) AS guess
        FROM (SELECT *, if(held_out, NULL, score) AS seen,
                     coalesce(avg(seen) OVER (PARTITION BY orgn_dist_name), avg(seen) OVER ()) AS guess
              FROM {build_holdout_sql(4, "period_start IS NOT NULL AND orgn_dist_name IS NOT NULL")})
        WHERE held_out GROUP BY ALL"""
    results = predictions.district_rate_forecast(
        spark, tables
    ).collect(), fetch_sql_rows(tables, baseline_sql)
    assert_same_rows(*[[row[:-1] for row in rows] for rows in results])
    model_error, baseline_error = (
        sum(
            records * abs(actual - predicted) for *_, records, actual, predicted in rows
        )
        for rows in results
    )
    return model_error / baseline_error


def test_forecast_is_comparable_to_mean_baseline_on_small_dataset(spark, filled_tables):
    assert forecast_error_ratio(spark, filled_tables) <= 1.1


def test_forecast_beats_mean_baseline_on_large_dataset(spark, large_tables):
    assert forecast_error_ratio(spark, large_tables) < 1


@pytest.mark.parametrize(
    ("model", "hidden", "facts"),
    [
        (
            lambda df, flags: predict_target_misses(df, flags, held_out_periods=4),
            "score",
            "misses",
        ),
        (
            lambda df, _: impute_days(df, held_out_periods=4),
            "avg_days_to_delr",
            "avg_days_to_delr",
        ),
        (lambda df, _: forecast_districts(df), "score", "actual_score"),
    ],
    ids=["misses", "days", "forecast"],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, odd_tables, model, hidden, facts
):
    inputs = InputTables(spark, odd_tables)
    valid_df = inputs.usable(SKIP_NAN)
    altered_df = valid_df.withColumn(
        hidden,
        F.when(F.col("period_start") >= week(16), 0.123).otherwise(F.col(hidden)),
    )
    assert_same_rows(
        *[model(df, inputs.flags).drop(facts) for df in (valid_df, altered_df)],
        tolerance=1e-6,
    )


def test_holdout_flags_do_not_leak_into_rural_probabilities(spark, odd_tables):
    inputs = InputTables(spark, odd_tables)
    flag_col = "forhp_rural_approximation"
    zip_list_df = inputs["rural_zips"]
    altered_df = zip_list_df.withColumn(
        flag_col, F.expr(f"if(zip_code LIKE '%7', 'Yes', {flag_col})")
    )
    results = [
        impute_flags(inputs["extracts"], df).drop("known_flag")
        for df in (zip_list_df, altered_df)
    ]
    assert_same_rows(*results, tolerance=1e-6)


@pytest.mark.parametrize(
    ("rates", "slow", "usual"),
    [
        ([0.9, 0.7, 0.91, 0.9, 0.89, 0.8, 0.75, 0.9], [5, 6], [0, 2, 3, 4]),
        ([0.90, 0.89, 0.87, 0.86], [2], [1]),
        ([0.8, 0.85, 0.9], [], []),
        ([0.9], [], []),
    ],
    ids=["latest dip", "steady decline", "no fall", "one week"],
)
def test_finds_latest_slowdown(rates, slow, usual):
    slowdown = find_latest_slowdown({week(i): rate for i, rate in enumerate(rates)})
    assert slowdown == Slowdown([*map(week, slow)], [*map(week, usual)])


def test_identifies_injected_slowdown_causes(spark, flags):
    def get_score_drop(row):
        if (row.orgn_dist_name, row.prodt) == (None, "Flats"):
            return 0.4
        return 0.1 if row.dest_zip_5 == "30003" else 0.0

    baseline_rows = [
        ExtractRow(
            "extract1.gz", origin, f"3000{destination}", district, product, week(i)
        )
        for origin in (RURAL_ZIP, "1002", URBAN_ZIP)
        for destination in range(5)
        for district in ("North", "South", None)
        for product in ("Letters", "Flats", "Parcels")
        for i in range(5)
    ]
    rows = [
        (
            row._replace(score=row.score - get_score_drop(row))
            if row.period_start == week(4)
            else row
        )
        for row in baseline_rows
    ]
    causes_df = explain_slowdown(join_origin_flag(make_df(spark, rows), flags))
    assert_same_rows(
        causes_df.select("position", "cause", "prodt", "dest_zip_5", "share_of_fall"),
        [
            (1, "orgn_dist_name+prodt", "Flats", None, 6 / 8.4),
            (2, "dest_zip_5", None, "30003", 2.4 / 8.4),
            (3, "elsewhere", None, None, 0.0),
            (4, "mix", None, None, 0.0),
        ],
    )


def test_slowdown_cause_shares_sum_to_one(spark, filled_tables):
    causes = trends.slowdown_explanation(spark, filled_tables).collect()
    assert sum(cause.share_of_fall for cause in causes) == pytest.approx(1)
    assert causes[0].national_during < causes[0].national_before
