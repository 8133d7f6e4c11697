"""Test operators on small inputs against hand-computed or brute-force results."""

import random
from collections import Counter
from datetime import datetime
from functools import reduce
from itertools import accumulate
from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailgauge.operators import (
    dashboard,
    history,
    inventory,
    lookup,
    service,
    summaries,
)
from mailgauge.operators.classification import classify_zips, join_origin_flag
from mailgauge.operators.cleaning import (
    SKIP_NAN,
    CleaningRules,
    filter_valid_rows,
    get_rejected_rows,
)
from mailgauge.operators.components import connected_components
from mailgauge.operators.lookup import Lookup, fits_broadcast
from mailgauge.operators.ordering import add_running_total
from mailgauge.operators.summaries import MAIN_SUMMARIES, STACKED_COLUMNS
from mailgauge.schemas import JOINED_COLUMNS, OBJECT_COLUMNS, ZIP_LIST_COLUMNS
from tests.comparing import assert_same_rows
from tests.made_up import NAN, UNLISTED_ZIP, URBAN_ZIP, ExtractRow, make_df

USABLE_ROWS = [
    ExtractRow(overall_moe=0.05),
    ExtractRow(score=NAN),
    ExtractRow(orgn_zip_5=" -1", avg_days_to_delr=NAN),
]
REJECTION_CASES = {
    ExtractRow(orgn_zip_5="-1"): (True, False, False),
    ExtractRow(orgn_zip_5=None, score=None): (True, True, False),
    ExtractRow(overall_moe=0.0500001): (False, False, True),
    ExtractRow(overall_moe=None): (False, False, True),
    ExtractRow(overall_moe=NAN): (False, False, True),
}


def test_cleaning_splits_valid_and_rejected_rows(spark):
    df = make_df(spark, [*USABLE_ROWS, *USABLE_ROWS, *REJECTION_CASES])
    assert_same_rows(filter_valid_rows(df), USABLE_ROWS * 2)
    assert_same_rows(
        get_rejected_rows(df),
        [(*row, *violations) for row, violations in REJECTION_CASES.items()],
    )


def test_cleaning_rules_are_configurable(spark):
    df = make_df(spark, USABLE_ROWS)
    assert_same_rows(
        filter_valid_rows(df, SKIP_NAN),
        [USABLE_ROWS[0], USABLE_ROWS[2]._replace(avg_days_to_delr=None)],
    )
    assert_same_rows(
        filter_valid_rows(df, CleaningRules(max_margin=0.02)), USABLE_ROWS[1:]
    )


def test_classify_zips_assigns_first_matching_status(spark):
    zip_rows = [
        ("1001", "Yes"),
        ("01001", "Yes"),
        ("01001", None),
        ("20002", "Yes"),
        ("20002", "No"),
    ]
    zip_rows += [("30003", None), ("40004", "yes"), ("Total", "Yes"), (None, "No")]
    assert_same_rows(
        classify_zips(make_df(spark, zip_rows, ZIP_LIST_COLUMNS)),
        [
            ("01001", 3, "Yes", "ok"),
            ("20002", 2, None, "conflict"),
            ("30003", 1, None, "no_flag"),
            ("40004", 1, "yes", "odd_flag"),
            ("Total", 1, "Yes", "bad_zip"),
        ],
    )


def test_origin_flag_join_does_not_duplicate_or_drop_rows(spark, flags):
    expected = {
        "01001": "Yes",
        "1001": "Yes",
        URBAN_ZIP: "No",
        UNLISTED_ZIP: None,
        None: None,
    }
    df = make_df(spark, [ExtractRow(orgn_zip_5=zip_code) for zip_code in expected])
    assert_same_rows(
        join_origin_flag(df, flags).select("orgn_zip_5", "rural_urban"),
        expected.items(),
    )


def test_fits_broadcast_checks_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(11))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 1000) AS text"))


def test_large_lookup_distributes_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lookup_table = Lookup(
        session.range(3).selectExpr("id AS key", "id + 10 AS value"),
        ["key"],
        small=False,
    )
    joined_df = lookup_table.attach(
        session.range(0, 3200, numPartitions=32).selectExpr("id div 3200 AS key")
    )
    rows_per_partition = Counter(
        map(tuple, joined_df.select("value", F.spark_partition_id()).collect())
    )
    assert {value for value, _ in rows_per_partition} == {10}
    assert (
        rows_per_partition.total() == 3200 and max(rows_per_partition.values()) < 1600
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    groups = {"hot": range(200), None: range(30), "single": range(1)}
    df = make_df(
        session,
        [(name, n) for name in groups for n in groups[name]],
        {"name": "string", "n": "bigint"},
    )
    assert_same_rows(
        add_running_total(df, F.col("n"), ["n"], ["name"]),
        [
            (name, n, cumsum, sum(values))
            for name, values in groups.items()
            for n, cumsum in zip(values, accumulate(values))
        ],
    )


def test_connected_components_on_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (2001, 2000),
        (2000, 2001),
    ]
    components_df = connected_components(
        make_df(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(stats_df, [(0, 299, 300), (1000, 1099, 100), (2000, 2001, 2)])


def test_merged_partial_aggregates_match_overall_means(spark, flags):
    rows = [ExtractRow("a", score=1.0, avg_days_to_delr=None)] * 3 + [
        ExtractRow("b", score=0.6, score_plus_1=None)
    ]
    keys = summaries.get_grain_keys(MAIN_SUMMARIES)
    file_totals_df = summaries.aggregate_totals(
        join_origin_flag(make_df(spark, rows), flags), "file_name", *keys
    )
    assert_same_rows(
        summaries.roll_up(
            summaries.merge_totals(file_totals_df, *keys), MAIN_SUMMARIES
        ),
        [
            ("rural_urban", None, "Yes", 4, 0.9, 3.0, 0.95),
            ("district", "North", "Yes", 4, 0.9, 3.0, None),
            ("mailtype", "Letters", "Yes", 4, 0.9, None, None),
        ],
    )


MEASURE_STRATEGY = st.none() | st.integers(0, 100).map(
    lambda hundredths: hundredths / 100
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("abcd"), MEASURE_STRATEGY, MEASURE_STRATEGY),
        min_size=3,
        max_size=30,
    )
)
def test_merged_means_are_independent_of_file_split(spark, flags, values):
    def mean_ignoring_nulls(numbers):
        non_null = [number for number in numbers if number is not None]
        return fmean(non_null) if non_null else None

    rows = [
        ExtractRow(name, avg_days_to_delr=days, score_plus_1=plus_1)
        for name, days, plus_1 in values
    ]
    file_totals_df = summaries.aggregate_totals(
        join_origin_flag(make_df(spark, rows), flags), "file_name", "rural_urban"
    )
    merged_df = summaries.roll_up(file_totals_df, [summaries.RURAL_URBAN]).select(
        "records", "avg_days", "avg_score_plus_1"
    )
    _, days, plus_1 = zip(*values)
    assert_same_rows(
        merged_df, [(len(rows), mean_ignoring_nulls(days), mean_ignoring_nulls(plus_1))]
    )


def test_merge_drift_matches_sequential_unweighted_averaging(spark):
    scores = [0.5, 0.9, 0.7, 1.0, 0.2]
    days = [None, 2.0, None, 4.0, 7.0]
    rows = [
        (
            *ExtractRow(
                f"extract{day}.gz", score=score, avg_days_to_delr=delivery_days
            ),
            "Yes",
        )
        for day, (score, delivery_days) in enumerate(zip(scores, days), start=1)
    ]
    objects_df = make_df(
        spark,
        [(f"extract{day}.gz", 1, datetime(2025, 1, day)) for day in range(1, 6)],
        OBJECT_COLUMNS,
    )
    drift_df = history.unweighted_merge_drift(
        make_df(spark, rows, JOINED_COLUMNS), objects_df
    )
    merged_score = reduce(lambda acc, score: (acc + score) / 2, scores)
    assert_same_rows(
        drift_df, [("North", "Yes", 5, 5, 0.66, merged_score, 13 / 3, 5.0)]
    )


def test_duplicate_files_require_identical_rows_and_counts(spark):
    null_row = ExtractRow(score=None)
    nan_row = ExtractRow(score=NAN)
    rows_by_file = {
        "a": [null_row, null_row, nan_row],
        "b": [nan_row, null_row, null_row],
        "c": [null_row, nan_row, nan_row],
        "d": [ExtractRow(orgn_dist_name=None, prodt="x")],
        "e": [ExtractRow(orgn_dist_name="x", prodt=None)],
    }
    df = make_df(
        spark,
        [
            row._replace(file_name=name)
            for name, rows in rows_by_file.items()
            for row in rows
        ],
    )
    assert_same_rows(
        inventory.redelivered_files(df), [("a", "a", 2, 3), ("b", "a", 2, 3)]
    )


def test_histogram_bins_include_lower_bound(spark, flags):
    scores = [-0.01, *[bound / 20 for bound in range(21)], 1.01]
    histogram_df = service.compute_score_histogram(
        join_origin_flag(
            make_df(spark, [ExtractRow(score=score) for score in scores]), flags
        )
    )
    assert_same_rows(
        histogram_df.select("bin", "records"),
        [(i, 1 + (i == 19)) for i in range(-1, 21)],
    )


def make_dashboard_data(spark, *groups):
    """Build dashboard data from (summary, name, flag, average score) tuples."""
    rows = [
        (summary, name, flag, 10, score, 3.0, None)
        for summary, name, flag, score in groups
    ]
    return dashboard.prepare_dashboard_data(make_df(spark, rows, STACKED_COLUMNS))


@pytest.mark.parametrize(
    ("rural", "higher"),
    [
        (0.9, "Rural higher"),
        (0.8 + 1e-14, "Urban higher"),
        (0.7, "Urban higher"),
        (NAN, None),
    ],
)
def test_rural_higher_requires_strictly_greater_score(spark, rural, higher):
    dashboard_data = make_dashboard_data(
        spark, ("rural_urban", None, "Yes", rural), ("rural_urban", None, "No", 0.8)
    )
    kpis = dashboard.key_figures(dashboard_data).first()
    assert (kpis.higher, kpis.total_records) == (higher, 20)


def test_mail_type_ranking_keeps_lowest_score_per_truncated_name(spark):
    prefix = "\U0001f4ee" * 50
    scores = {
        f"{prefix}a": 0.7,
        f"{prefix}b": 0.5,
        "Flats": 0.6,
        None: 0.6,
        "Too good": 1.01,
        "Spoiled": NAN,
    }
    dashboard_data = make_dashboard_data(
        spark, *[("mailtype", name, "Yes", score) for name, score in scores.items()]
    )
    assert_same_rows(
        dashboard.worst_rural_mail_types(dashboard_data),
        [
            (1, prefix, f"{prefix}b", 50.0),
            (2, None, None, 60.0),
            (3, "Flats", "Flats", 60.0),
        ],
    )


def test_district_ranking_limit_must_be_between_5_and_20(spark):
    dashboard_data = make_dashboard_data(
        spark, *[("district", f"D{i:02}", "Yes", i // 2 / 100) for i in range(30)]
    )
    ranking_df = dashboard.worst_rural_districts(dashboard_data, 5).select(
        "position", "orgn_dist_name"
    )
    assert_same_rows(ranking_df, [(i + 1, f"D{i:02}") for i in range(5)])
    for limit in (4, 21):
        with pytest.raises(ValueError, match="from 5 to 20"):
            dashboard.worst_rural_districts(dashboard_data, limit)
