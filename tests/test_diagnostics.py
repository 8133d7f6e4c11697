"""Tests for the diagnostic queries, using cases small enough to verify by hand."""

import random
from datetime import datetime

from mailgauge.operators import gaps
from mailgauge.operators.classification import join_origin_flag
from mailgauge.operators.inventory import find_missing_file_numbers
from mailgauge.operators.lanes import compute_weekly_turnover
from mailgauge.operators.quality import unusual_files
from mailgauge.operators.restatements import compute_weekly_revisions
from mailgauge.plans import quality
from mailgauge.schemas import ROW_COLUMNS
from tests.comparing import assert_same_rows
from tests.made_up import RURAL_ZIP, URBAN_ZIP, ExtractRow, make_df, week

URBAN_ROW = ExtractRow(orgn_zip_5=URBAN_ZIP)


def test_flags_only_misscaled_files_as_outliers(spark):
    rng = random.Random(1)
    outlier_scales = {"extract7.gz": 100, "extract8.gz": 0.5}
    file_means = {f"extract{number}.gz": rng.gauss(0.85, 0.02) for number in range(20)}
    rows = [
        ExtractRow(name, score=rng.gauss(mean, 0.05) * outlier_scales.get(name, 1))
        for name, mean in file_means.items()
        for _ in range(500)
    ]
    assert_same_rows(
        unusual_files(make_df(spark, rows)).filter("unusual").select("file_name"),
        zip(outlier_scales),
    )


def test_outlier_detection_has_low_false_positive_rate(spark, large_tables):
    outlier_flags = [
        row.unusual for row in quality.unusual_files(spark, large_tables).collect()
    ]
    assert sum(outlier_flags) <= 0.01 * len(outlier_flags)


def test_finds_missing_file_numbers(spark):
    names = [
        "extract1.gz",
        "extract002.gz",
        "extract_v7/extract5.gz",
        "extract5.gz",
        "extract7.gz",
        "extract6.csv",
    ]
    objects_df = make_df(spark, zip([*names, "extract.gz"]), {"object_name": "string"})
    assert [
        tuple(map(int, gap))
        for gap in sorted(find_missing_file_numbers(objects_df).collect())
    ] == [(3, 4, 2), (6, 6, 1)]


def test_matched_gap_controls_for_destination_mix(spark, flags):
    low_score_dest = {"dest_zip_5": "30001", "score": 0.6}
    high_score_dest = {"dest_zip_5": "40001", "score": 0.9}
    rural = [ExtractRow(**low_score_dest)] * 2 + [
        ExtractRow(**high_score_dest),
        ExtractRow(dest_zip_5="50001", score=0.7),
    ]
    urban = [URBAN_ROW._replace(**low_score_dest)] + [
        URBAN_ROW._replace(**high_score_dest)
    ] * 2
    result = gaps.matched_gap(join_origin_flag(make_df(spark, rural + urban), flags))
    assert_same_rows(result, [("Letters", 4, 3, 2, 0.7 - 0.8, 0.0)])


def test_gap_by_distance_reports_rural_and_urban_metrics(spark, flags):
    far = [
        ExtractRow(score=0.5, avg_days_to_delr=6.0),
        ExtractRow(score=0.7, avg_days_to_delr=4.0),
    ]
    rows = [
        *far,
        URBAN_ROW._replace(dest_zip_5=RURAL_ZIP, score=0.8),
        URBAN_ROW._replace(avg_days_to_delr=1.0),
    ]
    near, far = (
        gaps.gap_by_distance(join_origin_flag(make_df(spark, rows), flags))
        .orderBy("zones")
        .collect()
    )
    assert_same_rows([near[1:]], [(0, 1, None, 0.9, None, 1.0)])
    assert_same_rows([far[1:]], [(2, 1, 0.6, 0.8, 5.0, 3.0)])


def test_excluding_one_origin_can_flip_gap_sign(spark, flags):
    rows = [ExtractRow(score=1.0)] * 3 + [
        ExtractRow(orgn_zip_5="01002", score=0.6),
        URBAN_ROW._replace(score=0.8),
    ]
    expected = [
        (RURAL_ZIP, "Yes", 3, 1.0, 0.1, -0.2, True),
        ("01002", "Yes", 1, 0.6, 0.1, 0.2, False),
        (URBAN_ZIP, "No", 1, 0.8, 0.1, None, None),
    ]
    assert_same_rows(
        gaps.gap_influence(join_origin_flag(make_df(spark, rows), flags)), expected
    )


def test_weekly_turnover_counts_new_continuing_and_returning_lanes(spark):
    continuing_rows = [
        ExtractRow(period_start=week(number), score=score)
        for number, score in enumerate([0.5, 0.7, 0.6])
    ]
    rows = [
        *continuing_rows,
        URBAN_ROW,
        URBAN_ROW._replace(period_start=week(2), score=0.1),
    ]
    expected = [
        (week(0), 2, 2, 0, 0, None),
        (week(1), 1, 0, 1, 0, 0.2),
        (week(2), 2, 0, 1, 1, -0.1),
    ]
    assert_same_rows(compute_weekly_turnover(make_df(spark, rows)), expected)


def test_weekly_revisions_compare_first_and_latest_scores(spark):
    scores_by_product = {
        "Letters": [0.5, 0.9, 0.7],
        "Flats": [0.8, 0.8],
        "Parcels": [0.2],
    }
    rows = [
        (
            *ExtractRow(f"extract{9 - day}.gz", prodt=product, score=score),
            datetime(2025, 1, day),
        )
        for product, scores in scores_by_product.items()
        for day, score in enumerate(scores, start=1)
    ]
    result = compute_weekly_revisions(
        make_df(spark, rows, {**ROW_COLUMNS, "arrived_at": "timestamp_ntz"})
    )
    assert_same_rows(result, [(week(0), 3, 2, 1, 0.5, 1.7 / 3, 0.1)])
