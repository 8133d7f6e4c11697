import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailgauge.functions import csv_text
from mailgauge.functions.dates import is_in_dates, week_start
from mailgauge.functions.file_names import file_number, is_extract_name, without_part
from mailgauge.functions.measures import reaches
from mailgauge.functions.zips import label_of, pad_zip, zones_crossed
from tests.made_up import csv_line, make_df


def evaluate(spark, function, values, dtype="string"):
    df = make_df(spark, [(value,) for value in values], {"value": dtype})
    return dict(df.select("value", function(F.col("value"))).collect())


def fields_of(line):
    return F.transform(csv_text.split_record(line), csv_text.unquote)


CASES = {
    "padding": (
        pad_zip,
        {
            "1001": "01001",
            "7": "00007",
            "-1": "-1",
            " 101": " 101",
            "123456": "123456",
            "": "",
        },
    ),
    "padding needs ASCII digits only": (
        pad_zip,
        {"12\n": "12\n", "١٢": "١٢", None: None},
    ),
    "zones": (
        lambda zip_code: zones_crossed(zip_code, F.lit("70007")),
        {"1001": 7, "90210": 2, "-1": None, "": None},
    ),
    "labels": (
        label_of,
        {"Yes": "Rural", "No": "Urban", "yes": None, "No ": None, None: None},
    ),
    "extract names": (
        is_extract_name,
        {
            "extract.gz": True,
            "extract_v2/a.gz": True,
            "Extract1.gz": False,
            "extract1.gz.md5": False,
        },
    ),
    "parts": (
        without_part,
        {
            "extract7.gz/part-3.gz": "extract7.gz",
            "extract/part-3.gz": "extract/part-3.gz",
        },
    ),
    "file numbers": (
        file_number,
        {
            "v2/extract17.gz": 2,
            "readme": 0,
            "x000": 0,
            "0" * 50 + "7": 7,
            "9" * 38: 10**38 - 1,
            "1" + "0" * 38: None,
        },
    ),
    "numbers": (
        csv_text.to_number,
        {
            "1e-2": 0.01,
            "+.5": 0.5,
            "3.": 3.0,
            " 3": None,
            "3d": None,
            "nan": None,
            "Infinity": None,
            "0x1p3": None,
        },
    ),
    "dates": (
        csv_text.to_date,
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2024-2-3": None,
            "2024": None,
        },
    ),
    "case": (
        csv_text.lower_case,
        {"ORGN_ZIP_5,Score": "orgn_zip_5,score", "ÎLE": "île", "": ""},
    ),
    "broken quoting": (
        fields_of,
        {'"a': None, '"a"b': None, 'a"b': None, 'a,"b" ': None, '"",': ["", ""]},
    ),
}


@pytest.mark.parametrize(("function", "expected"), CASES.values(), ids=list(CASES))
def test_text_function(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a é,"\\', max_size=4), min_size=1, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_quoting_round_trips(spark, records):
    expected = {csv_line(record): record for record in records}
    assert evaluate(spark, fields_of, expected) == expected


def test_splits_long_line_without_truncation(spark):
    line = csv_line(['ab"' * 30_000, *["c,d"] * 5000])
    assert evaluate(spark, fields_of, [line]) == {line: next(csv.reader([line]))}


def test_target_comparison_uses_nine_decimal_places(spark):
    expected = {0.89: True, 0.89 - 1e-12: True, 0.89 - 1e-9: False}
    assert evaluate(spark, reaches, expected, "double") == expected


def test_weeks_start_on_saturday(spark):
    saturday = date(2024, 7, 6)
    expected = {
        saturday: saturday,
        date(2024, 7, 7): saturday,
        date(2024, 7, 12): saturday,
    }
    assert evaluate(spark, week_start, expected, "date") == expected


def test_date_filter_supports_null_and_sentinel_dates(spark):
    expected = {date.min: True, None: True, date(2024, 7, 6): False}
    assert (
        evaluate(
            spark, lambda _: is_in_dates("value", [date.min, None]), expected, "date"
        )
        == expected
    )
