import json
from pathlib import Path

import pytest

from mailgauge.schemas import PATH_COLUMNS
from mailgauge.scratch import CHECKPOINT_SETTING, create_scratch_folder
from mailgauge.sources import manifests
from mailgauge.sources.csv_files import (
    MissingColumnsError,
    read_csv_folder,
    write_csv_folder,
)
from mailgauge.sources.deliveries import FolderExtractSource
from mailgauge.sources.extract_files import read_raw_lines, read_top_level_extracts
from mailgauge.sources.stamps import CorruptStateError
from mailgauge.sources.tables import repartition_for_write
from mailgauge.sources.versions import NUM_SLOTS, VersionStore, get_data_path
from mailgauge.sources.zip_list import read_zip_list
from tests.comparing import assert_same_rows
from tests.made_up import (
    HEADER,
    NAN,
    ZIP_LIST,
    ExtractRow,
    csv_line,
    write_extract_files,
    make_df,
    write_lines,
    write_zip_list,
)

LINE = csv_line(ExtractRow()[1:])


def test_csv_folder_round_trips_and_ignores_non_csv_files(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " padded ",
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "#1",
        "NaN",
        "Île \U0001f4ee",
    ]
    schema = {"name": "string", "value": "double"}
    rows = [(name, value) for name in names for value in (None, NAN, 0.1 + 0.2)]
    write_csv_folder(make_df(spark, rows, schema), str(tmp_path))
    write_lines(tmp_path / "notes.txt", ["not,a,summary"])
    assert_same_rows(read_csv_folder(spark, str(tmp_path), schema), rows, tolerance=0)


@pytest.mark.parametrize("folder", [".", "missing"])
def test_folder_without_csv_files_returns_empty_dataframe(spark, tmp_path, folder):
    write_lines(tmp_path / "notes.txt", ["path", "a"])
    df = read_csv_folder(spark, str(tmp_path / folder), PATH_COLUMNS)
    assert (df.columns, df.collect()) == (["path"], [])


def test_folder_source_reads_extracts_in_batches(spark, tmp_path):
    rows = [
        ExtractRow(name)
        for name in ("extract1.gz", "extract [2] {a,b} 5%+é*.gz", "extract_v2/3.gz")
    ]
    write_extract_files(
        tmp_path,
        [
            *rows,
            ExtractRow("Extract4.gz"),
            ExtractRow("extract5.csv"),
            ExtractRow("old/extract6.gz"),
        ],
    )
    write_extract_files(
        tmp_path,
        [ExtractRow("extract7.gz/part-0.gz"), ExtractRow("extract7.gz/part-1.gz")],
    )
    source = FolderExtractSource(spark, str(tmp_path), files_per_portion=2)
    first_batch_df, second_batch_df = source.portions(source.files())
    assert_same_rows(
        first_batch_df.union(second_batch_df),
        [*rows, ExtractRow("extract7.gz"), ExtractRow("extract7.gz")],
    )


def test_columns_are_matched_by_name_and_extra_columns_pass_through(spark, tmp_path):
    header = "Route.No,SCORE,overall_moe,orgn_zip_5,prodt,orgn_dist_name,score_plus_1,avg_days_to_delr"
    write_lines(
        tmp_path / "extract1.gz", [header, "007,0.9,0.01,01001,Letters,North,0.95,3"]
    )
    expected = ExtractRow(dest_zip_5=None, period_start=None)
    assert_same_rows(
        read_top_level_extracts(spark, str(tmp_path)), [(*expected, "007")]
    )


def test_missing_column_or_folder_raises(spark, tmp_path):
    write_lines(
        tmp_path / "extract1.gz", [HEADER.replace("overall_moe", "margin"), LINE]
    )
    with pytest.raises(MissingColumnsError, match="lacks: overall_moe"):
        read_top_level_extracts(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="lacks: forhp_rural_approximation"):
        read_zip_list(
            spark, write_lines(tmp_path / "zips.csv", ["ZIP_CODE,rural", "01001,Yes"])
        )
    with pytest.raises(FileNotFoundError):
        read_top_level_extracts(spark, str(tmp_path / "mistyped"))


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    write_lines(tmp_path / "extract1.gz", [HEADER, LINE])
    write_lines(
        tmp_path / "extract2.gz",
        [HEADER.replace("score,score_plus_1", "score_plus_1,score"), LINE],
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_top_level_extracts(spark, str(tmp_path)).select("score").collect()


def test_read_zip_list_preserves_leading_zeros(spark, tmp_path):
    assert_same_rows(
        read_zip_list(spark, write_zip_list(tmp_path / "zips.csv")), ZIP_LIST
    )


def test_read_zip_list_handles_bom_and_crlf(spark, tmp_path):
    path = write_lines(
        tmp_path / "zips.csv",
        ["\ufeffZIP_CODE,FORHP_Rural_approximation\r", "1001,Yes\r"],
    )
    assert_same_rows(read_zip_list(spark, path), [("1001", "Yes")])


def test_truncated_gzip_file_raises(spark, tmp_path):
    write_extract_files(tmp_path, [ExtractRow(score=i / 5000) for i in range(5000)])
    gzip_bytes = (tmp_path / "extract1.gz").read_bytes()
    (tmp_path / "extract2.gz").write_bytes(gzip_bytes[: len(gzip_bytes) // 2])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_top_level_extracts(spark, str(tmp_path)).select("score").collect()


def test_raw_lines_are_numbered_per_file(spark, tmp_path):
    write_lines(tmp_path / "a.gz", ["head\r", "", "last"])
    write_lines(tmp_path / "sub" / "b.gz", ["only"])
    assert_same_rows(
        read_raw_lines(spark, str(tmp_path)),
        [
            ("a.gz", 1, "head"),
            ("a.gz", 2, ""),
            ("a.gz", 3, "last"),
            ("sub/b.gz", 1, "only"),
        ],
    )


def test_large_manifest_is_paginated_into_json_arrays(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifests, "NAMES_PER_PAGE", 20)
    names = [(f'extract "{i}" é.gz',) for i in range(100)]
    manifests.write_name_arrays(
        make_df(spark, names, PATH_COLUMNS), len(names), str(tmp_path)
    )
    pages = [json.loads(page.read_bytes()) for page in tmp_path.glob("part-*")]
    assert len(pages) == 6 and max(map(len, pages)) < 40
    assert_same_rows(manifests.read_manifest(spark, str(tmp_path)), names)
    manifests.merge_manifests(spark, str(tmp_path), str(tmp_path / "all.json"))
    assert_same_rows(zip(json.loads((tmp_path / "all.json").read_bytes())), names)


def test_repartition_for_write_splits_skewed_week_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    df = session.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS week"
    )
    tasks_pdf = (
        repartition_for_write(df, "week")
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
        .to_pandas()
    )
    assert tasks_pdf[tasks_pdf.week == 0].task.value_counts(normalize=True).max() < 0.3


def make_text_writer(text):
    return lambda folder: write_lines(Path(folder, "content.txt"), [text])


def read_version_content(marker):
    return (
        marker.version,
        Path(get_data_path(marker.folder), "content.txt").read_text().strip(),
    )


def test_version_store_rotates_through_fixed_slots(spark, tmp_path):
    version_store = VersionStore(spark, str(tmp_path))
    assert version_store.latest() is None
    for text in "abcde":
        version_store.store(make_text_writer(text))
    assert (
        read_version_content(version_store.latest()),
        read_version_content(version_store.latest(before=5)),
    ) == ((5, "e"), (4, "d"))
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == NUM_SLOTS


def test_failed_and_retried_writes_preserve_previous_version(spark, tmp_path):
    def fail_after_partial_write(folder):
        make_text_writer("half")(folder)
        raise OSError("made-up failure")

    version_store = VersionStore(spark, str(tmp_path))
    version_store.store(make_text_writer("kept"))
    for attempt in "abcd":
        version_store.store(make_text_writer(attempt), version=2)
    with pytest.raises(OSError):
        version_store.store(fail_after_partial_write, version=2)
    assert read_version_content(version_store.latest()) == (1, "kept")


def test_truncated_version_data_raises(spark, tmp_path):
    version_store = VersionStore(spark, str(tmp_path))
    make_text_writer("cut")(version_store.store(make_text_writer("complete")))
    with pytest.raises(CorruptStateError):
        version_store.latest()


def test_scratch_folder_is_created_under_configured_checkpoint_folder(spark):
    assert create_scratch_folder(spark, "test").startswith(
        f"file:{spark.conf.get(CHECKPOINT_SETTING)}/"
    )
