"""Test data builders for rows, tables and files. All names, ZIPs and malformed lines are synthetic."""

import csv
import gzip
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mailgauge.schemas import EXTRACT_COLUMNS, ROW_COLUMNS, TABLE_SCHEMAS, to_ddl

NAN = math.nan
HEADER = ",".join(EXTRACT_COLUMNS)
RURAL_ZIP = "01001"
URBAN_ZIP = "20002"
UNLISTED_ZIP = "99999"
ZIP_LIST = [(RURAL_ZIP, "Yes"), ("1001", "Yes"), ("01002", "Yes"), (URBAN_ZIP, "No")]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def week(number: int) -> date:
    return date(2024, 11, 2) + timedelta(weeks=number)


class ExtractRow(NamedTuple):
    """An extract row that defaults to a valid record with a rural origin and an urban destination."""

    file_name: str = "extract1.gz"
    orgn_zip_5: str | None = RURAL_ZIP
    dest_zip_5: str | None = URBAN_ZIP
    orgn_dist_name: str | None = "North"
    prodt: str | None = "Letters"
    period_start: date | None = week(0)
    score: float | None = 0.9
    score_plus_1: float | None = 0.95
    avg_days_to_delr: float | None = 3.0
    overall_moe: float | None = 0.01


def failing(*_):
    raise OSError("made-up failure")


def delete_checkpoint_commit(output, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash just before the commit."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output / "_checkpoint/commits" / name).unlink()


def make_arrow_table(
    rows: Iterable[Sequence], columns: Mapping[str, str] = ROW_COLUMNS
) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    columns: Mapping[str, str] = ROW_COLUMNS,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), to_ddl(columns))


def write_tables(folder: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow("NaN" if value != value else value for value in values)
    return buffer.getvalue().removesuffix("\r\n")


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write lines to a text file, gzip-compressed if the path ends in .gz."""
    content = "".join(f"{line}\n" for line in lines).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_extract_files(folder: Path, rows: Sequence[ExtractRow]) -> None:
    """Write the rows to gzip CSV files, one per distinct file_name."""
    for name in {row.file_name for row in rows}:
        write_lines(
            folder / name,
            [HEADER, *[csv_line(row[1:]) for row in rows if row.file_name == name]],
        )


def write_zip_list(path: Path, rows: Iterable[Sequence] = ZIP_LIST) -> str:
    return write_lines(
        path,
        [
            "State,ZIP_CODE,FORHP_Rural_approximation",
            *[f"XX,{csv_line(row)}" for row in rows],
        ],
    )


_ZIPS = [
    f"{prefix}{digit}"
    for prefix in ("0100", "0101", "2000", "4550", "7310", "9020")
    for digit in range(10)
]
_EDGE_CASE_ZIPS = [
    None,
    "-1",
    "",
    "1001",
    "7",
    " 20002",
    "20002-1234",
    "K1A0B",
    UNLISTED_ZIP,
    "55555",
    "66666",
    "١٢٣",
]
_DISTRICTS = ["North", "north", "North ", 'Lake "Old" Shore, East', "Östra", "", None]
_LONG_PRODUCT_NAME = (
    "Parcels for outlying routes, \U0001f4ee sorted by hand and sent by ferry"
)
_PRODUCTS = [
    "Letters",
    "#2 Flats",
    "Back\\slash",
    "Two\r\nlines",
    f"{_LONG_PRODUCT_NAME} A",
    f"{_LONG_PRODUCT_NAME} B",
    "x" * 700,
    None,
]
_FILES = [f"extract{number}.gz" for number in (1, 2, 3, 4, 7, 8, 12)] + [
    "extract_v2/extract5.gz",
    "extract 9 [b] 100%+é.gz",
    "Extract10.gz",
    "extract11.csv",
]


def _make_edge_case_extracts(rng: random.Random) -> list[ExtractRow]:
    """Generate extract rows that include edge cases.

    Scores depend on product, district and both ZIPs, and delivery days on distance, so models have a signal to fit.
    """

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    score_effects = {
        key: rng.gauss(0, 0.03)
        for key in (*_ZIPS, *_EDGE_CASE_ZIPS, *_DISTRICTS, *_PRODUCTS)
    }
    rows = []
    for _ in range(4000):
        # Skew the data: a third of the rows share one origin, and a third share one file.
        origin = (
            _ZIPS[22]
            if rng.random() < 1 / 3
            else maybe_edge_case(rng.choice(_ZIPS), *_EDGE_CASE_ZIPS)
        )
        file_name = _FILES[0] if rng.random() < 1 / 3 else rng.choice(_FILES)
        nearby_zips = [
            code for code in _ZIPS if code[:4] == (origin or "")[:4]
        ] or _ZIPS
        destination = maybe_edge_case(
            rng.choice(rng.choice([nearby_zips, _ZIPS])), *_EDGE_CASE_ZIPS
        )
        district = rng.choice(_DISTRICTS)
        product = rng.choice(_PRODUCTS)
        score = round(
            0.87
            + sum(map(score_effects.get, (origin, destination, district, product)))
            + rng.gauss(0, 0.02),
            4,
        )
        days = round((2 if destination in nearby_zips else 5) + rng.random(), 2)
        rows.append(
            ExtractRow(
                file_name,
                origin,
                destination,
                district,
                product,
                maybe_edge_case(
                    week(rng.randrange(20)),
                    None,
                    week(3) + timedelta(days=2),
                    week(-30),
                ),
                maybe_edge_case(score, None, 0.89, 0.85, 1.0, 1.02, 0.7),
                maybe_edge_case(round(score + 0.04, 4), None, 0.5, 1.0),
                maybe_edge_case(days, None, None, -1.0, 0.0),
                maybe_edge_case(
                    round(rng.uniform(0, 0.055), 4), None, NAN, 0.0, 0.05, -0.01, 1.5
                ),
            )
        )
    # NaN propagates through averages, so confine it to one origin ZIP with a misspelt flag.
    base_row = ExtractRow(orgn_zip_5="77777", dest_zip_5=UNLISTED_ZIP)
    rows += [
        base_row,
        base_row._replace(score=NAN),
        base_row._replace(score_plus_1=NAN, avg_days_to_delr=NAN),
    ]
    rows += [
        base_row._replace(score=-0.1, avg_days_to_delr=9000.0),
        base_row._replace(score=0.0),
    ]
    rows += [ExtractRow(period_start=week(5), score=0.2)] * 6 + rows[:40]
    redelivered_rows = [row for row in rows if row.file_name == _FILES[1]]
    rows += [
        row._replace(file_name="extract2_again.gz")
        for row in reversed(redelivered_rows)
    ]
    return rows + [
        row._replace(file_name="extract2_short.gz") for row in redelivered_rows[1:]
    ]


def _make_edge_case_lines(extracts: Sequence[ExtractRow]) -> list[tuple]:
    records = [row[1:] for row in extracts[:150] if "\n" not in (row.prodt or "")]
    valid_line = csv_line(ExtractRow()[1:])
    edge_case_lines = [
        "",
        " ",
        HEADER,
        valid_line[:20],
        f"{valid_line},more",
        valid_line.replace("North", '"North'),
        ",,,,,,,,",
    ]
    edge_case_lines += [
        valid_line.replace("North", text)
        for text in ('No"rth', '"No"rth', '""', '""""', '"a,""b"""')
    ]
    edge_case_lines += [
        valid_line.replace("3.0", text)
        for text in ("3e0", "+.5", "3.", "NaN", "nan", "Infinity", " 3", "3d", "1e")
    ]
    edge_case_lines += [
        valid_line.replace("2024-11-02", text)
        for text in ("2024-02-30", "2024-2-3", "2024-02-29", "02/11/2024")
    ]
    lines_by_file = {
        "usual.gz": [HEADER, *map(csv_line, records[:60]), *edge_case_lines],
        "also usual.gz": [HEADER.upper(), *map(csv_line, records[60:80])],
        "sub/reversed.gz": [
            csv_line(reversed(EXTRACT_COLUMNS)),
            *[csv_line(row[::-1]) for row in records[80:]],
        ],
        "twice.gz": [f"{HEADER},score,note", f"{valid_line},x,007"],
        "narrow.gz": ["orgn_zip_5,score,margin", "1001,0.5,x"],
        "header_only.gz": [HEADER],
    }
    return [
        (name, 5 + 2 * i, line)
        for name, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def make_edge_case_tables() -> dict[str, list]:
    """Build small versions of all input tables with nulls, NaN, duplicates, skewed keys and edge-case strings."""
    rng = random.Random(7)
    extracts = _make_edge_case_extracts(rng)
    zip_rows = [
        (
            code.lstrip("0") if code[4] == "3" else code,
            "Yes" if code[0] in "07" else "No",
        )
        for code in _ZIPS
    ]
    zip_rows += [
        (_ZIPS[22], "No"),
        (_ZIPS[1], None),
        ("55555", "Yes"),
        ("55555", "No"),
        ("66666", None),
    ]
    zip_rows += [
        ("77777", "yes"),
        ("00007", ""),
        ("88888", "No"),
        ("K1A0B", "Yes"),
        (None, "Yes"),
        ("Total", "61"),
    ]
    revised_zip_rows = [
        (code, "Yes" if code == _ZIPS[25] else flag) for code, flag in zip_rows[2:]
    ] + [(UNLISTED_ZIP, "No")]
    object_names = [
        *_FILES[:2],
        *_FILES[3:],
        "extract2_again.gz",
        "extract40.gz",
        "extract.gz",
        "extract1.gz.md5",
        "out/",
    ]
    index_paths = [
        *_FILES,
        _FILES[4],
        None,
        "",
        "readme",
        "v2/extract17.gz",
        "extract007.gz",
        f"extract{'9' * 39}.gz",
    ]
    return {
        "extracts": extracts,
        "extract_lines": _make_edge_case_lines(extracts),
        "rural_zips": zip_rows,
        "rural_zips_revised": revised_zip_rows,
        "bucket_objects": [
            (
                name,
                rng.randrange(10**10),
                datetime(2024, 12, 28, 23, 59) + timedelta(days=rng.randrange(8)),
            )
            for name in object_names
        ],
        "processed_log": [
            (name,)
            for name in (
                *_FILES[:4],
                _FILES[0],
                _FILES[-1],
                "extract7.gz ",
                "extract99.gz",
            )
        ],
        "file_index": [(3 * i, path) for i, path in enumerate(index_paths)],
        "download_tracker": [
            (name,) for name in (*_FILES[:3], _FILES[0], "", "extract4.gz ", "extr")
        ],
    }
