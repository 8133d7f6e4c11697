"""Schemas of the source files and input tables."""

from collections.abc import Mapping

# Extract file columns, in default header order.
EXTRACT_COLUMNS = {
    "orgn_zip_5": "string",
    "dest_zip_5": "string",
    "orgn_dist_name": "string",
    "prodt": "string",
    "period_start": "date",
    "score": "double",
    "score_plus_1": "double",
    "avg_days_to_delr": "double",
    "overall_moe": "double",
}
OPTIONAL_COLUMNS = ("dest_zip_5", "period_start")
REQUIRED_COLUMNS = tuple(
    name for name in EXTRACT_COLUMNS if name not in OPTIONAL_COLUMNS
)
MEASURES = ("score", "score_plus_1", "avg_days_to_delr", "overall_moe")

# Extract columns plus the source file name; joined rows also have the origin's rural/urban flag.
ROW_COLUMNS = {"file_name": "string", **EXTRACT_COLUMNS}
JOINED_COLUMNS = {**ROW_COLUMNS, "rural_urban": "string"}

ZIP_LIST_COLUMNS = {"zip_code": "string", "forhp_rural_approximation": "string"}
PATH_COLUMNS = {"path": "string"}
INDEX_COLUMNS = {"entry_no": "bigint", "path": "string"}
OBJECT_COLUMNS = {
    "object_name": "string",
    "size_bytes": "bigint",
    "updated_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "extracts": ROW_COLUMNS,
    "extract_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "rural_zips": ZIP_LIST_COLUMNS,
    "rural_zips_revised": ZIP_LIST_COLUMNS,
    "bucket_objects": OBJECT_COLUMNS,
    "processed_log": PATH_COLUMNS,
    "file_index": INDEX_COLUMNS,
    "download_tracker": PATH_COLUMNS,
}


def quote_identifier(name: str) -> str:
    """Quote an arbitrary string for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in columns.items()
    )
