"""Parse raw CSV lines from files that differ in schema and may be malformed.

The input has ``file_name``, ``line_no`` and ``line``; a file's first line is its header. Headers are
parsed once per file and joined to the lines, so a large file stays distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions import csv_text
from mailgauge.operators.lookup import Lookup
from mailgauge.schemas import EXTRACT_COLUMNS, MEASURES, REQUIRED_COLUMNS, ROW_COLUMNS
from mailgauge.scratch import checkpoint

QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, the header's line number and the non-empty data line count."""
    header = F.min_by("line", "line_no")
    return checkpoint(
        lines_df.groupBy("file_name").agg(
            header.alias("header"),
            F.min("line_no").alias("header_no"),
            (F.count_if(F.col("line") != "") - (header != "").cast("int")).alias(
                "data_lines"
            ),
        )
    )


def _column_names() -> Column:
    header = csv_text.lower_case(F.col("header"))
    return F.coalesce(
        F.transform(csv_text.split_record(header), csv_text.unquote),
        F.split(header, ","),
    )


def _split_records(lines_df: DataFrame, **layout_cols: Column) -> DataFrame:
    """Split data lines into ``fields``, adding each file's ``header`` and the ``layout_cols`` derived from it."""
    headers_df = extract_file_headers(lines_df)
    layouts_df = headers_df.withColumn("names", _column_names()).select(
        "file_name",
        "header",
        "header_no",
        F.size("names").alias("width"),
        *[v.alias(k) for k, v in layout_cols.items()],
    )
    joined_df = Lookup.of(layouts_df, "file_name").attach(
        lines_df.filter(F.col("line") != ""), how="inner"
    )
    data_lines_df = joined_df.filter(F.col("line_no") != F.col("header_no"))
    return data_lines_df.withColumn("fields", csv_text.split_record(F.col("line")))


def _select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns through a generator to block predicate pushdown.

    A filter pushed below a projection inlines each expression it uses, which would split the
    line again for every field it references.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _extra_column_positions() -> Column:
    """Map each non-standard column name to its index in the header. Duplicate names use the first occurrence."""
    extra_names = F.array_except("names", F.lit(list(ROW_COLUMNS)))
    return F.map_from_arrays(
        extra_names,
        F.transform(
            extra_names, lambda name: (F.array_position("names", name) - 1).cast("int")
        ),
    )


def _extra_fields() -> Column:
    values = F.transform_values(
        "unknown", lambda _, index: csv_text.unquote(F.get("fields", index))
    )
    return F.map_filter(values, lambda _, value: value != "").alias("added")


def parse_lines(lines_df: DataFrame, keep_added: bool = False) -> DataFrame:
    """Parse each data line into typed values, keeping the raw text and a failure ``reason`` for malformed lines.

    Columns are matched by name. Missing columns and empty fields are null. Unknown columns are ignored unless
    ``keep_added`` is set, in which case their non-empty fields are stored in the ``added`` map.
    """
    positions = {
        f"{name}_at": (F.array_position("names", name) - 1).cast("int")
        for name in EXTRACT_COLUMNS
    }
    records_df = _split_records(
        lines_df,
        **positions,
        **({"unknown": _extra_column_positions()} if keep_added else {}),
    )
    fields_df = records_df.withColumns(
        {name: F.get("fields", f"{name}_at") for name in EXTRACT_COLUMNS}
    )
    unquoted_df = fields_df.withColumns(
        {name: csv_text.unquote(F.col(name)) for name in EXTRACT_COLUMNS}
    )
    strings_df = unquoted_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in EXTRACT_COLUMNS}
    )

    converters = {
        **dict.fromkeys(MEASURES, csv_text.to_number),
        "period_start": csv_text.to_date,
    }
    typed_df = strings_df.withColumns(
        {f"{name}_value": convert(F.col(name)) for name, convert in converters.items()}
    )

    def has_cast_error(*names: str) -> Column:
        return F.greatest(
            F.lit(False),
            *[F.isnotnull(name) & F.isnull(f"{name}_value") for name in names],
        )

    error_reason = (
        F.when(F.isnull("fields"), "quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
        .when(has_cast_error(*MEASURES), "number")
        .when(has_cast_error("period_start"), "date")
    )
    is_malformed = F.isnotnull("fault")
    return _select_with_pushdown_barrier(
        typed_df.withColumn("fault", error_reason),
        "file_name",
        "line_no",
        *[
            F.col(f"{name}_value" if name in converters else name).alias(name)
            for name in EXTRACT_COLUMNS
        ],
        *([_extra_fields()] if keep_added else []),
        F.when(is_malformed, F.col("line")).alias("line"),
        F.when(is_malformed & (F.col("line") == F.col("header")), "header_repeat")
        .otherwise(F.col("fault"))
        .alias("reason"),
    )


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnull("reason")).drop("line", "reason")


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)


def audit_headers(lines_df: DataFrame) -> DataFrame:
    """Report each file's ``missing`` required columns, ``extra`` columns, and whether it has the most common header."""
    headers_df = extract_file_headers(lines_df).withColumn(
        "header", csv_text.lower_case(F.col("header"))
    )
    most_common_df = (
        headers_df.groupBy("header").count().orderBy(F.desc("count"), "header").limit(1)
    )
    names = F.split("header", ",")

    def format_difference(columns: Column, exclude: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(columns, exclude)), ",")

    # limit(1) guarantees the table is small enough to broadcast.
    joined_df = Lookup(most_common_df, ["header"], small=True).attach(headers_df)
    return joined_df.select(
        "file_name",
        "data_lines",
        format_difference(F.lit(list(REQUIRED_COLUMNS)), exclude=names).alias(
            "missing"
        ),
        format_difference(names, exclude=F.lit(list(EXTRACT_COLUMNS))).alias("extra"),
        F.isnotnull("count").alias("usual_layout"),
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Count each column's values by type and infer the narrowest type that fits them all."""
    records_df = _select_with_pushdown_barrier(
        _split_records(lines_df, names=F.col("names")).filter(
            F.col("line") != F.col("header")
        ),
        "names",
        "fields",
    )
    fields_df = records_df.filter(F.size("fields") == F.size("names")).select(
        F.inline(F.arrays_zip("names", "fields"))
    )
    text = F.col("text")
    value_type = (
        F.when(text == "", "empties")
        .when(csv_text.is_integer(text), "integers")
        .when(csv_text.to_number(text).isNotNull(), "decimals")
        .when(csv_text.to_date(text).isNotNull(), "dates")
        .otherwise("others")
    )
    counts_df = (
        fields_df.select(
            F.col("names").alias("column_name"),
            csv_text.unquote(F.col("fields")).alias("text"),
        )
        .groupBy("column_name", value_type.alias("kind"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(text.startswith("0") & text.rlike(r"\A0[0-9]+\z")).alias(
                "zeros"
            ),
        )
    )
    type_names = ("empties", "integers", "decimals", "dates", "others")
    profile_df = counts_df.groupBy("column_name").agg(
        *[
            F.sum(F.when(F.col("kind") == name, F.col("count")).otherwise(0)).alias(
                name
            )
            for name in type_names
        ],
        F.sum("zeros").alias("leading_zeros"),
    )
    integers, decimals, dates, others = map(F.col, type_names[1:])
    non_empty_count = integers + decimals + dates + others
    inferred_type = (
        F.when(non_empty_count == 0, "string")
        .when(non_empty_count == integers, "integer")
        .when(non_empty_count == integers + decimals, "double")
        .when(non_empty_count == dates, "date")
        .otherwise("string")
    )
    return profile_df.withColumn("inferred_type", inferred_type)
