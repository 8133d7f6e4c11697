"""Column expressions for matching and parsing source file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailgauge.functions import as_column

# Prefix and suffix of an extract file's path, relative to the store root.
EXTRACT_PREFIX, EXTRACT_SUFFIX = "extract", ".gz"


def is_top_level(name: Column | str) -> Column:
    return ~as_column(name).contains("/")


def is_extract_name(name: Column | str, *, subfolders: bool = True) -> Column:
    """Whether the name is that of an extract file. ``extract_v2/a.gz`` is one only with ``subfolders``."""
    name = as_column(name)
    matches = name.startswith(EXTRACT_PREFIX) & name.endswith(EXTRACT_SUFFIX)
    return matches if subfolders else matches & is_top_level(name)


def without_part(path: Column) -> Column:
    """The extract that a stored file belongs to: ``extract7.gz`` for that file and for ``extract7.gz/part-3.gz``."""
    is_part_file = path.contains(f"{EXTRACT_SUFFIX}/part-")
    return F.when(is_part_file, F.regexp_replace(path, r"/part-[^/]*\z", "")).otherwise(
        path
    )


def file_number(path: Column | str) -> Column:
    """Parse the first number in the path. Return 0 if there is none, or null if it exceeds 38 significant digits."""
    digits = F.regexp_extract(as_column(path), "0*([0-9]+)", 1)
    return F.concat(F.lit("0"), digits).try_cast("decimal(38,0)")
