"""Fixed-size row hashes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that matches for equal rows, treating null as equal to null and NaN as equal to NaN."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(
        F.lit(seed), *[expr for name in columns for expr in (F.isnull(name), name)]
    )
