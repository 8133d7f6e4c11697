"""Many-to-one lookup joins that tolerate skewed join keys."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailgauge.functions import as_column
from mailgauge.schemas import quote_identifier
from mailgauge.scratch import collect_metrics

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 << 20
SALTS = 32


def _estimated_size_sql(name: str, kind: str) -> str:
    """Return a SQL expression that estimates the in-memory size of a column value in bytes."""
    if kind.startswith(("string", "binary", "array", "map", "struct")):
        return f"8L + coalesce(octet_length(string({quote_identifier(name)})), 0)"
    return "8L"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame to check whether its row count and estimated size are within the broadcast limits."""
    row_bytes_sql = " + ".join(
        _estimated_size_sql(name, dtype) for name, dtype in df.dtypes
    )
    metrics = collect_metrics(
        df.selectExpr(f"{row_bytes_sql} AS bytes"),
        rows=F.expr("count(*)"),
        bytes=F.expr("sum(bytes)"),
    )
    return (
        metrics["rows"] <= MAX_BROADCAST_ROWS
        and (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table and whether it can be broadcast. Must be unique on ``keys`` unless used only as a filter.

    A small table is broadcast to avoid a shuffle. A large one uses a salted join: it is replicated ``SALTS``
    times and each key's rows are spread across the replicas, so no single task receives an entire hot key.
    Adaptive query execution splits any partition that is still too large.
    """

    table: DataFrame
    keys: Sequence[str]
    small: bool
    null_keys: bool = False

    @classmethod
    def of(
        cls,
        table: DataFrame,
        *keys: str,
        bound: DataFrame | None = None,
        null_keys: bool = False,
    ) -> "Lookup":
        """Create a lookup, measuring the table or ``bound``, a DataFrame at least as large and cheaper to scan."""
        return cls(
            table, keys, fits_broadcast(table if bound is None else bound), null_keys
        )

    def attach(
        self,
        rows: DataFrame,
        *match: Column | str,
        values: Mapping[str, str] | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Join the lookup table to ``rows``.

        ``match`` gives the join keys in ``rows``, defaulting to the columns named in ``keys``. ``values``
        maps output column names to lookup column names, defaulting to all non-key columns.
        """
        if values is None:
            values = {
                name: name for name in self.table.columns if name not in self.keys
            }
        key_aliases = [f"_lookup_key_{i}" for i in range(len(self.keys))]
        column_mapping = {**dict(zip(key_aliases, self.keys)), **values}
        lookup_df = self.table.selectExpr(
            *[
                f"{quote_identifier(old)} AS {quote_identifier(new)}"
                for new, old in column_mapping.items()
            ]
        )
        eq_op = F.equal_null if self.null_keys else operator.eq
        conditions = [
            eq_op(as_column(key), F.col(alias))
            for key, alias in zip(match or self.keys, key_aliases)
        ]
        if self.small:
            lookup_df = F.broadcast(lookup_df)
        else:
            # Every salt value has a matching replica, so partitioning and task retries do not affect the result.
            rows = rows.withColumn("_row_salt", F.spark_partition_id() % SALTS)
            salt_values = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
            lookup_df = lookup_df.withColumn("_lookup_salt", salt_values).hint("merge")
            conditions.append(F.col("_row_salt") == F.col("_lookup_salt"))
        return rows.join(lookup_df, reduce(operator.and_, conditions), how).drop(
            *key_aliases, "_row_salt", "_lookup_salt"
        )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality. Does not handle skew, so both sides should have few rows per key."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
