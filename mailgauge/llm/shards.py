"""Partition a corpus into shards of a few megabytes for searches that scan every word or byte position.

One row per position would cost far more than the text itself, so records sent from one shard to another are
batched into a *packet*: a single row of array columns. Spark groups the packets by destination shard. The texts
are shuffled once, and every search step reuses that shuffle output.

All steps are deterministic functions of their group, so Spark can safely retry any task after losing an executor.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailgauge.llm.arrays import release_memory, find_runs
from mailgauge.llm.frames import get_shuffle_partitions
from mailgauge.scratch import collect_metrics

SHARD_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_ROW_OVERHEAD = 64


def packet_schema(**columns: str) -> str:
    """Build the DDL schema for packets: destination ``shard``, ``sender`` and one array per record column."""
    return ", ".join(
        [
            "shard int",
            "sender int",
            *[f"{name} array<{dtype}>" for name, dtype in columns.items()],
        ]
    )


def pack_records(
    sender: int, target_shards: np.ndarray | int, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Batch records into one packet per destination shard."""
    records = pa.table(columns)
    target_shards = np.broadcast_to(target_shards, len(records))
    order = np.argsort(target_shards, kind="stable")
    run_starts, _ = find_runs(target_shards[order])
    offsets = pa.array(np.append(run_starts, len(order)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(
            offsets, records[name].take(order).combine_chunks()
        )
        for name in columns
    }
    return pa.table(
        {
            "shard": target_shards[order[run_starts]],
            "sender": np.full(len(run_starts), sender),
            **arrays,
        }
    )


def unpack_records(packets: pa.Table, *names: str) -> pa.Table:
    """Flatten the named columns into records. Other packet types are null in those columns and are skipped."""
    return pa.table({name: pc.list_flatten(packets[name]) for name in names})


def unpack_to_numpy(packets: pa.Table, *names: str) -> list[np.ndarray]:
    return [values.to_numpy() for values in unpack_records(packets, *names).columns]


def get_senders(packets: pa.Table, name: str) -> np.ndarray:
    """Return the source shard of each record in the named column."""
    return np.repeat(
        packets["sender"].to_numpy(),
        pc.list_value_length(packets[name]).fill_null(0).to_numpy(),
    )


def apply_per_shard(
    func: Callable[..., list[pa.Table]], schema: StructType | str, *inputs: DataFrame
) -> DataFrame:
    """Call ``func(shard, *tables)`` with each shard's rows from one or two DataFrames.

    ``func`` returns a list of tables. Schema columns missing from a table are filled with nulls.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def conform_to_schema(table: pa.Table) -> pa.Table:
        names = table.column_names
        arrays = [
            (
                table[field.name]
                if field.name in names
                else pa.nulls(len(table), field.type)
            )
            for field in arrow_schema
        ]
        return pa.table(arrays, names=arrow_schema.names).cast(arrow_schema)

    def process_shard(key, *tables):
        release_memory()
        return pa.concat_tables(
            [conform_to_schema(table) for table in func(key[0].as_py(), *tables)]
        )

    grouped, *other_grouped = [df.groupBy("shard") for df in inputs]
    if other_grouped:
        return grouped.cogroup(*other_grouped).applyInArrow(
            lambda key, left, right: process_shard(key, left, right), schema
        )
    return grouped.applyInArrow(lambda key, table: process_shard(key, table), schema)


@dataclass(frozen=True)
class Shards:
    """Documents in the internal schema, partitioned by ``shard``. Rows with the same id are in the same shard."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, shard_bytes: int) -> "Shards":
        metrics = collect_metrics(
            documents.select("text"),
            rows=F.count("*"),
            bytes=F.sum(F.octet_length("text")),
        )
        estimated_bytes = (metrics["bytes"] or 0) + _ROW_OVERHEAD * metrics["rows"]
        num_shards = max(
            get_shuffle_partitions(documents), estimated_bytes // shard_bytes + 1
        )
        key_hash = F.when(F.col("id").isNull(), F.xxhash64("text")).otherwise(
            F.xxhash64("id")
        )
        sharded_df = documents.withColumns(
            {
                "id": F.col("id").cast("long"),
                "shard": F.pmod(key_hash, num_shards).cast("int"),
            }
        )
        return cls(sharded_df.repartition("shard"), num_shards)

    def result_schema(self, columns: str) -> StructType:
        """Build a schema with the documents' ``row`` field followed by the given DDL columns."""
        return StructType([self.rows.schema["row"], *StructType.fromDDL(columns)])


def sort_documents(documents: pa.Table) -> pa.Table:
    """Sort a shard's documents by id and text, null ids last. A *place* is a word or byte offset in this order."""
    return documents.sort_by([("id", "ascending"), ("text", "ascending")])


def get_documents_with_ids(documents: pa.Table) -> pa.Table:
    """Return the ``id`` and ``text`` of documents with a non-null id, in ``sort_documents`` order."""
    return sort_documents(documents.select(["id", "text"])).slice(
        0, len(documents) - documents["id"].null_count
    )
