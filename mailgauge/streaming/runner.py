"""Helpers for starting and running streaming queries."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mailgauge.scratch import checkpoint_with_metrics
from mailgauge.session import overridden
from mailgauge.sources.versions import VersionedTable
from mailgauge.storage import batched_listing

STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State keyed by district, product or day stays small at any volume; more partitions only add commit overhead.
SMALL_STATE_SETTINGS = {STATE_PARTITIONS_KEY: 4}


@dataclass(frozen=True)
class Schedule:
    """Trigger settings: a processing-time ``interval`` such as ``"5 minutes"``, or ``availableNow`` if unset."""

    interval: str | None = None

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        output: str,
        conf_overrides: Mapping[str, object] | None = None,
    ) -> StreamingQuery:
        """Start the query. It runs in a cloned session, so ``conf_overrides`` apply only to this query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with batched_listing(spark), overridden(spark, conf_overrides or {}):
            return (
                writer.option("checkpointLocation", f"{output}/_checkpoint")
                .trigger(**trigger)
                .start()
            )


CATCH_UP = Schedule()


def await_termination(spark: SparkSession, query: StreamingQuery) -> None:
    """Block until the query terminates. Listing is batched here because the file source uses the caller's session."""
    with batched_listing(spark):
        query.awaitTermination()


def run_chained_queries(
    spark: SparkSession,
    query_factories: Sequence[Callable[[], StreamingQuery]],
    schedule: Schedule,
) -> None:
    """Run a chain of queries, each consuming the output of the previous one.

    Without a trigger interval they run sequentially. With one they run concurrently, and all stop as soon as any
    terminates or fails.
    """
    if not schedule.interval:
        for start_query in query_factories:
            await_termination(spark, start_query())
        return
    with batched_listing(spark), ExitStack() as cleanup:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            cleanup.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            pass


def start_upserts(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    table: VersionedTable,
    schedule: Schedule,
) -> StreamingQuery:
    """Sync a low-cardinality streaming aggregation to a table by upserting the groups each micro-batch updates.

    Updated groups contain full aggregate values rather than deltas, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df, metrics = checkpoint_with_metrics(batch_df, groups=F.count("*"))
        if metrics["groups"]:
            table.upsert(updates_df, keys)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return schedule.start(table.spark, writer, table.path, SMALL_STATE_SETTINGS)
