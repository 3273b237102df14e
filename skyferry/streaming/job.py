"""Shared streaming job infrastructure: table and checkpoint locations, and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import union_all
from skyferry.schemas import Schema
from skyferry.sources.scratch import checkpoint, temporary_scratch
from skyferry.sources.table import WriteTransaction, Table
from skyferry.sources.text_reader import TextFolder

FILES_PER_BATCH = 2_000
FIRST_COMPACTION = 16


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables under ``folder``.

    On restart, Spark replays the unfinished micro-batch. Each table commits its last batch ID together with
    the data and skips a replay of that batch, so no rows are lost or duplicated.
    """

    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def start(
        self,
        *streams: DataFrame,
        inbox: TextFolder | None = None,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query on streaming DataFrames, on text files arriving in ``inbox``, or on both.

        With a trigger interval such as '1 minute' the job keeps running; otherwise it stops after processing all
        available data. A stream of lines must deliver each file within one micro-batch. Every state partition costs
        a commit per batch, so the default is one per core; ``state_partitions`` overrides it on the first start only.
        """
        file_glob = f"*.{inbox.label}" if inbox else ""
        file_streams = [inbox.arrivals(file_glob, FILES_PER_BATCH)] if inbox else []

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID and batch IDs are stable for the lifetime of the checkpoint.
            step = WriteTransaction(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
            with temporary_scratch(self.spark):
                if inbox:
                    lines_df = inbox.read_arrived(
                        batch.where("uri IS NOT NULL"), file_glob
                    )
                    batch = union_all(lines_df, batch.where("uri IS NULL"))
                self.apply(batch, step)

        stream_df = self.prepare(union_all(*streams, *file_streams))
        writer = (
            stream_df.writeStream.outputMode("update" if self.keeps_state else "append")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
        )
        if not self.keeps_state:
            return writer.start()
        # A query copies the session configuration when it starts, so a temporary override is enough.
        with _shuffle_partitions(
            stream_df.sparkSession,
            state_partitions or self.spark.sparkContext.defaultParallelism,
        ):
            return writer.start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch: DataFrame, step: WriteTransaction) -> None:
        """Write one micro-batch to the job's tables, passing the transaction ``step`` to each write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the data processed so far."""

    def table(
        self,
        name: str,
        schema: Schema,
        partition_by: str = "0",
        cluster_by: Collection[str] = (),
    ) -> Table:
        return Table(
            self.spark, f"{self.folder}/{name}", schema, partition_by, cluster_by
        )


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(count))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def append_delta(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    step: WriteTransaction,
) -> None:
    """Append a micro-batch to a merge-on-read table resolved by ``merge_fn``, without reading existing rows.

    The table is compacted each time the batch count doubles, so all compactions combined write at most about twice
    as much data as the appends.
    """
    table.append(rows, step)
    batch_count = step.number + 1
    if batch_count >= FIRST_COMPACTION and batch_count.bit_count() == 1:
        table.replace(merge_fn(table.read()))


def merge_into(
    table: Table,
    rows: DataFrame,
    scope: Collection[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    step: WriteTransaction,
) -> list[int]:
    """Upsert ``rows``, replacing existing rows that match on the ``scope`` keys with ``merge_fn`` applied to both sets.

    Returns the rewritten partitions. These are years, months or buckets, so the list is always small.
    """
    updates_df = checkpoint(rows)
    keys_df = updates_df.selectExpr(*scope, f"{table.partition_by} AS part").distinct()
    key_lookup = Lookup.of(keys_df, "collect_set(part) AS partitions")
    if partitions := key_lookup.measures["partitions"]:
        existing_df = table.read(partitions)
        matched_df, unmatched_df = (
            join_lookup(existing_df, key_lookup, scope, how) for how in ("semi", "anti")
        )
        table.replace(
            merge_fn(union_all(matched_df, updates_df)), partitions, step, unmatched_df
        )
    return partitions
