"""Shared streaming helpers for reading incoming files and applying each micro-batch to tables exactly once."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from baytally.sources.feeds import Feed
from baytally.sources.inputs import upload_schema, with_upload_lineage
from baytally.sources.tables import Load, Table

_POLL_SECONDS = 2


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limit for a streaming query.

    Attributes:
        every: The interval between micro-batches, such as ``"5 minutes"``. If unset, the query processes
            all available files and then stops.
        max_files: The maximum number of files per source in a micro-batch. The rest are left for later batches.
    """

    every: str | None = None
    max_files: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``max_files`` per trigger, if set."""
        return (
            spark.readStream.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else spark.readStream
        )


def read_inbox(
    spark: SparkSession, path: str, schema: StructType | str, pace: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return pace.reader(spark).schema(schema).parquet(path, recursiveFileLookup=True)


def read_uploads(
    spark: SparkSession, inbox_dir: str, feed: Feed, pace: TriggerConfig
) -> DataFrame:
    """Stream a feed's raw rows from ``<inbox_dir>/<feed name>`` and add lineage columns."""
    return with_upload_lineage(
        read_inbox(spark, f"{inbox_dir}/{feed.name}", upload_schema(feed), pace)
    )


@contextmanager
def held(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch across several actions. Lineage is preserved, so losing an executor only costs a re-read."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def start(
    stream_df: DataFrame,
    name: str,
    table: Table,
    process_batch: Callable[[DataFrame, Load], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` per micro-batch, with a load identified by ``name`` and batch ID.

    On restart, Spark replays the unfinished batch, and any table that has already committed it skips it. The
    checkpoint is stored in the directory of ``table``, so the two are always restored or moved together.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, Load(f"stream {name}", batch_id))
    )
    triggered_writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{table.path}/streams/{name}"
    ).start()


def await_termination(queries: StreamingQuery | Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        all_terminated = False
        while not all_terminated:
            all_terminated = all(
                [query.awaitTermination(_POLL_SECONDS) for query in active_queries]
            )
    finally:
        for query in active_queries:
            query.stop()
