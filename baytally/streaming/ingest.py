"""Streaming file ingestion and cleansing. Each feed runs as a separate query, so a stalled provider blocks no others."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.jobs.incremental import merge_load
from baytally.jobs.landing import SOURCE_FILE_COLUMN, with_load_time
from baytally.sources.deliveries import (
    read_deliveries,
    validate_batch_files,
    stream_delivered_lines,
)
from baytally.sources.feeds import CURRENT, Feed, Generation
from baytally.sources.layers import Layer
from baytally.sources.tables import Load, Table
from baytally.streaming.runner import TriggerConfig, read_uploads, start


def start_landing(
    source_dir: str,
    layer: Layer,
    feeds: Iterable[Feed] = CURRENT.feeds,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Append each delivered CSV file to its raw table exactly once. An invalid file fails that feed's query."""
    layer.create()

    def start_feed(feed: Feed) -> StreamingQuery:
        table = layer.table(feed.raw_table)
        table.create(
            feed.schema.add("_ingested_at", "timestamp").add(
                SOURCE_FILE_COLUMN, "string"
            ),
            SOURCE_FILE_COLUMN,
        )

        def ingest_batch(lines_df: DataFrame, load: Load) -> None:
            if not table.holds(load) and (
                files := validate_batch_files(
                    lines_df, source_dir, feed, table.partitions()
                )
            ):
                raw_df = read_deliveries(layer.spark, source_dir, feed, files)
                table.append(with_load_time(raw_df, feed), SOURCE_FILE_COLUMN, load)

        stream_df = stream_delivered_lines(pace.reader(layer.spark), source_dir, feed)
        return start(stream_df, "deliveries", table, ingest_batch, pace)

    return [start_feed(feed) for feed in feeds]


def start_cleansing(
    inbox_dir: str,
    payments_table: Table,
    site_map: DataFrame,
    tariff_bands: DataFrame,
    *,
    generation: Generation = CURRENT,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    pace: TriggerConfig = TriggerConfig(),
) -> list[StreamingQuery]:
    """Merge every upload into the unified payments table.

    An ID can be reused months later, so a watermark cannot bound the streaming state. The target table holds
    the state instead, which allows rows to arrive arbitrarily late.
    """

    def start_feed(feed: Feed) -> StreamingQuery:
        def merge_batch(batch: DataFrame, load: Load) -> None:
            merge_load(
                payments_table,
                load,
                {feed: batch},
                site_map,
                tariff_bands,
                generation=generation,
                vat_rate=vat_rate,
            )

        return start(
            read_uploads(payments_table.spark, inbox_dir, feed, pace),
            feed.name,
            payments_table,
            merge_batch,
            pace,
        )

    return [start_feed(feed) for feed in generation.feeds]
