"""Raw layer ingestion. Deliveries are stored unmodified so that cleansing can always be rerun."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.times import processing_timestamp
from baytally.operators.rows import union_all
from baytally.session import run_concurrently
from baytally.sources.deliveries import read_deliveries, require_valid_deliveries
from baytally.sources.feeds import Layout
from baytally.sources.layers import Layer
from baytally.sources.tables import Load

# Raw tables are partitioned by this column so that each delivery can be replaced or deleted independently.
SOURCE_FILE_COLUMN = "_source_file"


def with_load_time(
    df: DataFrame, layout: Layout, now: datetime | None = None
) -> DataFrame:
    """Add the ``_ingested_at`` timestamp and select the raw table's columns."""
    return df.select(
        *layout.columns,
        processing_timestamp(now).alias("_ingested_at"),
        SOURCE_FILE_COLUMN,
    )


def ingest_deliveries(
    source_dir: str,
    layer: Layer,
    layouts: Iterable[Layout],
    run: Load | None = None,
    now: datetime | None = None,
) -> None:
    """Overwrite each layout's raw table with all its deliveries, leaving other tables in the layer unchanged.

    All deliveries are validated before any is written. The job fails at the first layout with a missing, empty,
    mislabelled or malformed delivery: nothing is written for that layout or any later one.
    """

    def read_raw(layout: Layout) -> DataFrame:
        return with_load_time(
            read_deliveries(layer.spark, source_dir, layout), layout, now
        )

    def validate(layout: Layout) -> Layout:
        if not layer.table(layout.raw_table).holds(run):
            require_valid_deliveries(layer.spark, source_dir, layout)
        return layout

    futures = run_concurrently(
        layer.spark, (partial(validate, layout) for layout in layouts)
    )
    valid_layouts = (
        future.result()
        for future in takewhile(lambda future: not future.exception(), futures)
    )
    layer.replace_tables(
        {layout.raw_table: partial(read_raw, layout) for layout in valid_layouts},
        run,
        SOURCE_FILE_COLUMN,
    )
    for future in futures:
        future.result()


def store_raw_rows(
    layer: Layer, raw_feeds: Mapping[Layout, DataFrame], run: Load | None = None
) -> None:
    """Overwrite raw tables with DataFrames from non-CSV sources that already have lineage columns."""
    layer.replace_tables(
        {feed.raw_table: partial(df.select, "*") for feed, df in raw_feeds.items()},
        run,
        SOURCE_FILE_COLUMN,
    )


def store_lookups(
    layer: Layer, tables: Mapping[str, DataFrame], run: Load | None = None
) -> None:
    """Store lookup tables such as ``tariff_bands`` alongside the raw tables for use by named queries."""
    layer.replace_tables(
        {name: partial(df.select, "*") for name, df in tables.items()}, run
    )


def compute_control_totals(layer: Layer, layouts: Iterable[Layout]) -> DataFrame:
    """Count rows, null values and characters per delivery, for reconciliation with the sender's control totals."""

    def compute_row_metrics(layout: Layout) -> DataFrame:
        quoted_columns = [f"`{column}`" for column in layout.columns]
        return (
            layer.table(layout.raw_table)
            .read()
            .select(
                F.lit(layout.raw_table).alias("table_name"),
                F.col("_source_file").alias("source_file"),
                F.expr(
                    " + ".join(f"int({column} IS NULL)" for column in quoted_columns)
                ).alias("nulls"),
                F.length(F.concat_ws("", *quoted_columns)).alias("characters"),
            )
        )

    return (
        union_all(map(compute_row_metrics, layouts))
        .groupBy("table_name", "source_file")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("nulls").alias("null_values"),
            F.sum("characters").alias("text_chars"),
        )
    )
