"""End-to-end batch pipeline from CSV deliveries to bronze (raw), silver (cleansed) and gold (report) tables."""

from collections.abc import Mapping
from decimal import Decimal
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.jobs.cleansing import build_silver, payment_table_names
from baytally.jobs.landing import ingest_deliveries, store_lookups, store_raw_rows
from baytally.jobs.reporting import refresh_gold, report_table_names
from baytally.operators.rows import union_all
from baytally.sources.feeds import CURRENT, Feed, Generation
from baytally.sources.layers import (
    LayerNames,
    Warehouse,
    open_warehouse,
    default_layer_names,
)
from baytally.sources.stored_payments import UNIFIED_TABLE
from baytally.sources.tables import Load


class Stage(IntEnum):
    """Pipeline stages in execution order."""

    LANDING = 1
    CLEANSING = 2
    REPORTING = 3


def _cleanse_raw_layer(
    layers: Warehouse,
    generation: Generation,
    tariff_bands: DataFrame | None,
    vat_rate: Decimal,
    run: Load | None,
) -> None:
    raw_feeds = {
        feed: layers.bronze.table(feed.raw_table).read() for feed in generation.feeds
    }
    site_map = layers.bronze.table(generation.site_map.raw_table).read()
    build_silver(
        raw_feeds,
        site_map,
        tariff_bands,
        layers.silver,
        generation=generation,
        vat_rate=vat_rate,
        run=run,
    )


def run_from_rows(
    layers: Warehouse,
    raw_feeds: Mapping[Feed, DataFrame],
    site_map: DataFrame,
    lookups: Mapping[str, DataFrame],
    *,
    generation: Generation = CURRENT,
    vat_rate: Decimal = STANDARD_VAT_RATE,
) -> None:
    """Rebuild the layers from DataFrames that already have lineage columns. ``lookups`` are stored by name."""
    store_raw_rows(layers.bronze, raw_feeds)
    store_lookups(layers.bronze, {generation.site_map.raw_table: site_map, **lookups})
    _cleanse_raw_layer(
        layers, generation, lookups.get("tariff_bands"), vat_rate, run=None
    )
    refresh_gold(layers.silver.table(UNIFIED_TABLE), layers.gold, generation)


def run(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    *,
    tariff_bands: DataFrame | None = None,
    generation: Generation = CURRENT,
    layer_names: LayerNames | None = None,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    run_id: str | None = None,
    through: Stage = Stage.REPORTING,
    publish: bool = False,
) -> DataFrame:
    """Rebuild the layers in order, each from the previous layer's stored tables, and return row counts per table.

    A failure aborts the run, so downstream layers are never built from a failed one.

    Args:
        tariff_bands: Required by the current generation to derive prepaid minutes. Stored in the
            raw layer for later queries and corrections.
        run_id: Reuse the id of an interrupted or failed run to resume it, keeping the tables it has
            already written. A new id, or none, triggers a full rebuild.
        through: The last stage to run.
        publish: Whether to also register the layers as databases in the Spark catalog.
    """
    current_run = Load(f"run {run_id}") if run_id else None
    layers = open_warehouse(
        spark, warehouse, layer_names or default_layer_names(generation), publish
    )
    bronze, silver, gold = layers

    ingest_deliveries(source_dir, bronze, generation.layouts, current_run)
    if tariff_bands is not None:
        store_lookups(bronze, {"tariff_bands": tariff_bands}, current_run)
    tables_by_layer = {bronze: [layout.raw_table for layout in generation.layouts]}

    if through >= Stage.CLEANSING:
        _cleanse_raw_layer(layers, generation, tariff_bands, vat_rate, current_run)
        tables_by_layer[silver] = payment_table_names(generation)

    if through >= Stage.REPORTING:
        refresh_gold(silver.table(UNIFIED_TABLE), gold, generation)
        tables_by_layer[gold] = report_table_names(generation)

    return union_all(
        layer.row_counts(tables) for layer, tables in tables_by_layer.items()
    )
