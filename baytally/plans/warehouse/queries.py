"""What-if queries that build a full warehouse with alternative parameters and read its stored tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from baytally.jobs import medallion
from baytally.operators.revisions import compute_result_totals
from baytally.plans.pricing import queries as pricing
from baytally.plans.quality import queries as quality
from baytally.plans.reports import queries as reports
from baytally.sources.inputs import Inputs
from baytally.sources.layers import open_warehouse
from baytally.sources.scratch import Scratch

_WAREHOUSE_QUERIES = (
    reports.top_sites,
    reports.monthly_settlement,
    reports.payment_mix,
    reports.period_comparison,
    quality.silver_quality_checks,
    quality.provider_control_totals,
    pricing.vat_liability,
    pricing.price_gross_stays,
    pricing.price_net_stays,
)


def stored_layer_answers(
    spark: SparkSession, data_dir: str, vat_rate: Decimal = Decimal("0.05")
) -> DataFrame:
    """Build all layers at the given VAT rate and return totals for the report, quality and pricing queries on them."""
    inputs = Inputs(spark, data_dir)
    path = Scratch(spark, "warehouse").path
    warehouse = open_warehouse(spark, path)
    lookups = {
        "tariff_bands": inputs.tariff_bands(),
        "discount_schemes": inputs.discount_schemes(),
    }
    medallion.run_from_rows(
        warehouse, inputs.raw_feeds(), inputs.site_map(), lookups, vat_rate=vat_rate
    )
    return compute_result_totals(
        {query.__name__: query(spark, path) for query in _WAREHOUSE_QUERIES}
    )
