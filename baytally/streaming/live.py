"""Registry of streaming jobs, each configured with its default tables in a single layer."""

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.sources.feeds import Feed
from baytally.sources.inputs import Inputs
from baytally.sources.layers import Layer
from baytally.sources.stored_payments import UNIFIED_TABLE
from baytally.streaming.faults import start_quality_monitor
from baytally.streaming.ingest import start_cleansing, start_landing
from baytally.streaming.revenue import start_hourly_revenue
from baytally.streaming.runner import TriggerConfig
from baytally.streaming.settlement import start_matching

HOURLY_REVENUE_TABLE = "hourly_site_revenue"
QUARANTINE_TABLE = "late_and_undated_rows"
COUNTED_PAYMENTS_TABLE = "counted_payments"
FEED_FAULTS_TABLE = "feed_faults"
UNSETTLED = "unsettled_payments"
SALES_TABLE = "settled_sales"


class StreamingJobConfig(NamedTuple):
    """Shared job settings: input directory, output layer, ``lookups`` (feeds, site map, tariffs) and VAT rate."""

    inbox: str
    layer: Layer
    lookups: Inputs
    vat_rate: Decimal = STANDARD_VAT_RATE

    @property
    def feeds(self) -> tuple[Feed, ...]:
        """The feeds to ingest."""
        return self.lookups.generation.feeds


def _start_landing_job(
    setup: StreamingJobConfig, pace: TriggerConfig
) -> list[StreamingQuery]:
    return start_landing(setup.inbox, setup.layer, setup.feeds, pace)


def _start_cleansing_job(
    setup: StreamingJobConfig, pace: TriggerConfig
) -> list[StreamingQuery]:
    lookups = setup.lookups
    tables = (
        setup.layer.table(UNIFIED_TABLE),
        lookups.site_map(),
        lookups.tariff_bands(),
    )
    return start_cleansing(
        setup.inbox,
        *tables,
        generation=lookups.generation,
        vat_rate=setup.vat_rate,
        pace=pace
    )


def _start_revenue_job(
    setup: StreamingJobConfig, pace: TriggerConfig
) -> list[StreamingQuery]:
    tables = (
        *map(
            setup.layer.table,
            (HOURLY_REVENUE_TABLE, QUARANTINE_TABLE, COUNTED_PAYMENTS_TABLE),
        ),
        setup.lookups.site_map(),
    )
    return [
        start_hourly_revenue(
            setup.inbox, *tables, feeds=setup.feeds, vat_rate=setup.vat_rate, pace=pace
        )
    ]


def _start_faults_job(
    setup: StreamingJobConfig, pace: TriggerConfig
) -> list[StreamingQuery]:
    tables = setup.layer.table(FEED_FAULTS_TABLE), setup.lookups.site_map()
    return [start_quality_monitor(setup.inbox, *tables, feeds=setup.feeds, pace=pace)]


def _start_settlement_job(
    setup: StreamingJobConfig, pace: TriggerConfig
) -> list[StreamingQuery]:
    tables = setup.layer.table(UNSETTLED), setup.layer.table(SALES_TABLE)
    return [
        start_matching(
            setup.inbox, *tables, feeds=setup.feeds, vat_rate=setup.vat_rate, pace=pace
        )
    ]


JOBS: dict[str, Callable[[StreamingJobConfig, TriggerConfig], list[StreamingQuery]]] = {
    "landing": _start_landing_job,
    "cleansing": _start_cleansing_job,
    "revenue": _start_revenue_job,
    "faults": _start_faults_job,
    "settlement": _start_settlement_job,
}


def start_job(
    name: str, setup: StreamingJobConfig, pace: TriggerConfig = TriggerConfig()
) -> list[StreamingQuery]:
    """Start the named job from :data:`JOBS`, resuming from its checkpoint if one exists."""
    setup.layer.create()
    return JOBS[name](setup, pace)
