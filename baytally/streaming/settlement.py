"""Streaming reconciliation that tracks card payments not settled by an acquirer within the settlement term."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from baytally.functions.money import STANDARD_VAT_RATE
from baytally.functions.times import month_label
from baytally.operators import settlement
from baytally.operators.conform import conform
from baytally.operators.rows import union_all
from baytally.operators.settlement import CARD_PAYMENT_KEY, SETTLEMENT_TERM_DAYS
from baytally.session import run_all
from baytally.sources.feeds import CURRENT, Feed
from baytally.sources.inputs import SETTLEMENT_LINES_SCHEMA
from baytally.sources.tables import Load, Table
from baytally.streaming.runner import (
    TriggerConfig,
    held,
    read_inbox,
    read_uploads,
    start,
)


def _get_candidate_months(
    batch: DataFrame, term_days: int
) -> tuple[set[str], set[str]]:
    """Return the settlement months that could match the batch's payments and the due months that could match its sales."""

    def collect_months(date_col: str, offsets: Column) -> Column:
        date_ranges = F.transform(
            F.collect_set(date_col),
            lambda day: F.transform(offsets, lambda offset: F.date_add(day, offset)),
        )
        return F.array_distinct(F.transform(F.flatten(date_ranges), month_label))

    lookback = F.sequence(F.lit(-term_days), F.lit(0))
    lookahead = F.sequence(F.lit(0), F.lit(term_days))
    sale_months, due_months = batch.agg(
        collect_months("due_date", lookback),
        collect_months("settlement_date", lookahead),
    ).first()
    return set(sale_months), set(due_months)


def apply_batch(
    unsettled_table: Table,
    sales_table: Table,
    batch: DataFrame,
    load: Load,
    term_days: int,
) -> None:
    """Reconcile a micro-batch of card payments (rows with a ``due_date``) and sales (rows with a ``settlement_date``).

    New payments and candidate unsettled payments are matched against new sales and candidate stored sales. Both
    tables are partitioned by month, and only months that could contain a match are read. Rows are deduplicated
    before being shuffled or stored, so an error message repeated in place of a reference yields one sale per day.
    """
    due_date = F.col("due_date")
    settlement_date = F.col("settlement_date")
    new_payments_df = batch.filter(due_date.isNotNull()).select(
        *CARD_PAYMENT_KEY, due_date
    )
    new_sales_df = (
        batch.filter(settlement_date.isNotNull())
        .select("psp_reference", settlement_date)
        .distinct()
    )
    unsettled_table.create(new_payments_df.schema)
    sales_table.create(new_sales_df.schema)

    sale_months, due_months = _get_candidate_months(batch, term_days)
    # A payment's due month is one of its candidate settlement months, so these partitions also hold its earlier duplicates.
    affected_months = unsettled_table.partitions() & (sale_months | due_months)
    pending_df = new_payments_df.unionByName(
        unsettled_table.read(partitions=affected_months)
    )
    prior_sales_df = settlement.find_candidate_sales(
        sales_table.read(partitions=sale_months), new_payments_df, term_days
    )
    unsettled_df = settlement.find_unsettled_payments(
        pending_df, new_sales_df.unionByName(prior_sales_df), term_days
    )
    writes = [
        partial(sales_table.append, new_sales_df, month_label(settlement_date), load),
        partial(
            unsettled_table.rewrite,
            affected_months,
            unsettled_df,
            month_label(due_date),
            load,
        ),
    ]
    run_all(batch.sparkSession, writes)


def start_matching(
    inbox_dir: str,
    unsettled_table: Table,
    sales_table: Table,
    *,
    feeds: Sequence[Feed] = CURRENT.feeds,
    vat_rate: Decimal = STANDARD_VAT_RATE,
    term_days: int = SETTLEMENT_TERM_DAYS,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain ``unsettled_table``, the payments with no on-time sale in ``<inbox_dir>/settlement_lines``.

    Either side may arrive months after the other. A stream-stream join would have to evict rows at a watermark
    or keep unbounded executor state, so previously seen sales are stored in ``sales_table`` instead.
    """
    spark = unsettled_table.spark
    payments_df = union_all(
        conform(read_uploads(spark, inbox_dir, feed, pace), feed, vat_rate)
        for feed in feeds
    )
    lines_df = read_inbox(
        spark, f"{inbox_dir}/settlement_lines", SETTLEMENT_LINES_SCHEMA, pace
    )
    combined_df = settlement.get_card_payments(payments_df, term_days).unionByName(
        settlement.sales(lines_df), allowMissingColumns=True
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        with held(batch):
            apply_batch(unsettled_table, sales_table, batch, load, term_days)

    return start(
        combined_df, "payments_and_lines", unsettled_table, process_batch, pace
    )
