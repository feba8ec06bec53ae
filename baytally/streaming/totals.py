"""Running totals stored in a table. Sums and counts are additive, so row order and batch boundaries do not matter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.times import month_label, utc_date
from baytally.sources.tables import Load, Table
from baytally.streaming.runner import held


def add_to_totals(
    totals: Table, increments: DataFrame, period: str, key: str, load: Load
) -> None:
    """Add a batch's sums to the totals per ``period`` and ``key``, rewriting only the affected monthly partitions."""
    if totals.holds(load):
        return
    month = month_label(utc_date(F.col(period)))
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in increments.schema
        if field.name not in (period, key)
    ]
    stored_months = totals.partitions()
    if not stored_months:
        totals.append(increments, month, load)
        return
    with held(increments):
        affected_months = stored_months.intersection(
            increments.agg(F.collect_set(month)).first()[0]
        )
        updated_df = (
            totals.read(partitions=affected_months)
            .unionByName(increments)
            .groupBy(period, key)
            .agg(*sum_exprs)
        )
        totals.rewrite(affected_months, updated_df, month, load)
