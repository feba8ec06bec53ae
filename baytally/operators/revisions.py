"""Control totals for auditing the effect of a run or correction."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baytally.functions.measures import total, total_or_zero
from baytally.functions.money import MONEY_TYPE
from baytally.functions.payment import SITE
from baytally.operators.rows import union_all
from baytally.sources.stored_payments import MONTH_COLUMN


def compute_result_totals(
    results: Mapping[str, DataFrame], by_provider: bool = False
) -> DataFrame:
    """Compute each named result's ``row_count`` and the ``total`` of each of its count and money columns.

    With ``by_provider``, totals are grouped by provider, which is null for results without a provider column.
    """

    def compute_totals(result_name: str, df: DataFrame) -> DataFrame:
        provider = (
            F.col("provider")
            if "provider" in df.columns
            else F.lit(None).cast("string").alias("provider")
        )
        measures = [
            name for name, dtype in df.dtypes if dtype in ("bigint", MONEY_TYPE)
        ]
        sums = (
            F.struct(
                F.lit(name).alias("column_name"),
                F.sum(name).cast(MONEY_TYPE).alias("total"),
            )
            for name in measures
        )
        grouped = df.groupBy(provider) if by_provider else df.groupBy()
        aggregated = grouped.agg(
            F.count("*").alias("row_count"), F.array(*sums).alias("sums")
        )
        return aggregated.select(
            F.lit(result_name).alias("question"), "*", F.inline("sums")
        )

    keys = ["question", "provider"] if by_provider else ["question"]
    totals = (
        compute_totals(*item).select(*keys, "column_name", "row_count", "total")
        for item in results.items()
    )
    return union_all(totals)


def compare_delivery_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare counts and amounts by provider, source file and month across two versions of the stored payments."""
    keys = ["provider", F.col("_source_file").alias("source_file"), MONTH_COLUMN]
    sides = {"before": before, "after": after}
    combined = union_all(
        df.select(*keys, "amount_paid", F.lit(side).alias("side"))
        for side, df in sides.items()
    )
    return combined.groupBy("provider", "source_file", MONTH_COLUMN).agg(
        *(
            F.count_if(F.col("side") == side).alias(f"payments_{side}")
            for side in sides
        ),
        *(
            total_or_zero(F.when(F.col("side") == side, F.col("amount_paid"))).alias(
                f"paid_{side}"
            )
            for side in sides
        ),
    )


def summarise_remapped_revenue(remapped: DataFrame) -> DataFrame:
    """Aggregate payments affected by a site mapping change, by month, provider, old site and new site."""
    grouped = remapped.filter("changed").groupBy(
        MONTH_COLUMN, "provider", "old_site_id", F.col(SITE).alias("new_site_id")
    )
    return grouped.agg(
        F.count("*").alias("payments"),
        total("amount_paid").alias("total_amount_paid"),
        F.sum("paid_duration_minutes").alias("total_paid_minutes"),
    )
