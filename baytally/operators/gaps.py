"""Sequence gap detection: days without payments, and tickets that were never paid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.payment import SITE, business_date
from baytally.operators.rows import union_all

# Ticket numbers have up to 18 digits, or 60 bits. These block sizes cap each window partition at 2^20 rows.
_TICKET_BLOCK_BITS = (20, 40)


def find_sequence_gaps(
    df: DataFrame, key: str, sequence_col: str, block_bits: Sequence[int] = ()
) -> DataFrame:
    """Return the ``first_missing`` and ``last_missing`` value of every gap in each key's sequence.

    Gaps are first found within blocks of ``2 ** block_bits[0]`` values. Each block is then aggregated to its
    minimum and maximum to find the gaps between blocks, repeating at each level up to the whole key.
    """
    distinct_values = df.select(key, sequence_col).distinct()
    ranges = distinct_values.select(
        key, F.col(sequence_col).alias("low"), F.col(sequence_col).alias("high")
    )

    def find_partition_gaps(rows: DataFrame, *partition_cols: str) -> DataFrame:
        prev_high = F.lag("high").over(
            Window.partitionBy(*partition_cols).orderBy("low")
        )
        bounds = rows.select(
            key,
            (prev_high + 1).alias("first_missing"),
            (F.col("low") - 1).alias("last_missing"),
        )
        return bounds.filter(F.col("first_missing") <= F.col("last_missing"))

    gaps_by_level = []
    for bits in block_bits:
        blocks = ranges.withColumn("block", F.shiftright("low", bits))
        gaps_by_level.append(find_partition_gaps(blocks, key, "block"))
        ranges = blocks.groupBy(key, "block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return union_all([*gaps_by_level, find_partition_gaps(ranges, key)])


def find_reporting_gaps(payments: DataFrame) -> DataFrame:
    """Find date ranges in which a site reported no payments, suggesting an outage or a missing upload."""
    active_days = payments.select(
        SITE, F.unix_date(business_date()).alias("day")
    ).dropna()
    first = F.col("first_missing")
    last = F.col("last_missing")
    return find_sequence_gaps(active_days, SITE, "day").select(
        SITE,
        F.date_from_unix_date(first).alias("gap_start"),
        F.date_from_unix_date(last).alias("gap_end"),
        (last - first + 1).alias("missing_days"),
    )


def find_ticket_gaps(payments: DataFrame) -> DataFrame:
    """Find ranges of ticket numbers that a barrier must have issued but that have no matching payment.

    Only tickets of the form ``TKT-<the site's ticket_prefix>-<number>`` are considered.
    """
    ticket = F.col("ticket_number")
    prefix = F.concat(F.lit("TKT-"), "ticket_prefix", F.lit("-"))
    digits = F.substr(ticket, F.length(prefix) + 1)
    tickets = payments.filter(
        ticket.startswith(prefix) & digits.rlike(r"^[0-9]{1,18}\z")
    )
    gaps = find_sequence_gaps(
        tickets.withColumn("number", digits.try_cast("long")),
        SITE,
        "number",
        _TICKET_BLOCK_BITS,
    )
    return gaps.withColumn(
        "missing_tickets", F.col("last_missing") - F.col("first_missing") + 1
    )
