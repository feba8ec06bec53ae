"""Site occupancy: the number of vehicles parked at the same time.

Each stay becomes a +1 and a -1 delta, regardless of its duration. Deltas are aggregated per timestamp before
any window function runs, so window partition size is bounded by the time range rather than by traffic.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.measures import percent
from baytally.functions.payment import SITE, is_barrierless
from baytally.functions.times import DAY, HOUR, add_minutes
from baytally.operators.rows import repeat_rows


def _build_stay_intervals(payments: DataFrame) -> DataFrame:
    """Return stays as half-open ``[start, end)`` intervals in epoch seconds. Prepaid stays use the paid duration."""
    paid_at = F.col("transaction_time")
    paid_until = add_minutes(paid_at, F.col("paid_duration_minutes"))
    start = F.when(is_barrierless(), paid_at).otherwise(F.col("entry_timestamp"))
    end = F.when(is_barrierless(), paid_until).otherwise(F.col("exit_timestamp"))
    stays = payments.select(
        SITE,
        "capacity",
        F.unix_seconds(start).alias("start"),
        F.unix_seconds(end).alias("end"),
    )
    return stays.filter(F.col(SITE).isNotNull() & (F.col("start") < F.col("end")))


def _occupancy_deltas(start: Column, end: Column) -> Column:
    """Explode each stay into two (``at``, ``step``) rows: +1 at ``start`` and -1 at ``end``."""
    entry_event = F.struct(start.alias("at"), F.lit(1).alias("step"))
    exit_event = F.struct(end.alias("at"), F.lit(-1).alias("step"))
    return F.inline(F.array(entry_event, exit_event))


def hourly_occupancy(payments: DataFrame) -> DataFrame:
    """Return each site's vehicle count at the start of every hour, omitting zero counts."""
    by_hour = Window.partitionBy(SITE).orderBy("at")
    occupancy = (
        _build_stay_intervals(payments)
        .select(
            SITE,
            "capacity",
            _occupancy_deltas(
                F.ceil(F.col("start") / HOUR), F.ceil(F.col("end") / HOUR)
            ),
        )
        .groupBy(SITE, "capacity", "at")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "vehicles": F.sum("step").over(by_hour),
                "hours": F.lead("at").over(by_hour) - F.col("at"),
            }
        )
        .filter(F.col("vehicles") > 0)
        .withColumn("occupancy_pct", percent(F.col("vehicles"), F.col("capacity")))
    )
    hour_start = F.timestamp_seconds((F.col("at") + F.col("copy")) * HOUR).alias(
        "hour_start"
    )
    return repeat_rows(occupancy, "hours").select(
        SITE, hour_start, "vehicles", "capacity", "occupancy_pct"
    )


def compute_daily_peak_occupancy(payments: DataFrame) -> DataFrame:
    """Compute peak occupancy and when it was first reached, for each site and day with arrivals.

    A running total is computed within each day, relative to its opening occupancy. Opening occupancy is then
    the cumulative net change of the preceding days, which needs only one row per day.
    """
    delta, day = F.col("step"), F.col("day")
    per_second = (
        _build_stay_intervals(payments)
        .select(SITE, _occupancy_deltas(F.col("start"), F.col("end")))
        .groupBy(SITE, "at")
        .agg(F.sum(delta).alias("step"), F.count_if(delta > 0).alias("arrivals"))
        .withColumn("day", F.floor(F.col("at") / DAY))
        .withColumn(
            "rise", F.sum(delta).over(Window.partitionBy(SITE, day).orderBy("at"))
        )
    )
    per_day = per_second.groupBy(SITE, day).agg(
        F.sum(delta).alias("step"),
        F.sum("arrivals").alias("arrivals"),
        F.min("at").alias("first_change"),
        F.max("rise").alias("rise"),
        F.max_by("at", F.struct("rise", -F.col("at"))).alias("risen_at"),
    )
    opening_occupancy = F.sum(delta).over(Window.partitionBy(SITE).orderBy(day)) - delta
    is_peak_at_opening = (F.col("rise") <= 0) & (F.col("first_change") > day * DAY)
    peaks = per_day.select(
        SITE,
        F.date_from_unix_date(day.cast("int")).alias("stay_date"),
        "arrivals",
        (
            opening_occupancy + F.when(is_peak_at_opening, 0).otherwise(F.col("rise"))
        ).alias("peak_vehicles"),
        F.timestamp_seconds(
            F.when(is_peak_at_opening, day * DAY).otherwise(F.col("risen_at"))
        ).alias("peak_at"),
    )
    return peaks.filter(F.col("arrivals") > 0)
