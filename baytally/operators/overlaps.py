"""Detect overlapping stays at different sites, which suggest a cloned or misread plate.

A self-join on plate would be quadratic for a placeholder plate. Instead, a sweep-line pass processes entries and exits
in time order, partitioned by hour. The same pass over one aggregated row per hour and site then carries over the stays
still open from earlier hours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baytally.functions.payment import SITE
from baytally.functions.times import HOUR
from baytally.operators.rows import disable_broadcast
from baytally.operators.vehicles import STAY_KEYS, filter_camera_stays

_PLATE_HOUR_SITE_KEYS = ["plate", "hour", SITE]


def _build_stay_events(payments: DataFrame) -> DataFrame:
    """Explode each distinct stay into an entry event (``step`` 1, with its ``exit``) and an exit event (``step`` -1)."""

    def build_event(time_col: str, delta: int, exit_time: Column) -> Column:
        return F.struct(
            F.unix_seconds(time_col).alias("at"),
            F.lit(delta).alias("step"),
            exit_time.alias("exit"),
        )

    entry_event = build_event("entry_timestamp", 1, F.col("exit_timestamp"))
    exit_event = build_event("exit_timestamp", -1, F.lit(None).cast("timestamp"))
    stays = filter_camera_stays(payments).select(*STAY_KEYS).distinct()
    events = stays.select("plate", SITE, F.inline(F.array(entry_event, exit_event)))
    return events.withColumn("hour", F.floor(F.col("at") / HOUR))


def _with_other_site_stays(
    events: DataFrame, keys: Sequence[str], time_col: str, through: int
) -> DataFrame:
    """Add ``open_elsewhere`` and ``latest_other_exit``, computed over the other sites in each ``keys`` partition.

    Each event has a ``step`` (the change in open stays) and the latest ``exit`` of the stays that it opens.
    Its window frame ends at its own ``time_col`` value plus ``through``, inclusive.

    The latest exit at another site is the running maximum, unless that belongs to the event's own site. Then it
    is the runner-up: the maximum of the earlier exit in each comparison between the leading site and a different one.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    running_window = window.rangeBetween(Window.unboundedPreceding, through)
    site_window = (
        Window.partitionBy(*keys, SITE)
        .orderBy(time_col)
        .rangeBetween(Window.unboundedPreceding, through)
    )
    site, exit_time = F.col(SITE), F.col("exit")
    latest_exit_and_site = F.max(
        F.when(exit_time.isNotNull(), F.struct(exit_time, site))
    )
    running_stats = events.withColumns(
        {
            "_leader_before": latest_exit_and_site.over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_leader": latest_exit_and_site.over(running_window),
            "_open": F.sum("step").over(running_window),
        }
    )
    is_non_leader_entry = exit_time.isNotNull() & (
        site != F.col("_leader_before")[SITE]
    )
    runner_up = F.max(
        F.when(is_non_leader_entry, F.least(exit_time, "_leader_before.exit"))
    ).over(running_window)
    return running_stats.select(
        *events.columns,
        F.when(F.col("_leader")[SITE] == site, runner_up)
        .otherwise(F.col("_leader.exit"))
        .alias("latest_other_exit"),
        (F.zeroifnull("_open") - F.zeroifnull(F.sum("step").over(site_window))).alias(
            "open_elsewhere"
        ),
    )


def _find_open_stays_at_hour_start(events: DataFrame) -> DataFrame:
    """For each hour in which a plate enters a site, summarise any stays it has open elsewhere as the hour starts."""
    hourly_events = events.groupBy(*_PLATE_HOUR_SITE_KEYS).agg(
        F.sum("step").alias("step"), F.max("exit").alias("exit")
    )
    return (
        _with_other_site_stays(hourly_events, ["plate"], "hour", through=-1)
        .filter((F.col("open_elsewhere") > 0) & F.col("exit").isNotNull())
        .select(
            *_PLATE_HOUR_SITE_KEYS,
            F.col("open_elsewhere").alias("carried"),
            F.col("latest_other_exit").alias("carried_exit"),
        )
    )


def find_overlapping_stays(payments: DataFrame) -> DataFrame:
    """Find stays that began while the same plate had stays open at other sites, with their count and latest exit."""
    events = _build_stay_events(payments)
    entries = _with_other_site_stays(events, ["plate", "hour"], "at", through=0).filter(
        F.col("step") > 0
    )
    return (
        entries.join(
            disable_broadcast(_find_open_stays_at_hour_start(events)),
            _PLATE_HOUR_SITE_KEYS,
            "left",
        )
        .select(
            "plate",
            SITE,
            F.timestamp_seconds("at").alias("entry_timestamp"),
            F.col("exit").alias("exit_timestamp"),
            (F.col("open_elsewhere") + F.zeroifnull("carried")).alias("open_elsewhere"),
            F.greatest("latest_other_exit", "carried_exit").alias("latest_other_exit"),
        )
        .filter(F.col("open_elsewhere") > 0)
    )
