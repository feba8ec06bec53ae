"""Cleansing rules for exit times and stay durations. Each feed definition selects the rules it needs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from baytally.functions.times import minutes_between


def exit_as_sent(entered: Column, left: Column) -> Column:
    """Return the reported exit time unchanged."""
    return left


def exit_unless_early(entered: Column, left: Column) -> Column:
    """Return the exit time, or null if it is strictly before the entry time, which indicates a clock fault."""
    return F.when(left < entered, None).otherwise(left)


def minutes_as_sent(minutes: Column, entered: Column, left: Column) -> Column:
    """Return the reported duration unchanged."""
    return minutes


def positive_or_elapsed(minutes: Column, entered: Column, left: Column) -> Column:
    """Return the reported duration if positive, otherwise the minutes between entry and exit."""
    return F.when(minutes > 0, minutes).otherwise(minutes_between(entered, left))


def absolute_or_elapsed(minutes: Column, entered: Column, left: Column) -> Column:
    """Apply :func:`positive_or_elapsed` to the absolute duration, for equipment that sometimes flips its sign."""
    return positive_or_elapsed(F.abs(minutes), entered, left)
