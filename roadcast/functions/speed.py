"""Speed averages, speed classes and the free/congested verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast import config


def average_speed(speed_sum: str | Column = "speed_sum", vehicle_count: str | Column = "vehicle_count") -> Column:
    """Average speed of a bucket as a double; null for an empty bucket."""
    s = F.col(speed_sum) if isinstance(speed_sum, str) else speed_sum
    n = F.col(vehicle_count) if isinstance(vehicle_count, str) else vehicle_count
    return F.try_divide(s.cast("double"), n.cast("double"))


def speed_class(avg: Column, class_width: int = config.CLASS_WIDTH, max_class: int = config.MAX_CLASS) -> Column:
    """Class of an average speed: integer part divided by ``class_width``, capped at ``max_class``.

    39.9 gives 3, 40 gives 4, 100 and above give 10. Negative or null averages give null.
    """
    whole = F.floor(avg).cast("long")
    cls = F.least(F.floor(whole / F.lit(class_width)).cast("long"), F.lit(max_class).cast("long"))
    return F.when(avg >= 0, cls.cast("int"))


def verdict(cls: Column, free_above: int = config.FREE_ABOVE_CLASS) -> Column:
    """'free' above ``free_above``, 'congested' at or below it, null for a null class."""
    return F.when(cls > free_above, F.lit("free")).when(cls <= free_above, F.lit("congested"))
