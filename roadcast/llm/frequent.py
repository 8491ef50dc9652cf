"""The most frequent rows of a count table, at most a given number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """Rows of ``counts`` with the highest ``column``, never more than ``most``.

    The cut lies between steps of a fifth of a doubling, found from a histogram, so no task
    sorts or gathers the table; rows at the cut are left out together. ``counts`` is read
    twice and should be stored.
    """
    step = F.floor(F.log2(F.col(column)) * 5)
    taken, cut = 0, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.col("step").desc()).collect():
        if row["step"] is None or taken + row["count"] > most:
            break
        taken, cut = taken + row["count"], row["step"]
    return counts.where(F.lit(False) if cut is None else step >= cut)
