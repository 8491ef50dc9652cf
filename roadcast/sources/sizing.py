"""Size-checked broadcast: broadcast a side only after proving it is small.

Configuration tables (neighbour lists, model weights, requests) are usually tiny
but grow with the deployment. ``bounded_broadcast`` counts at most ``max_rows + 1``
rows; under the bound the side is broadcast, over it the DataFrame is returned
unchanged and Spark plans a shuffle join (with AQE free to re-plan at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for narrow rows (a few ids and numbers, well under 100 bytes each):
# 200,000 rows stay within a few tens of MB on every executor.
DEFAULT_MAX_ROWS = 200_000


def is_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven to hold at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df
