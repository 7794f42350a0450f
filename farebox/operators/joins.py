"""Size-checked broadcast for the small side of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (rows) that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The side is counted first; above the limit it is left to a shuffle join,
    where adaptive execution splits skewed keys.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
