"""Join helpers that broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a small side (one row per file, per split, per code) is broadcast.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    The count runs one small job over ``df``. Above the bound the caller's join shuffles, and
    adaptive execution splits any skewed partition at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def fixed_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is fixed by construction, such as a literal code list."""
    return F.broadcast(df)
