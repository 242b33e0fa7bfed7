"""Joins against dimension-sized tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast. Dimension rows here are a
# few hundred bytes, so this keeps a broadcast well under a hundred megabytes.
MAX_BROADCAST_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted by a cheap limit)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_join(left: DataFrame, right: DataFrame, on: str | list | Column, how: str = "left",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``left`` to a dimension-like ``right``.

    ``right`` is broadcast when its row count is within the bound, so the fact
    side keeps its partitioning and a hot key never lands in one task. Beyond the
    bound the join is a shuffle join and adaptive execution splits skewed keys.
    """
    if fits_broadcast(right, max_rows):
        right = F.broadcast(right)
    return left.join(right, on, how)
