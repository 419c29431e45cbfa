"""Joins against a side whose size is checked before it is broadcast.

Broadcasting a small side lets the large side be scanned in place, with no
shuffle and no hot key: a join key holding a third of the large side's rows
costs nothing extra when the other side is in every task's memory.  A side
is broadcast only after counting it against a row bound (a ``limit`` plus
``count``, so an oversized side is never read whole); beyond the bound the
caller runs a shuffle join, where adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``None``."""
    return F.broadcast(df) if fits(df, max_rows) else None


def small_or_shuffled(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it fits ``max_rows``, else ``df`` unchanged."""
    small = bounded_broadcast(df, max_rows)
    return df if small is None else small
