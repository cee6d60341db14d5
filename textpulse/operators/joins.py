"""Joins against small reference tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reference tables up to this many rows are broadcast to every task; larger
# ones fall back to a shuffled join chosen by Spark.
MAX_BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else as is."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_rows: int = 100_000) -> list:
    """The values of one column of a small table, refusing tables over ``max_rows``."""
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} values in {column}; use a join instead")
    return [r[0] for r in rows]
