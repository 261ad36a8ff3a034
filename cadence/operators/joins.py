"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes of its values, that is shipped to every task.
BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only after adding up that its values are small enough.

    Meant for materialised dimension tables, which are cheap to scan. Above the limit the
    planner keeps a shuffle join, with adaptive execution splitting skewed partitions.
    """
    sizes = [F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)) + 8 for name in df.columns]
    total = df.agg(F.sum(sum(sizes, F.lit(0)))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df
