"""Ordering operators: ranked top-k and distributed numbering in a total order.

``top_k`` keeps a fixed number of rows, so Spark plans it as a per-partition top-k followed
by one small merge (TakeOrderedAndProject); the rank is then numbered over those k rows only.

``number_rows`` numbers all rows of a table in a total order without ever sending the table
through one task: the rows are range-partitioned and sorted, frozen with a reliable
checkpoint (so the partition boundaries cannot change between the two uses below), each
partition's row count becomes an offset, and every row's number is its partition offset plus
its position inside the partition. Only the per-partition counts - one row per partition and
group - are combined in a single place, and they are broadcast back.

``running_totals`` applies the same scheme to weighted prefix sums (exact quantiles over a
value histogram).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position here


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with ranks 1..k (all rows when k is None)."""
    if k is None:
        ranked = number_rows(df, order, name=rank_col)
        return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))
    if k < 0:
        raise ValueError(f"k must be 0 or more, got {k}")
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_number",
    within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1, 2, ... in ``order``, restarting for each ``within`` group.

    The order should be total (distinct keys) for the numbers to be reproducible. ``within``
    is meant for a handful of groups: the broadcast offset table has at most one row per
    partition plus one per group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(c) for c in within]
    staged = (
        df.repartitionByRange(n, *group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    staged = staged.withColumn("_part", F.shiftright(F.col("_mid"), _POSITION_BITS))
    stats = staged.groupBy("_part", *within).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    offsets = offsets.select("_part", *within, "_first", "_offset")
    joined = _join_offsets(staged, offsets, within)
    return joined.withColumn(
        name, F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    ).drop("_part", "_first", "_offset", "_mid")


def _join_offsets(rows: DataFrame, offsets: DataFrame, within: Sequence[str]) -> DataFrame:
    """Attach each (partition, group)'s offset; groups match null-safely."""
    renamed = offsets.select(
        F.col("_part").alias("_o_part"), *[F.col(c).alias(f"_o_{c}") for c in within],
        *[c for c in offsets.columns if c not in ("_part", *within)],
    )
    cond = F.col("_part") == F.col("_o_part")
    for c in within:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = rows.join(F.broadcast(renamed), cond, "inner")
    return joined.drop("_o_part", *[f"_o_{c}" for c in within])


def running_totals(
    df: DataFrame,
    weight: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_before`` and ``_through``: the sum of ``weight`` over rows earlier in ``order``
    (within each ``within`` group), excluding and including the row itself.

    Used for exact quantiles over a value histogram. Same partition-offset scheme as
    ``number_rows``; the in-partition running sum is a window over one partition's rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*within, *order]
    staged = (
        df.repartitionByRange(n, *keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_window = Window.partitionBy("_part", *within).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumn("_local", F.sum(weight).over(local_window))
    stats = staged.groupBy("_part", *within).agg(F.sum(weight).alias("_psum"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_psum").over(earlier), F.lit(0)))
    offsets = offsets.select("_part", *within, "_offset")
    joined = _join_offsets(local, offsets, within)
    through = F.col("_offset") + F.col("_local")
    return (
        joined.withColumn("_through", through)
        .withColumn("_before", through - F.col(weight))
        .drop("_part", "_local", "_offset")
    )
