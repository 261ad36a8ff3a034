"""A reproducible shuffle of a table into shards.

Rows are numbered in an order of their own, so the number of a row doesn't depend on files or
partitions. A Feistel network permutes the numbers: it mixes the two halves of a number's bits
for a few rounds and can be undone. Numbers that leave the range are mixed again until they
are back in it (cycle walking), which keeps the permutation of exactly the table's rows. The
place ``p`` of a row gives its shard ``p % shards`` and its slot there, ``p // shards``; so
shards differ by at most one row, and where a row lies can be computed from its number alone.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.ordering import running_totals
from cadence.session import new_work_folder

ROUNDS = 6


def _mixed(half: np.ndarray, key: np.uint64) -> np.ndarray:
    half = (half + key) * np.uint64(0x9E3779B97F4A7C15)
    half = (half ^ (half >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return half ^ (half >> np.uint64(29))


def shuffled_places(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """Where a permutation of 0 .. ``total - 1`` that ``seed`` chooses takes each number."""
    bits = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    away = np.arange(len(out))
    while len(away):
        left, right = out[away] >> bits, out[away] & mask
        for key in keys:
            left, right = right, left ^ (_mixed(right, key) & mask)
        out[away] = (left << bits) | right
        away = away[out[away] >= total]
    return out.astype(np.int64)


def with_shards(rows: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with columns shard (0 .. ``shards - 1``) and slot (0, 1, ... in each shard).

    ``order`` names the columns that tell rows apart; rows equal in all of them may trade
    places, which changes nothing but where their other columns go. Nulls come first. Columns
    shard and slot that the table has already are replaced.

    Only the columns in ``order`` are sorted; whole rows move once, to the numbers found for
    them. ``rows`` is read more than once and must be the same each time.
    """
    if shards < 1:
        raise ValueError(f"shards must be 1 or more, got {shards}")
    keyed = rows.drop("shard", "slot").withColumn("_key", F.struct(*order))
    keys = running_totals(keyed.groupBy("_key").agg(F.count("*").alias("_rows")), "_rows", ["_key"])
    total = rows.count()
    place = F.arrow_udf(lambda n: pa.array(shuffled_places(n.to_numpy() - 1, total, seed)), "long")
    equal = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    numbered = keyed.join(keys.select("_key", "_before"), "_key").withColumn("_place", F.col("_before") + equal)
    placed = numbered.drop("_key", "_before").withColumn("_place", place("_place"))
    return placed.withColumns({
        "shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / F.lit(shards)),
    }).drop("_place")


def write_shards(placed: DataFrame) -> DataFrame:
    """Write rows that have a shard and slot to a folder for each shard, every file in the order
    of slots, and read them back."""
    path = new_work_folder(placed.sparkSession, "shards")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
