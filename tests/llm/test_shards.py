"""Shuffled places are a permutation; shards are even and don't depend on the row order."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from cadence.llm.jobs import sharded_documents
from cadence.llm.shards import shuffled_places, with_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 1000, 4097])
def test_places_are_a_permutation(total):
    numbers = np.arange(total)
    places = shuffled_places(numbers, total, seed=4)
    assert sorted(places) == numbers.tolist()
    assert (places == shuffled_places(numbers, total, seed=4)).all()
    assert total < 64 or (places != shuffled_places(numbers, total, seed=5)).any()


def test_shards_are_even_and_reproducible(spark):
    rows = [(k // 2 if k % 10 else None, "same", "old") for k in range(103)]
    def slots(order):
        placed = with_shards(spark.createDataFrame(order, "id long, text string, shard string"), ["id", "text"], 7)
        return sorted((r.shard, r.slot, r.id is None, r.id or 0) for r in placed.collect())
    first = slots(rows)
    assert first == slots(rows[::-1])
    by_shard = defaultdict(list)
    for shard, slot, *_ in first:
        by_shard[shard].append(slot)
    assert set(by_shard) == set(range(7)) and all(s == list(range(len(s))) for s in by_shard.values())
    assert {len(s) for s in by_shard.values()} == {14, 15}
    assert with_shards(spark.createDataFrame([], "id long"), ["id"], 3).count() == 0


def test_shards_hold_whole_documents(spark, scratch_dir):
    rows = [(k if k else None, None if k == 5 else f"text {k} " * (k * 50), "en") for k in range(60)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    listed = sharded_documents(spark, scratch_dir)
    files = listed.inputFiles()
    assert len({file.split("/")[-2] for file in files}) == 24
    assert sorted(map(str, spark.read.parquet(*files).select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert {r.doc_id: r.size for r in listed.collect()} == {k: len((text or "").encode()) + 8 for k, text, _ in rows}
