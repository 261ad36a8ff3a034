"""Days that come from day files are written where they are read, without a shuffle. All events are made up."""

from __future__ import annotations

import pathlib

import pytest

from cadence.plans import erasure, warehouse

DAYS = ["2025-03-03", "2025-03-04", "2025-03-06"]


def write_raw(root: str, days: list[str], users: range = range(1, 5)) -> str:
    for day in days:
        folder = pathlib.Path(root, day)
        folder.mkdir(parents=True)
        for part in range(2):
            lines = [f"{user},1,play,{day} 10:0{part}:00,tv,EU,s{user}\n" for user in users]
            (folder / f"log-{part}.csv").write_text("user_id,content_id,action,timestamp,device,region,session_id\n" + "".join(lines))
    return root


@pytest.fixture()
def dealt_out(spark, monkeypatch):
    """The hints by which rows were brought together for a write."""
    kind, given = type(spark.range(0)), []
    plain = kind.hint
    monkeypatch.setattr(kind, "hint", lambda df, name, *columns: given.append(name) or plain(df, name, *columns))
    return given


@pytest.fixture()
def catalog(spark, scratch_dir) -> str:
    path = f"{scratch_dir}/catalog.parquet"
    spark.createDataFrame([(1, "Song", "Pop", 200, "Band")], "content_id long, title string, category string, length int, artist string").write.parquet(path)
    return path


def counts(rows) -> dict[str, int]:
    return {r.log_date: r["count"] for r in rows.groupBy("log_date").count().collect()}


def test_warehouse_run(spark, scratch_dir, catalog, dealt_out):
    fact, _ = warehouse.warehouse_run(spark, write_raw(f"{scratch_dir}/raw", DAYS), catalog, f"{scratch_dir}/warehouse")
    assert counts(fact) == dict.fromkeys(DAYS, 8)
    assert "rebalance" not in dealt_out


def test_corrected_day(spark, scratch_dir, catalog, dealt_out):
    root = f"{scratch_dir}/warehouse"
    warehouse.warehouse_run(spark, write_raw(f"{scratch_dir}/raw", DAYS), catalog, root)
    dealt_out.clear()
    corrected = write_raw(f"{scratch_dir}/corrected", DAYS[1:2], range(7, 9))
    assert counts(warehouse.reland_day(spark, corrected, root, DAYS[1])) == {DAYS[1]: 4}
    assert counts(warehouse.decoded_fact(spark, f"{root}/star")) == {DAYS[0]: 8, DAYS[1]: 4, DAYS[2]: 8}
    assert "rebalance" not in dealt_out


def test_erased_listeners(spark, scratch_dir, catalog, dealt_out):
    root = f"{scratch_dir}/warehouse"
    warehouse.warehouse_run(spark, write_raw(f"{scratch_dir}/raw", DAYS), catalog, root)
    dealt_out.clear()
    gone = spark.createDataFrame([(2,), (99,)], "user_id long")
    assert sorted(map(tuple, erasure.erase_listeners(spark, root, gone).collect())) == [(day, 2, 6, 2, 6) for day in DAYS]
    assert "rebalance" not in dealt_out
