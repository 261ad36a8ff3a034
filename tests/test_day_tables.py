"""Days that are replaced, stopped half way and finished."""

from __future__ import annotations

import pytest

from cadence.sources import day_tables
from cadence.sources.day_tables import DayTable

SCHEMA = "user_id long, log_date string"


def rows(table, spark):
    return sorted((r.log_date, r.user_id) for r in table.read(spark).collect())


@pytest.fixture()
def table(spark, scratch_dir):
    made = DayTable(f"{scratch_dir}/log", SCHEMA)
    spark.createDataFrame([(1, "2025-03-03"), (2, "2025-03-04"), (3, "2025-03-05")], SCHEMA).write.partitionBy("log_date").parquet(made.root)
    return made


def test_replaced_and_emptied_days(spark, table):
    new = table.read(spark).where("user_id = 1").selectExpr("user_id + 10 AS user_id", "log_date")
    table.replace(new, ["2025-03-03", "2025-03-04", "2025-03-09"])
    assert rows(table, spark) == [("2025-03-03", 11), ("2025-03-05", 3)]
    assert sorted(r.user_id for r in spark.read.parquet(table.root).collect()) == [3, 11]  # nothing is left beside the table


@pytest.mark.parametrize("step", ["_announce", "empty_day"])
def test_a_stop_leaves_every_day_readable(spark, table, monkeypatch, step):
    def stop(*_):
        raise RuntimeError("stopped")

    old = [("2025-03-03", 1), ("2025-03-04", 2), ("2025-03-05", 3)]
    new = [("2025-03-03", 9), ("2025-03-05", 3)]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(day_tables.DayTable, step, stop)
        table.replace(spark.createDataFrame([(9, "2025-03-03")], SCHEMA), ["2025-03-03", "2025-03-04"])
    assert rows(table, spark) == (old if step == "_announce" else new)
    table.finish(spark)
    assert rows(table, spark) == (old if step == "_announce" else new)
    table.replace(spark.createDataFrame([(9, "2025-03-03")], SCHEMA), ["2025-03-03", "2025-03-04"])
    assert rows(table, spark) == new
