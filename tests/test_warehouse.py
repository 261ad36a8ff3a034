"""Star schema, numbering and data checks against SQL statements."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from support import assert_same

from cadence.plans import data_checks, warehouse
from cadence.tables import ACTIVITY_SCHEMA, CATALOG_SCHEMA

CASES = [
    (warehouse.build_dimensions, warehouse.BUILD_DIMENSIONS_SQL),
    (warehouse.encode_fact_keys, warehouse.ENCODE_FACT_KEYS_SQL),
    (warehouse.session_surrogate_keys, warehouse.SESSION_SURROGATE_KEYS_SQL),
    (warehouse.build_content_dimension, warehouse.BUILD_CONTENT_DIMENSION_SQL),
    (data_checks.log_day_quality, data_checks.LOG_DAY_QUALITY_SQL),
    (data_checks.duplicate_event_rows, data_checks.DUPLICATE_EVENT_ROWS_SQL),
    (data_checks.unknown_content_events, data_checks.UNKNOWN_CONTENT_EVENTS_SQL),
    (data_checks.catalog_conflicts, data_checks.CATALOG_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("job,sql", [
    (warehouse.build_star_schema, warehouse.BUILD_STAR_SCHEMA_SQL),
    (warehouse.decode_fact, warehouse.DECODE_FACT_SQL),
    (warehouse.fact_days_slice, warehouse.FACT_DAYS_SLICE_SQL),
], ids=["build_star_schema", "decode_fact", "fact_days_slice"])
def test_star_schema_on_disk(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_fact_slice_prunes_partitions(spark, sf001):
    plan = warehouse.fact_days_slice(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "log_date" in plan


def test_star_schema_rerun_is_idempotent(spark, sf001, scratch_dir):
    first = warehouse.build_star_schema(spark, sf001, root=scratch_dir).count()
    second = warehouse.build_star_schema(spark, sf001, root=scratch_dir).count()
    assert first == second


# Made-up events and catalogue rows for the tests below.
EVENTS = [
    (1, 10, "play", dt.datetime(2025, 3, 3, 8), "tv", "EU", "s1", "2025-03-03"),
    (1, 10, "skip", dt.datetime(2025, 3, 3, 9), "tv", "EU", "s1", "2025-03-03"),
    (2, 11, "play", dt.datetime(2025, 3, 4, 8), "mobile", "US", "s2", "2025-03-04"),
    (3, 11, "play", dt.datetime(2025, 3, 4, 9), None, "US", "s3", "2025-03-04"),
]
CATALOG = [(10, "a", "jazz", 200, "x"), (11, "b", "news", 100, "y")]


def _write_made_up_schema(spark, root, days):
    return warehouse.write_star_schema(
        spark, spark.createDataFrame(EVENTS, ACTIVITY_SCHEMA), spark.createDataFrame(CATALOG, CATALOG_SCHEMA), days, root)


def test_written_schema_answers_sql(spark, scratch_dir):
    """Which devices were used in which region, and for how many seconds of content?"""
    _write_made_up_schema(spark, scratch_dir, ["2025-03-03", "2025-03-04"])
    warehouse.register_star_views(spark, scratch_dir, prefix="made_")
    rows = spark.sql("""
        SELECT region, device, sum(length) AS seconds
        FROM made_fact_logs
        JOIN made_dim_region USING (region_id) JOIN made_dim_device USING (device_id) JOIN made_dim_content USING (content_id)
        GROUP BY ALL""").collect()
    assert sorted(map(tuple, rows)) == [("EU", "tv", 400), ("US", "mobile", 100)]


def test_building_fewer_days_leaves_no_old_ones(spark, scratch_dir):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert _write_made_up_schema(spark, scratch_dir, ["2025-03-03", "2025-03-04"]).count() == 3
        rows = _write_made_up_schema(spark, scratch_dir, ["2025-03-04"]).collect()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [r.log_date for r in rows] == ["2025-03-04"]


def test_correcting_a_day_writes_one_partition(spark, scratch_dir):
    """Made-up corrections: rows of known values are taken in, a new or vanished value changes nothing."""
    days = ["2025-03-03", "2025-03-04"]
    _write_made_up_schema(spark, scratch_dir, days)

    def correct(*events):
        landed = spark.createDataFrame([*EVENTS[:2], *events], ACTIVITY_SCHEMA)
        return warehouse.replace_fact_day(spark, landed, days, scratch_dir, "2025-03-04")

    def rows():
        return sorted((r.log_date, r.user_id, r.device) for r in warehouse.decoded_fact(spark, scratch_dir).collect())

    folder = pathlib.Path(warehouse.schema_folder(spark, scratch_dir), "fact_logs", "log_date=2025-03-03")
    first_day = sorted(folder.iterdir())
    before = [("2025-03-03", 1, "tv"), ("2025-03-03", 1, "tv")]
    assert correct((7, *EVENTS[2][1:]), EVENTS[3])
    assert rows() == [*before, ("2025-03-04", 7, "mobile")]
    assert sorted(folder.iterdir()) == first_day
    assert not correct((8, 11, "play", None, "radio", "US", "s", "2025-03-04"))
    assert not correct()
    assert rows() == [*before, ("2025-03-04", 7, "mobile")]
    assert correct(EVENTS[3], (9, 11, None, None, "mobile", "US", "s", "2025-03-04")) is False  # a null action is new
    assert correct(EVENTS[3], (None, None, "play", None, "mobile", "US", "s", "2025-03-04"))
    assert rows() == [*before, ("2025-03-04", None, "mobile")]


def test_a_build_that_stops_leaves_the_last_one_readable(spark, scratch_dir, monkeypatch):
    """Made-up events of other devices: their dimensions are written, then the fact fails."""
    with pytest.raises(FileNotFoundError):
        warehouse.decoded_fact(spark, scratch_dir)
    _write_made_up_schema(spark, scratch_dir, ["2025-03-03"])
    before = sorted(warehouse.decoded_fact(spark, scratch_dir).collect())

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse.star, "encode_fact_keys", fail)
        with pytest.raises(RuntimeError):
            _write_made_up_schema(spark, scratch_dir, ["2025-03-04"])
    assert sorted(warehouse.decoded_fact(spark, scratch_dir).collect()) == before
    for day, device in (("2025-03-04", "mobile"), ("2025-03-03", "tv")):
        _write_made_up_schema(spark, scratch_dir, [day])
        assert {(r.log_date, r.device) for r in warehouse.decoded_fact(spark, scratch_dir).collect()} == {(day, device)}
