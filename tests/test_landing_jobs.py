"""Load requests, exports and the catalogue snapshot against SQL statements."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from cadence.functions.dates import day_text_status


def test_day_text_rules(spark):
    cases = {
        "2024-02-29": "ok", "2000-02-29": "ok", "0000-02-29": "ok",
        "1900-02-29": "bad_day", "2025-04-31": "bad_day", "2025-01-00": "bad_day",
        "2025-13-01": "bad_month", "2025-00-10": "bad_month",
        "2025-3-4": "bad_format", "2025/03/04": "bad_format", " 2025-03-04": "bad_format",
        "2025-03-04\n": "bad_format", "２０２５-03-04": "bad_format", None: "bad_format",
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.s for r in df.select("d", day_text_status("d").alias("s")).collect()}
    assert got == cases


def test_a_request_for_all_days_does_not_stop_the_others(spark):
    from cadence.operators.requests import missing_days
    from cadence.tables import ACTIVITY_SCHEMA

    requests = spark.createDataFrame(
        [(1, "2025-03-03", 2147483647), (2, "2025-03-03", 2), (3, "9999-12-31", 5), (4, "0001-01-01", 1001), (5, "2025-02-30", 1)],
        "request_id bigint, run_date string, num_days int")
    landed = spark.createDataFrame([(1, 1, "play", None, "tv", "EU", "s", "2025-03-04")], ACTIVITY_SCHEMA)
    days = missing_days(requests, landed)
    found = {r.request_id: (r.n, r.first, r.last) for r in days.groupBy("request_id").agg(
        F.countDistinct("missing_day").alias("n"), F.min("missing_day").cast("string").alias("first"), F.max("missing_day").cast("string").alias("last")).collect()}
    last = (dt.date(9999, 12, 31) - dt.date(2025, 3, 3)).days + 1
    assert found == {1: (last - 1, "2025-03-03", "9999-12-31"), 2: (1, "2025-03-03", "2025-03-03"), 3: (1, "9999-12-31", "9999-12-31"),
                     4: (1001, "0001-01-01", "0003-09-28")}
    assert days.count() == last + 1002
