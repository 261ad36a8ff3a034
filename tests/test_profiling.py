"""Profiles against SQL statements and pandas, plus hand-made edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from support import assert_same, duckdb_rows

from cadence.operators import profiling as ops
from cadence.plans import survey

CASES = [
    (survey.table_shape, survey.TABLE_SHAPE_SQL),
    (survey.describe_numeric, survey.DESCRIBE_NUMERIC_SQL),
    (survey.describe_categorical, survey.DESCRIBE_CATEGORICAL_SQL),
    (survey.column_cardinality, survey.COLUMN_CARDINALITY_SQL),
    (survey.value_counts, survey.VALUE_COUNTS_SQL),
    (survey.value_shares, survey.VALUE_SHARES_SQL),
    (survey.histogram, survey.HISTOGRAM_SQL),
    (survey.profile_table, survey.PROFILE_TABLE_SQL),
    (survey.profile_activity_log, survey.PROFILE_ACTIVITY_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    row = ops.describe_numeric(df).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    assert row.std == pytest.approx(4.0825, abs=1e-4)


def test_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 5.0, None), (None, float("nan"), None)], "a int, b double, t string")
    rows = {r.column: r for r in ops.describe_numeric(df).collect()}
    assert rows["a"]["count"] == 0 and rows["a"].mean is None and rows["a"].q50 is None
    assert rows["b"]["count"] == 1 and rows["b"].std is None and rows["b"].q75 == 5.0
    cat = ops.describe_categorical(df).first()
    assert (cat["count"], cat.unique, cat.top, cat.freq) == (0, 0, None, None)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0, 5), (10, 5), (60, 5)], "a int, b int")
    rows = {(r.column, r.bin): r for r in ops.histogram(df, ["a", "b"]).collect()}
    assert [rows[("a", b)].n for b in range(1, 7)] == [1, 1, 0, 0, 0, 1]
    # A constant column is widened to 4.5 .. 5.5; every value lands in bin 4.
    assert rows[("b", 4)].n == 3 and sum(rows[("b", b)].n for b in range(1, 7)) == 3
    assert (rows[("b", 1)].bin_low, rows[("b", 6)].bin_high) == (4.5, 5.5)


def test_approximate_quartiles_rank_tolerance(spark, sf001):
    approx = {r.column: r for r in survey.approx_describe_numeric(spark, sf001).collect()}
    for column in survey.NUMERIC:
        _, rows = duckdb_rows(sf001, f"SELECT CAST({column} AS DOUBLE) v FROM survey_responses "
                                     f"WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE)) ORDER BY v")
        values = [v for (v,) in rows]
        n = len(values)
        for p, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            got = getattr(approx[column], name)
            positions = [i for i, v in enumerate(values) if v == got]
            assert positions and any(abs(i - (n - 1) * p) <= 0.01 * n for i in positions)


def test_matches_pandas_describe(spark, sf001):
    import pandas as pd

    pdf = pd.read_parquet(f"{sf001}/survey_responses.parquet").drop(columns=["employee_id"])
    ours = {r.column: r for r in survey.describe_numeric(spark, sf001).collect()}
    for column in survey.NUMERIC:
        d = pdf[column].astype("float64").describe()
        assert ours[column]["count"] == d["count"]
        for key, name in [("mean", "mean"), ("std", "std"), ("25%", "q25"), ("50%", "q50"), ("75%", "q75")]:
            assert math.isclose(getattr(ours[column], name), d[key], rel_tol=1e-9)


@pytest.mark.parametrize("n", [2, 3, 4, 7, 58, 101, 999, 2500])
def test_approximate_quartiles_nearest_rank(spark, n):
    df = spark.range(n).select(F.col("id").cast("double").alias("v"))
    row = ops.describe_numeric(df, approximate=True).first()
    for p, got in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
        # Values are 0..n-1, so a value is its own position.
        assert abs(got - (n - 1) * p) <= max(0.5, 0.01 * n)


def test_histogram_counts_add_up(spark, sf001):
    from pyspark.sql import functions as F

    df = survey.survey(spark, sf001)
    totals = {r.column: r.total for r in ops.histogram(df, survey.HISTOGRAM_COLUMNS)
              .groupBy("column").agg(F.sum("n").alias("total")).collect()}
    for column in survey.HISTOGRAM_COLUMNS:
        assert totals[column] == df.where(F.col(column).isNotNull()).count()


def test_histogram_bin_parameter(spark, sf001):
    rows = survey.histogram(spark, sf001, bins=4).collect()
    assert {r.bin for r in rows} == {1, 2, 3, 4}
