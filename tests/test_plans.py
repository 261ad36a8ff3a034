"""Plan checks: pushed filters, pruned columns, partial limits, no Python in hot paths,
and numbering that does not depend on how the data is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadence.operators.ordering import number_rows, running_totals
from cadence.plans import activity_reports, data_checks, forum, survey, trends

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    activity_reports.top_categories, activity_reports.weekly_session_length,
    activity_reports.monthly_active_users, activity_reports.peak_play_hours,
    data_checks.log_day_quality, forum.top_body_terms, forum.term_cloud_weights,
    forum.community_top_terms, survey.value_shares, trends.top_regions_cascade,
])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(activity_reports.top_categories(spark, sf001))
    assert "PushedFilters: [IsNotNull(log_date), IsNotNull(action)" in plan
    assert "EqualTo(action,play)" in plan
    assert "ReadSchema: struct<content_id:bigint,action:string,device:string,region:string,log_date:string>" in plan


def test_per_community_limit_before_shuffle(spark, sf001):
    plan = _plan(forum.community_top_terms(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("partitions", [1, 3, 11])
def test_numbering_independent_of_partitions(spark, partitions):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).cast("string").alias("k")).distinct()
    numbered = number_rows(df, [F.col("k").asc()], name="n", num_partitions=partitions)
    got = sorted((r.n, r.k) for r in numbered.collect())
    assert [n for n, _ in got] == list(range(1, len(got) + 1))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_numbering_within_groups(spark):
    rows = [("a", "x"), ("a", None), ("a", "b"), ("b", "z"), ("b", "y"), (None, "q"), (None, "p")]
    df = spark.createDataFrame(rows, "g string, v string")
    numbered = number_rows(df, [F.col("v").asc_nulls_first()], name="n", within=["g"], num_partitions=3)
    got = sorted(((r.g, r.n, r.v) for r in numbered.collect()),
                 key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert got == [(None, 1, "p"), (None, 2, "q"), ("a", 1, None), ("a", 2, "b"), ("a", 3, "x"),
                   ("b", 1, "y"), ("b", 2, "z")]


def test_running_totals_match_prefix_sums(spark):
    rows = [("c", float(v), n) for v, n in [(3, 2), (1, 5), (2, 1), (9, 4)]] + [("d", 1.0, 7)]
    df = spark.createDataFrame(rows, "column string, value double, n long")
    got = {(r.column, r.value): (r._before, r._through)
           for r in running_totals(df, "n", ["value"], within=["column"], num_partitions=4).collect()}
    assert got == {("c", 1.0): (0, 5), ("c", 2.0): (5, 6), ("c", 3.0): (6, 8), ("c", 9.0): (8, 12),
                   ("d", 1.0): (0, 7)}


def test_reports_over_day_partitioned_log(spark, sf001, scratch_dir):
    """The same reports over a copy of the log partitioned by day prune whole days."""
    from cadence.tables import read_table

    read_table(spark, sf001, "activity_log").write.partitionBy("log_date").parquet(
        f"{scratch_dir}/activity_log.parquet"
    )
    read_table(spark, sf001, "content_catalog").write.parquet(f"{scratch_dir}/content_catalog.parquet")
    for job in (activity_reports.top_categories, activity_reports.monthly_active_users):
        flat = sorted(map(tuple, job(spark, sf001).collect()), key=repr)
        partitioned_df = job(spark, scratch_dir)
        assert sorted(map(tuple, partitioned_df.collect()), key=repr) == flat
        plan = _plan(partitioned_df)
        assert "PartitionFilters: [isnotnull(log_date" in plan


def test_numbering_and_ranking_empty_inputs(spark):
    from cadence.operators.ordering import top_k

    empty = spark.createDataFrame([], "k string")
    assert number_rows(empty, [F.col("k").asc()], name="n").count() == 0
    assert top_k(empty, [F.col("k").asc()], None).count() == 0
    assert top_k(empty, [F.col("k").asc()], 0).count() == 0
