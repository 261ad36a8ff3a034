"""Trend jobs against SQL statements, plus hand-made cases that separate the two rankings."""

from __future__ import annotations

import pytest
from support import assert_same

from cadence.operators import trends as ops
from cadence.plans import trends

CASES = [
    (trends.clean_trend_series, trends.CLEAN_TREND_SERIES_SQL),
    (trends.clean_trend_regions, trends.CLEAN_TREND_REGIONS_SQL),
    (trends.keyword_means, trends.KEYWORD_MEANS_SQL),
    (trends.trend_evolution, trends.TREND_EVOLUTION_SQL),
    (trends.top_regions_cascade, trends.TOP_REGIONS_CASCADE_SQL),
    (trends.top_regions_per_keyword, trends.TOP_REGIONS_PER_KEYWORD_SQL),
    (trends.trend_refresh, trends.KEYWORD_MEANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_cascade_hides_late_leader(spark):
    # 21 regions: r20 is last by the first keyword but leads the second one.
    rows = [(f"r{i:02d}", 100 - i, 1 if i < 20 else 99) for i in range(21)]
    df = spark.createDataFrame(rows, "geo_name string, a bigint, b bigint")
    cascade = ops.top_regions_cascade(df, ["a", "b"]).where("keyword = 'b'").collect()
    per_kw = ops.top_regions_per_keyword(df, ["a", "b"]).where("keyword = 'b'").collect()
    assert "r20" not in {r.geo_name for r in cascade}
    assert per_kw[0].geo_name == "r20" or min(per_kw, key=lambda r: r.rank).geo_name == "r20"


def test_cleaning_rules(spark):
    rows = [("w1", 0, 0, True), ("w2", None, 1, False), ("w3", 0, 5, False), ("w4", 3, 4, True)]
    df = spark.createDataFrame(rows, "week string, a bigint, b bigint, is_partial boolean")
    series = {r.week for r in ops.clean_series(df).collect()}
    assert series == {"w1", "w3", "w4"}
    regions = {r.geo_name for r in ops.clean_regions(df.drop("is_partial").withColumnRenamed("week", "geo_name"), ["a", "b"]).collect()}
    assert regions == {"w3", "w4"}


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (0,), (0,), (0,), (0,), (1,)], "a bigint")
    assert ops.keyword_means(df, ["a"]).first().mean_interest == 0.13


def test_cleaning_matches_pandas(spark, sf001):
    import pandas as pd

    from cadence.tables import KEYWORDS

    weekly = pd.read_parquet(f"{sf001}/keyword_weekly.parquet").drop(columns=["is_partial"]).dropna()
    regional = pd.read_parquet(f"{sf001}/keyword_regional.parquet").dropna()
    regional = regional.loc[~(regional[KEYWORDS] == 0).all(axis=1)]
    assert sorted(r.week for r in trends.clean_trend_series(spark, sf001).collect()) == sorted(weekly["week"])
    assert sorted(r.geo_name for r in trends.clean_trend_regions(spark, sf001).collect()) == sorted(regional["geo_name"])


def test_ranking_parameters(spark, sf001):
    ranks = {r["rank"] for r in trends.top_regions_per_keyword(spark, sf001, k=2).collect()}
    assert ranks <= {1, 2}
    few = trends.top_regions_cascade(spark, sf001, survivors=3, k=5).collect()
    assert len({r.geo_name for r in few}) <= 3
