"""Least-squares drivers and lagged correlations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from support import assert_same

from cadence.operators import drivers as ops
from cadence.plans import interest, survey


def weights(df):
    return {(r["column"], r["value"]): (r["n"], r["coefficient"]) for r in df.collect()}


def test_weights_of_an_exact_rule_and_open_ones(spark):
    # Made-up answers that follow score = 2 + 3 a + (5 for y, -1 for missing); twin is twice a, and same never changes.
    rows = [(2.0 + 3 * a + {"x": 0, "y": 5, None: -1}[t], a, t, 7) for a in (0, 1, 5, 6) for t in ("x", "y", None)]
    df = spark.createDataFrame(rows + [(None, 1, "z", 7), (float("nan"), 1, "z", 7)], "score double, a int, `t.x` string, same int")
    found = weights(ops.drivers(df.drop("same"), "score"))
    assert found.keys() == {("intercept", None), ("a", None), ("t.x", "y"), ("t.x", None)}
    assert found["intercept", None] == (12, pytest.approx(2)) and found["a", None] == (12, pytest.approx(3))
    assert found["t.x", "y"] == (4, pytest.approx(5)) and found["t.x", None] == (4, pytest.approx(-1))
    constant = weights(ops.drivers(df, "score"))
    assert constant["intercept", None][1] is None and constant["same", None][1] is None and constant["a", None][1] == pytest.approx(3)
    twins = weights(ops.drivers(df.drop("same").selectExpr("*", "2 * a AS twin"), "score"))
    assert twins["a", None][1] is None and twins["twin", None][1] is None and twins["intercept", None][1] == pytest.approx(2)
    assert weights(ops.drivers(df.limit(0), "score")) == {(c, None): (0, None) for c in ("intercept", "a", "same")}
    with pytest.raises(ValueError):
        ops.drivers(df, "t.x")


def test_too_many_values_are_refused(spark, monkeypatch):
    monkeypatch.setattr(ops, "MAX_TERMS", 5)
    with pytest.raises(ValueError):
        ops.drivers(spark.range(9).selectExpr("id", "cast(id AS string) AS name"), "id")


def test_survey_weights_match_another_solver(spark, sf001):
    answers = survey.survey(spark, sf001).toPandas()
    target = "work_life_balance_rating"
    numbers = answers.select_dtypes("number").columns
    kept = answers.dropna(subset=numbers)
    columns = {("intercept", None): np.ones(len(kept))} | {(c, None): kept[c].to_numpy(float) for c in numbers if c != target}
    for c in answers.columns.difference(numbers):
        values = sorted(kept[c].dropna().unique(), key=str.encode) + ([None] if kept[c].isna().any() else [])
        columns |= {(c, v): (kept[c].isna() if v is None else kept[c] == v).to_numpy(float) for v in values[1:]}
    expected = np.linalg.lstsq(np.column_stack(list(columns.values())), kept[target].to_numpy(float), rcond=None)[0]
    found = weights(survey.survey_drivers(spark, sf001))
    assert found.keys() == columns.keys()
    assert [found[k][1] for k in columns] == pytest.approx(list(expected), abs=1e-7)


def test_interest_leads_posts_by_two_weeks(spark):
    weeks = pd.date_range("2025-01-05", periods=12, freq="7D")
    level = [3, 9, 1, 7, 2, 8, 8, 1, 5, 6, 2, 4]
    # Made-up posts: as many as the interest two weeks before, each fetched twice.
    posts = [(f"{i}-{k}", (weeks[i] + pd.Timedelta(days=k % 7)).timestamp() + 0.5, ("talk", 1))
             for i in range(2, 12) for k in range(level[i - 2])]
    forum = spark.createDataFrame(posts * 2, "post_id string, created_utc double, community struct<display_name: string, subscribers: bigint>")
    searches = spark.createDataFrame([(str(w.date()), v, 5) for w, v in zip(weeks, level)], "week string, home bigint, flat bigint")
    found = {(r.keyword, r.lag): (r.n_weeks, r.correlation) for r in interest.lagged_correlations(
        interest.weekly_posts(forum), searches, 3, ["home", "flat"]).collect()}
    assert found["home", 2] == (10, pytest.approx(1)) and found["home", 3][0] == 9 and abs(found["home", 1][1]) < 0.9
    assert found["flat", 0] == (10, None)
    assert interest.weekly_posts(forum.limit(0)).count() == 0


def test_interest_job_matches_its_sql(spark, sf001, odd_dir):
    for folder in (odd_dir, sf001):
        found = interest.interest_before_posts(spark, folder)
        # Sums in another order differ in the last digits, which show in correlations near 0.
        assert_same(found.withColumn("correlation", F.round("correlation", 9) + 0.0), folder,
                    f"SELECT * REPLACE (round(correlation, 9) + 0.0 AS correlation) FROM ({interest.INTEREST_BEFORE_POSTS_SQL})")
