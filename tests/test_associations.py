"""Strength of the link between columns: against plain pandas, and on rows without a link."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cadence.operators.associations import associations
from cadence.plans import survey


def expected(frame: pd.DataFrame):
    """The same measures, pair by pair in memory."""
    for a, b in itertools.combinations(frame.columns, 2):
        both = frame[[a, b]].dropna()
        numeric = [pd.api.types.is_numeric_dtype(frame[c]) for c in (a, b)]
        strength, measure = None, "pearson" if all(numeric) else "eta" if any(numeric) else "cramers_v"
        if both[a].nunique() > 1 and both[b].nunique() > 1:
            if measure == "pearson":
                strength = np.corrcoef(both[a].astype(float), both[b].astype(float))[0, 1]
            elif measure == "eta":
                text, number = (b, a) if numeric[0] else (a, b)
                values = both[number].astype(float)
                means = values.groupby(both[text]).transform("mean")
                strength = math.sqrt(((means - values.mean()) ** 2).sum() / ((values - values.mean()) ** 2).sum())
            else:
                table = pd.crosstab(both[a], both[b]).to_numpy().astype(float)
                even = np.outer(table.sum(1), table.sum(0)) / table.sum()
                strength = math.sqrt((((table - even) ** 2) / even).sum() / (len(both) * (min(table.shape) - 1)))
        yield a, b, len(both), measure, strength


def same(df, frame):
    got = {(r.column_a, r.column_b): tuple(r)[2:] for r in df.collect()}
    want = {(a, b): rest for a, b, *rest in expected(frame)}
    assert got.keys() == want.keys()
    for pair, (n, measure, strength) in want.items():
        assert got[pair][:2] == (n, measure), pair
        assert got[pair][2] == (None if strength is None else pytest.approx(strength, abs=1e-9)), pair


def test_survey_links(spark, sf001, odd_dir):
    for tables_dir in (odd_dir, sf001):
        answers = survey.survey(spark, tables_dir)
        same(survey.survey_associations(spark, tables_dir), answers.toPandas())


def test_columns_without_a_link(spark):
    rows = [("a", 1.0, 5, None, "u"), ("a", 2.0, 5, None, "v"), ("b", float("nan"), 5, None, "u"), ("b", 4.0, None, None, "v"), (None, 9.0, 5, None, None)]
    df = spark.createDataFrame(rows, "text string, `a.number` double, constant int, empty string, other string")
    same(associations(df), df.toPandas().assign(constant=pd.array([5, 5, 5, None, 5], dtype="Int64"), empty=pd.Series([None] * 5, dtype=object)))
    assert associations(df.where("false")).where("n = 0 and strength is null").count() == 10
