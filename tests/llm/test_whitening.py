"""Whitening against an eigen decomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from cadence.llm import whitening

chance = np.random.default_rng(4)
WIDE = chance.standard_normal((400, 12)) * np.logspace(0, -5, 12)
TABLES = {
    "ordinary": chance.standard_normal((400, 12)),
    "wide range": WIDE,
    "few directions": chance.standard_normal((400, 3)) @ chance.standard_normal((3, 12)),
    "equal variances": np.repeat(np.eye(12), 5, axis=0),
    "fewer rows than dimensions": chance.standard_normal((6, 12)),
    "a crowd of copies": np.concatenate([np.repeat(WIDE[:1], 300, axis=0), WIDE[:100]]),
}


@pytest.mark.parametrize("name", TABLES)
def test_components_are_those_of_the_covariance(name):
    rows = TABLES[name] - TABLES[name].mean(axis=0)
    directions, small = whitening.bidiagonalise(lambda v: (rows @ v) @ rows, 12)
    assert np.allclose(directions @ directions.T, np.eye(len(directions)), atol=1e-13)
    assert np.allclose(small, np.triu(small) - np.triu(small, 2), atol=1e-6 * small.max())
    _, deviations, turned = np.linalg.svd(small)
    wanted, vectors = np.linalg.eigh(rows.T @ rows)
    some = int((wanted > 1e-11 * wanted[-1]).sum())
    wanted, vectors = wanted[::-1][:some], vectors[:, ::-1][:, :some]
    assert np.allclose(deviations[:some] ** 2, wanted, rtol=1e-6)
    found = (turned @ directions)[:some]
    assert np.allclose(found @ (rows.T @ rows) @ found.T, np.diag(wanted), atol=1e-12 * wanted[0])


def test_whitened_rows_of_a_table(spark):
    """Unusable vectors are left out, repeated rows count twice, other columns are no matter."""
    rows = [(k, [float(x) for x in v], "x") for k, v in enumerate(TABLES["ordinary"][:60])]
    odd = [(100, None, "x"), (101, [1.0, None] + [0.0] * 10, "x"), (102, [float("nan")] * 12, "x"), (103, [float("inf")] * 12, "x"),
           (104, [1.0, 2.0], "x"), (None, rows[0][1], "x"), rows[1]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    found, learned = whitening.whiten(table, components=5)
    out = found.collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in out) == sorted([(False, k) for k in range(60)] + [(False, 1), (True, None)])
    matrix = np.array([r.whitened for r in out])
    assert matrix.shape == (62, 5) and learned.count == 62
    assert np.allclose(matrix.T @ matrix / 62, np.eye(5), atol=1e-9)
    assert whitening.identity_error(found, learned) < 1e-9
    whole = np.array([r.vector for r in out])
    assert np.isclose(learned.whole_variance, whole.var(axis=0).sum())


@pytest.mark.parametrize("vectors", [[], [[2.0, 3.0]] * 4, [None], [[]]])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found, learned = whitening.whiten(table)
    assert len(learned.variances) == 0 and whitening.identity_error(found, learned) == 0
    assert [r.whitened for r in found.collect()] == [[]] * sum(v is not None for v in vectors)


def test_totals_of_whole_numbers_are_exact(spark):
    large = (1 << 53) + 1
    table = spark.createDataFrame([(1, [large, 0]), (2, [2, 4])], "vec_id long, embedding array<long>")
    assert whitening.whiten(table)[1].totals.tolist() == [large + 2, 4]
