"""Whitening of embeddings: their principal components, and every vector measured in these.

The components are the right singular vectors of the centred rows X. Golub-Kahan-Lanczos
bidiagonalisation finds them without ever forming a matrix of all dimensions: a direction v
gives a left vector ``u = Xv``, that one gives the next direction ``v = X'u``, and each new
vector is made orthogonal to all before it. In these two bases X is a small bidiagonal matrix,
whose singular vectors and values yield the components and deviations.

A left vector has an entry for every row of the table. It is never stored: each task multiplies
its own rows by v and the result by the same rows again, and what comes back is as long as one
vector. Products of left vectors follow from ``u'Xv = (X'u)'v``, so they need no further pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle

#: Variances under this share of the largest are rounding errors of zero.
NOTHING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``count`` vectors: the totals of their entries, the unit components
    (one a row) with their variances, largest first, and the variance in all dimensions."""

    count: int
    totals: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    whole_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.totals / max(self.count, 1)


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is there and has only finite entries."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col(vector_col).isNotNull() & finite)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _summed(vectors: DataFrame, size: int, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """``size`` numbers that ``of_rows`` makes of a matrix of rows, added up over all rows.

    Every task sends its own sums only."""

    def own_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_rows(_matrix(batch["vector"])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "part"])

    out = np.zeros(size, np.int64 if kind == "long" else float)
    parts = vectors.select("vector").mapInArrow(own_sums, f"place long, part {kind}")
    for place, total in parts.groupBy("place").agg(F.sum("part")).collect():
        out[place] = total
    return out


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if others else 0):  # once leaves rounding errors, twice is enough
        basis = np.array(others)
        vector = vector - (basis @ vector) @ basis
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The directions (one a row) and the bidiagonal matrix of X, where ``product(v)`` is X'Xv.

    Every search starts inside the space of the rows, from the image of a random vector. Where the
    directions reached so far are closed under X, as with equal singular values, another search
    starts at right angles to them, so that none is missed; it ends when nothing is left there.
    """
    chance = np.random.default_rng(seed)
    found: list[np.ndarray] = []
    images: list[np.ndarray] = []  # X'u of every left vector
    small = np.zeros((size, size))
    v, largest = None, 0.0
    for k in range(size):
        if v is None:
            start = product(_orthogonal(chance.standard_normal(size), found)) / np.sqrt(size)
            largest = largest or float(np.linalg.norm(start))
            start = _orthogonal(start, found)
            length = float(np.linalg.norm(start))
            if length <= NOTHING * largest:
                break
            v = _orthogonal(start / length, found)
            v /= np.linalg.norm(v)
        image = product(v)
        square = float(v @ image)
        largest = max(largest, square)
        if images:  # u = Xv without its part in the left vectors before
            before = np.array(images)
            shares = before @ v
            small[:k, k] = shares  # above the second diagonal only what rounding left, which belongs to X as well
            image = image - shares @ before
            square -= float(shares @ shares)
        if square <= NOTHING * largest:
            break
        found.append(v)
        small[k, k] = np.sqrt(square)
        images.append(image / small[k, k])
        rest = _orthogonal(images[-1] - small[k, k] * v, found)
        length = float(np.linalg.norm(rest))
        v = rest / length if length > np.sqrt(NOTHING * largest) else None
    return np.array(found).reshape(-1, size), small[: len(found), : len(found)]


def learn_whitening(vectors: DataFrame, components: int = 32, seed: int = 0) -> Whitening:
    """The first ``components`` principal components of column ``vector`` (numbers, one length).

    Reads the table once for every dimension. Components without variance are left out, as no
    deviation can be measured in them; so an empty table, or equal rows, give none. Totals of
    whole numbers are exact.
    """
    first = vectors.select(F.size("vector").alias("n")).first()
    size = first.n if first else 0
    if not size:
        return Whitening(vectors.count(), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    entry = "long" if vectors.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "double"
    totals = _summed(vectors, size, lambda rows: rows.sum(axis=0, dtype=np.int64 if entry == "long" else float), entry)
    count = vectors.count()
    mean = totals / count

    def product(v: np.ndarray) -> np.ndarray:
        def of_rows(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return (centred @ v) @ centred
        return _summed(vectors, size, of_rows)

    directions, small = bidiagonalise(product, size, seed)
    _, deviations, turned = np.linalg.svd(small)
    variances = deviations ** 2 / count
    some = min(components, int((variances > NOTHING * size * variances[:1]).sum()))
    return Whitening(count, totals, (turned @ directions)[:some], variances[:some], float(variances.sum()))


def _whitened(rows: np.ndarray, learned: Whitening) -> np.ndarray:
    return ((rows - learned.mean) @ learned.components.T) / np.sqrt(learned.variances)


def with_whitened(vectors: DataFrame, learned: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: each vector less the mean, along every component,
    in standard deviations."""
    shared = vectors.sparkSession.sparkContext.broadcast(learned)

    def of(column: pa.Array) -> pa.Array:
        if not len(column) or not len(shared.value.variances):
            return pa.array([[]] * len(column), pa.list_(pa.float64()))
        out = _whitened(_matrix(column), shared.value)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]), pa.array(out.ravel()))

    return vectors.withColumn("whitened", F.arrow_udf(of, "array<double>")("vector"))


def identity_error(vectors: DataFrame, learned: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    some = len(learned.variances)
    if not some:
        return 0.0

    def of_rows(rows: np.ndarray) -> np.ndarray:
        out = _whitened(rows, learned)
        return (out.T @ out).ravel()

    covariance = _summed(vectors, some * some, of_rows).reshape(some, some) / learned.count
    return float(np.abs(covariance - np.eye(some)).max())


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening]:
    """The id, vector and whitened vector of every usable row, and what was learned from them.

    Rows whose vector is null or has null or infinite entries or NaN are left out; of vectors of several lengths,
    those of the commonest one stay, of equally common ones the longest. Rows may repeat and
    count as often. Other columns of ``rows`` don't matter.
    """
    usable = finite_vectors(rows, vector_col).select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = settle(usable.where(F.size("vector") == (sizes.size if sizes else 0)), "vectors")
    learned = learn_whitening(vectors, components)
    return with_whitened(vectors, learned), learned
