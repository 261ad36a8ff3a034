"""Labelled documents for fitting a text classifier, and what two classifiers share.

Both turn a text into a set of n-gram numbers and weigh each n-gram by how much likelier it is
in texts of label 1 than of label 0 (the logarithm of the ratio of smoothed counts). Texts are
unit vectors of these weights, on which a linear model is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: N-grams are hashed to numbers of so many bits.
GRAM_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

Grams = Callable[[bytes], np.ndarray]


def hashed(values: np.ndarray) -> np.ndarray:
    return ((values * _SPREAD) >> np.uint64(64 - GRAM_BITS)).astype(np.int32)


def labelled_rows(docs: DataFrame, labels: DataFrame, label: str, grams: Grams, per_label: int) -> list[tuple[int, np.ndarray]]:
    """The label and the n-grams of at most ``per_label`` documents of either label.

    The documents are those with the least hashes of their ids, whatever their order in the
    tables. Ids that are labelled both ways, null labels and null ids are left out.
    """
    agreed = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.min(label).alias("label"), F.max(label).alias("most")).where("label = most"))
    found = []
    for value in (0, 1):
        chosen = agreed.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
            F.broadcast(chosen.select("doc_id")), "doc_id")

        def gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(0, len(batch), 64):
                    part = batch.slice(k, 64)
                    sets = [grams(t.as_py()).tobytes() for t in part["text"].cast(pa.large_binary())]
                    yield pa.RecordBatch.from_arrays([part["place"], pa.array(sets, pa.binary())], ["place", "grams"])

        rows = texts.select(F.xxhash64("doc_id", "text").alias("place"), "text").mapInArrow(
            gram_rows, "place long, grams binary").orderBy("place").limit(per_label)
        found += [(value, np.frombuffer(row.grams, np.int32)) for row in rows.collect()]
    return found


@dataclass
class GramModel:
    """``weights`` by n-gram number, already multiplied by ``ratios``, and a constant."""

    ratios: np.ndarray
    weights: np.ndarray
    constant: float
    steepness: float

    def score(self, grams: np.ndarray) -> float:
        """Between 0 and 1; over 0.5 where the model says label 1."""
        length = float(np.sqrt((self.ratios[grams] ** 2).sum())) if len(grams) else 0.0
        margin = self.constant + (float(self.weights[grams].sum()) / length if length else 0.0)
        return float(1 / (1 + np.exp(-self.steepness * np.clip(margin, -30, 30))))


def log_count_ratios(rows: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each n-gram the log of its smoothed share among label 1 over that among label 0."""
    counts = np.ones((2, 1 << GRAM_BITS))
    totals = np.full((2, 1), 2.0)
    for label, grams in rows:
        counts[label, grams] += 1
        totals[label] += 1
    shares = counts / totals
    return np.log(shares[1] / shares[0]).astype(np.float32)


def unit_vectors(rows: list[tuple[int, np.ndarray]], ratios: np.ndarray) -> list[np.ndarray]:
    vectors = []
    for _, grams in rows:
        own = ratios[grams]
        length = np.sqrt((own ** 2).sum())
        vectors.append(own / length if length else own)
    return vectors


def constant_model(rows: list[tuple[int, np.ndarray]]) -> GramModel:
    """What can be said without examples of both labels: the smoothed share of label 1."""
    ones = sum(label for label, _ in rows)
    nothing = np.zeros(1 << GRAM_BITS, np.float32)
    return GramModel(nothing, nothing, float(np.log((ones + 1) / (len(rows) - ones + 1))), 1.0)


def scores(docs: DataFrame, model: GramModel, grams: Grams) -> Column:
    """The model's score of column ``text``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of(texts: pa.Array) -> pa.Array:
        own = shared.value
        return pa.array([own.score(grams(t.as_py() or b"")) for t in texts.cast(pa.large_binary())], pa.float64())

    return F.arrow_udf(of, "double")(F.col("text"))
