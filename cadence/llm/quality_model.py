"""Quality of texts by naive Bayes support vectors on n-grams of word shapes.

What tells prose from tables, shouting, symbol noise and filler is how words look and repeat,
not which they are. So each word is reduced to its shape - runs of small letters, capitals and
digits become one sign each, other characters stay - and marked if it repeats the word before
it; this carries over to words and languages that no example has. Which n-grams of one to
three shapes a text has is weighed by their log-count ratios, and a linear model with hinge
loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame

from cadence.llm.labelled import (
    GramModel, constant_model, hashed, labelled_rows, log_count_ratios, scores, unit_vectors,
)

SHAPES = 3
#: Documents of either label that the model is fitted on, at most.
PER_LABEL = 4000

_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a") : ord("z") + 1] = _KIND[128:] = ord("a")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[[9, 10, 11, 12, 13]] = ord(" ")
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shape_grams(text: bytes) -> np.ndarray:
    """The distinct numbers of the n-grams of one to three word shapes; none without words."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int32)
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    starts = np.ones(len(kinds), bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    shapes = kinds[starts].tobytes().split()
    names = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    tokens = np.fromiter(map(zlib.crc32, shapes), np.uint64, len(words)) << np.uint64(1)
    tokens[1:] |= (names[1:] == names[:-1]).astype(np.uint64)
    found, gram = [], np.zeros(len(tokens), np.uint64)
    for k in range(min(SHAPES, len(tokens))):
        gram = (gram[: len(tokens) - k] ^ tokens[k:]) * _MIX
        gram ^= gram >> np.uint64(29)
        found.append(hashed(gram))
    return np.unique(np.concatenate(found))


def fit(rows: list[tuple[int, np.ndarray]], cost: float = 1.0, epochs: int = 20) -> GramModel:
    """Minimise half the squared weights plus ``cost`` times the hinge losses, one example's
    dual variable at a time; the rarer label costs more."""
    labels = np.array([label for label, _ in rows])
    if len(set(labels.tolist())) < 2:
        return constant_model(rows)
    ratios = log_count_ratios(rows)
    vectors = unit_vectors(rows, ratios)
    most = cost * np.sqrt(np.maximum(1, np.bincount(labels)[::-1] / np.bincount(labels)))
    weights, constant, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for k in order.permutation(len(rows)):
            (label, grams), vector, sign = rows[k], vectors[k], 2 * rows[k][0] - 1
            slope = sign * (weights[grams] @ vector + constant) - 1
            dual = min(max(duals[k] - slope / (vector @ vector + 1), 0.0), most[label])
            change, duals[k] = dual - duals[k], dual
            if change:
                weights[grams] += change * sign * vector
                constant += change * sign
                moved = max(moved, abs(change))
        if moved < 1e-3:
            break
    return GramModel(ratios, (weights * ratios).astype(np.float32), float(constant), 3.0)


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> GramModel:
    """Fit on the documents that ``labels(doc_id, quality)`` marks, a bounded number of them."""
    return fit(labelled_rows(docs, labels, "quality", shape_grams, per_label))


def with_quality(docs: DataFrame, model: GramModel, name: str = "score") -> DataFrame:
    """``docs`` with the quality of each text, from 0 to 1, in column ``name``, which replaces
    any of that name. Null and empty texts get the score of a text without n-grams."""
    return docs.withColumn(name, scores(docs, model, shape_grams))


def keep_good(docs: DataFrame, model: GramModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""
    return docs.where(scores(docs, model, shape_grams) >= threshold)
