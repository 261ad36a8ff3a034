"""Toxicity of texts by a linear model on character n-grams.

The n-grams of five bytes of the lower-cased text, each counted once, are weighed by their
naive Bayes log-count ratios; logistic regression on these features is fitted by stochastic
gradient steps. Few toxic words in a long text are enough: the n-grams of ordinary words have
ratios near 0 and add next to nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cadence.llm.labelled import (
    GramModel, constant_model, hashed, labelled_rows, log_count_ratios, scores, unit_vectors,
)

GRAM_BYTES = 5
#: Documents of either label that the model is fitted on, at most.
PER_LABEL = 2000
_BLOCK = 1 << 20


def character_grams(text: bytes) -> np.ndarray:
    """The distinct numbers of the five-byte n-grams of the text, with a space at either end."""
    found = []
    padded = b" " + text.lower() + b" "
    for start in range(0, max(1, len(padded) - GRAM_BYTES + 1), _BLOCK):
        block = np.frombuffer(padded[start : start + _BLOCK + GRAM_BYTES - 1], np.uint8).astype(np.uint64)
        if len(block) < GRAM_BYTES:
            block = np.pad(block, (0, GRAM_BYTES - len(block)))
        size = len(block) - GRAM_BYTES + 1
        grams = np.zeros(size, np.uint64)
        for k in range(GRAM_BYTES):
            grams |= block[k : k + size] << np.uint64(8 * k)
        found.append(np.unique(hashed(grams)))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def fit(rows: list[tuple[int, np.ndarray]], epochs: int = 10, rate: float = 2.0) -> GramModel:
    """Logistic regression; both labels weigh the same however many examples they have."""
    labels = np.array([label for label, _ in rows])
    if len(set(labels.tolist())) < 2:
        return constant_model(rows)
    ratios = log_count_ratios(rows)
    vectors = unit_vectors(rows, ratios)
    importance = len(rows) / (2 * np.bincount(labels, minlength=2))
    weights, constant = np.zeros(len(ratios)), 0.0
    order, step = np.random.default_rng(0), 0
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            (label, grams), vector = rows[k], vectors[k]
            margin = weights[grams] @ vector + constant
            pull = rate / (1 + step / len(rows)) ** 0.5 * min(importance[label], 5) * (label - 1 / (1 + np.exp(-margin)))
            weights[grams] += pull * vector
            constant += 0.1 * pull
            step += 1
    return GramModel(ratios, (weights * ratios).astype(np.float32), float(constant), 1.0)


def toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> GramModel:
    """Fit on the documents that ``labels(doc_id, toxic)`` marks, a bounded number of them."""
    return fit(labelled_rows(docs, labels, "toxic", character_grams, per_label))


def with_toxicity(docs: DataFrame, model: GramModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each text, from 0 to 1, in column ``name``, which replaces
    any of that name. Null and empty texts get the score of a text without n-grams known."""
    return docs.withColumn(name, scores(docs, model, character_grams))


def drop_toxic(docs: DataFrame, model: GramModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``threshold``."""
    return docs.where(scores(docs, model, character_grams) < threshold)
