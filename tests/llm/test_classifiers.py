"""Both classifiers on made-up labelled texts, and on rows out of the ordinary."""

from __future__ import annotations

import random

import pytest

from cadence.llm import quality_model, toxicity

WORDS = "river stone garden letter window music paper season market travel summer number".split()


def made_up(kind: str, n: int) -> list[tuple[int, str, int]]:
    """Rows (doc_id, text, label); the insults and the noise are invented for the test."""
    rng, rows = random.Random(3), []
    for k in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 300))]
        label = k % 3 == 0
        if kind == "toxic" and label:
            words[rng.randrange(len(words))] = "blockhead"
        if kind == "quality" and not label:
            words = [word.upper() + "!!" for word in words]
        rows.append((k, " ".join(words), int(label)))
    return rows


CASES = {
    "toxic": (toxicity.toxicity_model, toxicity.with_toxicity),
    "quality": (quality_model.quality_model, quality_model.with_quality),
}


@pytest.mark.parametrize("kind", CASES)
def test_held_out_rows_are_told_apart(spark, kind):
    fit, score = CASES[kind]
    rows = made_up(kind, 400)
    docs = spark.createDataFrame([(k, text) for k, text, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows if k % 4], f"doc_id long, {kind} int")
    scores = {r.doc_id: r.score for r in score(docs, fit(docs, labels, 100)).collect()}
    held_out = [(scores[k] >= 0.5) == label for k, _, label in rows if k % 4 == 0]
    assert sum(held_out) >= 0.97 * len(held_out)


@pytest.mark.parametrize("kind", CASES)
def test_odd_rows_get_a_score(spark, kind):
    fit, score = CASES[kind]
    rows = [(1, None, 1), (1, "river", 1), (2, "", 0), (2, "", 1), (None, "stone", 0), (3, "x" * 50_000, 0), (4, "a " * 50_000, 1)]
    docs = spark.createDataFrame([(k, text, "kept") for k, text, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(k, label) for k, _, label in rows] + [(5, None)], f"doc_id long, {kind} int")
    scored = score(docs, fit(docs, labels))
    assert scored.columns == [*docs.columns, "score"]
    assert all(0 <= r.score <= 1 and r.label == "kept" for r in scored.collect()) and scored.count() == 7
    unlabelled = score(docs, fit(docs, labels.limit(0))).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0
