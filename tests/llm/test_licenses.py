"""Licence notices against a plain search for phrases, and changed copies of licence texts."""

from __future__ import annotations

import random
import re

from cadence.llm import licenses
from cadence.llm.license_texts import PHRASES, TEXTS


def plain_scan(text):
    """Words, and the start and licence of every base phrase."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(at, label) for phrase, label in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
    return words, sorted(found)


def test_base_phrases_as_by_plain_search(spark):
    chance = random.Random(1)
    parts = ["MIT", "License", "apache", "general", "public", "license", "the", "mit-license", "É", "\n", "2.0", "ſ"]
    texts = [None, "", "license", "MIT License " * 3000, "word " * 50_000 + "GNU General\tPublic (License)"]
    texts += [" ".join(chance.choice(parts) for _ in range(chance.randrange(60))) for _ in range(80)]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(7, texts[7], "x"), (None, "the MIT license", "x")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words, places = plain_scan("the MIT license" if row.doc_id is None else texts[row.doc_id])
        starts = [at for at, _ in places]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((starts[0], starts[-1]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*filter(None, row.base_labels.split(","))} <= {*filter(None, row.labels.split(","))} and 0 <= row.score <= 1
        assert not places or row.score == 1


def test_licence_texts_with_words_changed_added_and_left_out(spark):
    chance, rows = random.Random(3), []
    for k, (label, text) in enumerate(TEXTS):
        words = text.split()
        for at in sorted(chance.sample(range(len(words)), len(words) // 15), reverse=True):
            words[at : at + 1] = chance.choice([[], ["other"], [words[at], "indeed"]])
        rows.append((k, "some words before " * 40 + " ".join(words) + " and after"))
        rows.append((100 + k, " ".join(chance.sample(words, len(words)))))
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, (label, _) in enumerate(TEXTS):
        assert label in found[k].labels.split(",") and found[k].score >= licenses.COVERED
    spans = licenses.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 100 and covered < 1").collect()
    assert all(120 <= r.first_word <= 140 for r in spans)
    shuffled = [r for r in licenses.license_spans(spark.createDataFrame(rows[1::2], "doc_id long, text string")).collect() if r.covered < 1]
    assert shuffled == []


def test_an_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
