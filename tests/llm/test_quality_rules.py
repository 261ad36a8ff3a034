"""Counts against plain Python, and verdicts on made-up prose and noise."""

from __future__ import annotations

import random
import re
from collections import Counter

from cadence.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark):
    rng = random.Random(2)
    common = quality_rules.COMMON_WORDS["en"]
    prose = [" ".join(rng.choice(common if rng.random() < 0.4 else ["river", "stone", "garden", "light", "paper", "evening"]) for _ in range(200)) + "." for _ in range(60)]
    noise = [text.replace(" ", "$$$ ").upper() for text in prose[:10]]
    odd = [None, "", " \n\x0b", "a b c a b c", "a a a a a", "x\n\nx\n x\nx", "é|<>漢 #\u00a0b", "one two " * 3000, "\x85 a\u2028b"]
    texts = prose + noise + odd
    docs = spark.createDataFrame([(k, text, "en" if k % 9 else None, 1) for k, text in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r, wanted = found[k], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == wanted, text
        assert r.base_failed == (wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0])
    assert sum(found[k].kept for k in range(60)) >= 59
    assert not any(found[k].kept for k in range(60, len(texts)))
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def test_divergence_runs_from_equal_to_disjoint(spark):
    rows = spark.createDataFrame([([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 1.0]), ([0.5, 0.5], [1.0, 0.0])], "a array<double>, b array<double>")
    got = [r[0] for r in rows.select(quality_rules.divergence(rows["a"], rows["b"])).collect()]
    assert got[0] == 0 and abs(got[1] - 1) < 1e-9 and abs(got[2] - 0.5579230452841438) < 1e-9
