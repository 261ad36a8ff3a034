"""Conversations come back from their formatted text exactly."""

from __future__ import annotations

from collections import defaultdict

from cadence.llm import chat


def test_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    tricky = ["<|end|>", "<\\|end|>", "<\\\\|x", "a<", "|b", "<|", "é漢😀<|turn|>assistant<|text|>", "", None, "</s>[INST]", "\\1", "line\nline"]
    rows = [(k % 4 if k % 4 else None, k // 4, ("user", "assistant", None, "<|text|>")[k // 4 % 4], text, "x") for k, text in enumerate(tricky * 4)]
    rows += [(1, 0, "user", "again", "x")] * 2 + [(8, None, "assistant", "long " * 200_000, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    wanted = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        wanted[conv_id].append((turn or 0, role or "", text or ""))
    read = chat.read_conversations(chat.format_conversations(table)).collect()
    assert len(read) == len(wanted)
    for r in read:
        turns = [(role, text) for _, role, text in sorted(wanted[r.conv_id])]
        assert [tuple(t) for t in r.turns] == turns
        assert r.learned_texts == [text for role, text in turns if role == "assistant"]
        assert r.formatted.count(chat.TURN) == len(turns)
    assert chat.format_conversations(table.limit(0)).count() == 0
