"""Token groups against a comparison of all cuts, and ids against unchanged tokenizers."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from cadence.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.mark.parametrize("seed", range(20))
def test_cuts_are_all_common_ends(seed):
    chance = random.Random(seed)
    total = chance.randrange(1, 200)
    a, b = (sorted({*chance.sample(range(1, total + 1), chance.randrange(total // 2 + 1)), total}) for _ in range(2))
    both = sorted({*a} & {*b})
    found = alignment.shared_cuts(np.array(a), np.array(b))
    assert [side.tolist() for side in found] == [[side.index(end) for end in both] for side in (a, b)]
    assert not len(alignment.shared_cuts(np.zeros(0), np.zeros(0))[0])


def plain_alignment(text, words, pieces):
    """Ids of both sides for each group."""
    b_ids = pieces.encode(text or "")
    parts = [pieces.id_to_piece(k) for k in b_ids]
    b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in parts]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(b_bytes) != whole:
        return []
    a = words.encode(" " + text, add_special_tokens=False)
    signs = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    table = {signs.pre_tokenize_str(chr(k))[0][0]: k for k in range(128)}
    assert all(c in table or ord(c) > 127 for c in "".join(a.tokens))
    a_ends, b_ends, at = [], [], 0
    for token in a.tokens:  # every sign of a token is one byte
        at += len(token)
        a_ends.append(at)
    at = 0
    for part in b_bytes:
        at += len(part)
        b_ends.append(at)
    groups, a_from, b_from = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        a_to, b_to = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a.ids[a_from:a_to], b_ids[b_from:b_to]))
        a_from, b_from = a_to, b_to
    return groups


@pytest.mark.parametrize("frequent_pairs", [0, 30, 10_000])
def test_documents_are_aligned_as_by_comparing_all_cuts(spark, frequent_pairs):
    """Few, some or all pairs are frequent: the others' counts are joined."""
    chance = random.Random(2)
    odd = [None, "", " ", "\n", "a▁b", "<s> </s> <|endoftext|> <0x41>", "naïve 中文字 🙂🙂 \x00", "x" * 3000, "  two  spaces \r\n\tand a tab", "the same", "the same"]
    texts = odd + ["".join(chance.choice(["the", " ", "ing", "é", "7", "中", "\n", ".", "un"]) for _ in range(80)) for _ in range(40)]
    words, pieces = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    words.encode_special_tokens = True
    wanted = {k: plain_alignment(text, words, pieces) for k, text in enumerate(texts)}
    counts = Counter((a[-1], b[-1]) for groups in wanted.values() for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, links string")
    found = {r.doc_id: r for r in alignment.aligned_documents(docs, RANKS, MODEL, frequent_pairs).collect()}
    assert len(found) == len(texts)
    for k, groups in wanted.items():
        own = [counts[a[-1], b[-1]] for a, b in groups]
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        row = found[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups)), texts[k]
        assert row.count_sum == sum(own) and row.n_best == sum(n == most[b[-1]] for n, (_, b) in zip(own, groups))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_an_empty_table(spark):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS, MODEL).collect() == []


def test_a_text_is_held_in_less_room_than_it_takes_however_often_its_words_repeat(spark, monkeypatch):
    held = {}

    def settle(df, purpose, *options, write=alignment.settle):
        held[purpose] = write(df, purpose, *options)
        return held[purpose]

    monkeypatch.setattr(alignment, "settle", settle)
    text = "the same words again " * 5000
    row = alignment.aligned_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS, MODEL).first()
    assert row.n_links > 15_000
    assert len(held["aligned"].first().links) < len(text) / 100


def test_links_are_in_the_order_of_the_text(spark):
    docs = spark.createDataFrame([(1, "the same the"), (2, None)], "doc_id long, text string")
    links = {r.doc_id: np.frombuffer(r.links, "<u4").reshape(-1, 2).tolist() for r in alignment.align_tokens(docs, RANKS, MODEL).collect()}
    assert len(links[1]) == 3 and links[1][0] == links[1][2] != links[1][1] and links[2] == []


def test_long_texts_are_aligned_few_at_a_time(monkeypatch):
    monkeypatch.setattr(alignment, "_TEXT_BYTES", 10)
    monkeypatch.setattr(alignment, "_TEXTS", 3)
    texts = ["a", None, "b", "c", "d" * 9, "e", "f" * 50, "", "g" * 10, "h"]
    parts = [part["text"].to_pylist() for part in alignment._slices(pa.RecordBatch.from_pydict({"text": texts}))]
    assert parts == [["a", None, "b"], ["c", "d" * 9], ["e"], ["f" * 50], ["", "g" * 10], ["h"]]
