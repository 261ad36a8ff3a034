"""Token ids against the full tokenizer, and packings that hold every piece once."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as FullTokenizer

from cadence.llm import packing, tokens
from cadence.llm.jobs import ranks_file

SIGNS = [*"ab  \n\t'stredlvm.,!12", "é", "漢", "٣", "\x1c", "\x85", "\u2003", "\ufeff", "😀", "'ll", "'s", "<|endoftext|>", "\r\n"]


@pytest.fixture(scope="module")
def full():
    return FullTokenizer.from_file(os.path.join(os.path.dirname(ranks_file()), "byte_bpe_50k.json"))


def test_ids_are_those_of_the_full_tokenizer(full, monkeypatch):
    rng = random.Random(11)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    monkeypatch.setattr(tokens, "BLOCK_CHARS", 5000)
    texts += [" ".join(texts[:900]), "x" * 20_000, "", "\n", "\n\n  "]
    wanted = [e.ids for e in full.encode_batch(texts, add_special_tokens=False)]
    own = tokens.Tokenizer(ranks_file())
    for _ in range(2):  # with words new, then remembered
        assert [ids.tolist() for ids in own.encode(texts)] == wanted


def test_words_of_equal_hashes_have_their_own_ids(full):
    """Words put together like this have one polynomial hash, whatever its factor."""
    a, b = "a", "b"
    for _ in range(10):
        a, b = a + b, b + a
    texts = [a, b, f"{b} {a} {b}", a]
    own = tokens.Tokenizer(ranks_file())
    for some in (texts, texts[::-1]):
        assert [ids.tolist() for ids in own.encode(some)] == [e.ids for e in full.encode_batch(some, add_special_tokens=False)]


@pytest.mark.parametrize("counts", [{}, {100: 1}, {1: 5}, {8: 3}, {5: 7, 3: 7, 2: 1}, {k: k % 7 + 20 for k in range(1, 101)}])
def test_plan_holds_every_piece(counts):
    histogram = np.zeros(101, np.int64)
    for length, n in counts.items():
        histogram[length] = n
    plan, held = packing.packing_plan(histogram, 40), Counter()
    for found, times in plan.items():
        assert sum(found) <= 100 and times > 0
        for length in found:
            held[length] += times
    assert held == Counter(counts)
    assert sum(plan.values()) <= -(-int(histogram @ np.arange(101)) // 100) * 1.05 + 1


def test_packed_sequences_hold_the_documents(spark, full):
    texts = [None, "", "short text", "short text", "many words " * 900, "a longer text " * 20]
    rows = [(k if k else None, text, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long")
    packed = packing.pack_documents(docs, ranks_file(), 256)
    by_sequence, by_doc = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u2").tolist()
        by_sequence[r.sequence_id].append((r.offset, r.length, ids))
        by_doc[r.doc_id].append((r.piece, r.start, ids))
    together = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    for sequence, parts in by_sequence.items():
        end = 0
        for offset, length, ids in sorted(parts):
            assert offset == end and length == len(ids)
            end += length
        assert end <= 256 and together[sequence] == [i for _, _, ids in sorted(parts) for i in ids]
    for doc_id, text, _ in rows:
        pieces = sorted(by_doc[doc_id])
        assert [i for _, _, ids in pieces for i in ids] == [*full.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(ids) == 256 for _, _, ids in pieces[1:])
    assert packing.pack_documents(docs.limit(0), ranks_file()).count() == 0


def test_written_sequences_hold_every_listed_piece(spark, full):
    texts = [None, "short text", "many words " * 900, "a longer text " * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    listed = packing.write_sequences(docs, ranks_file(), 256)
    written = {r.sequence_id: r.ids for r in spark.read.parquet(*listed.inputFiles()).collect()}
    by_doc = defaultdict(list)
    for r in sorted(listed.collect()):
        ids = written[r.sequence_id][r.offset : r.offset + r.length]
        assert r.start == len(by_doc[r.doc_id]) and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        by_doc[r.doc_id] += ids
    assert by_doc == {k: [*full.encode(text or "", add_special_tokens=False).ids, 0] for k, text in enumerate(texts)}
    assert sum(map(len, written.values())) == sum(map(len, by_doc.values()))
    assert packing.write_sequences(docs.limit(0), ranks_file()).count() == 0
