"""Benchmark passages with exchanged words are found; common phrases are not."""

from __future__ import annotations

import random

from cadence.llm import decontamination


def test_passages_with_exchanged_words(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    items = [[rng.choice(words) for _ in range(rng.choice([16, 25, 60]))] for _ in range(30)]
    docs, leaks = [], set()
    for k in range(60):
        before, after = ([rng.choice(words) for _ in range(rng.choice([0, 40, 500]))] for _ in range(2))
        passage = list(items[k % 30])
        if k < 40:
            for at in range(k % 6, len(passage), 6):  # every sixth word is another
                passage[at] = "other"
            leaks.add((k, k % 30))
        else:
            passage = passage[:5]
        docs.append((k, " ".join(before + passage + after).title() + ".", "x"))
    docs += [(90, None, "x"), (91, "", "x"), (92, "w1", "x"), (None, docs[0][1], "x"), docs[1]]
    leaks.add((None, 0))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)] + [(77, None), (78, "w1 w2")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(table, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == leaks and found.count() == len(leaks)
    in_passes = decontamination.benchmark_overlaps(table, benchmark, broadcast_rows=500)
    assert sorted(map(str, in_passes.collect())) == sorted(map(str, found.collect()))
    kept = decontamination.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(40, 60), 90, 91, 92]
    assert decontamination.benchmark_overlaps(table.limit(0), benchmark).count() == 0
    assert decontamination.benchmark_overlaps(table, benchmark.limit(0)).count() == 0


def test_short_quotes_and_short_items(spark):
    item = [f"w{k}" for k in range(40)]
    chinese = "长江是亚洲最长的河流它流经多少个省"
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, "Capital of Peru?"), (2, chinese), (3, "")], "item_id long, text string")
    docs = [
        (0, "so " * 30 + " ".join(item[9:22]) + " and" * 30), (1, " ".join(item[9:21])), (2, "The capital of Peru is Lima."),
        (3, "The capital of a Peru"), (4, "请问" + chinese + "呢"), (5, "长江"), (6, None)]
    found = decontamination.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (2, 1), (4, 2)]


def test_common_phrases_find_the_same_pairs_as_comparing_everything(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    phrase = [f"p{k}" for k in range(9)]

    def text(before, after):
        return [rng.choice(words) for _ in range(before)] + phrase + [rng.choice(words) for _ in range(after)]

    items = [text(rng.randrange(12), rng.randrange(12)) for _ in range(40)] + [phrase, phrase[:7], ["la"] * 90, [f"e{k}" for k in range(30)] + phrase]
    docs = [text(rng.randrange(20), rng.randrange(20)) for _ in range(30)] + [["la"] * 200]
    for k, item in enumerate(items[:30]):
        copy = [w if rng.random() > 0.15 else "other" for w in item]
        docs.append(copy if k % 2 else ["so"] * k + copy + ["and"] * k)
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if overlap(doc, item)}
    table = spark.createDataFrame([(k, " ".join(doc)) for k, doc in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {common: decontamination.benchmark_overlaps(table, benchmark, common_seed=common).collect() for common in (2, 10**6)}
    assert {(r.doc_id, r.item_id) for r in found[2]} == expected and len(found[2]) == len(expected)
    assert sorted(map(str, found[2])) == sorted(map(str, found[10**6]))


def overlap(doc, item):
    """Whether a mask hits and the words around it agree, tried at every two places."""
    length = min(len(item), decontamination.STRETCH)
    for mask in decontamination.MASKS:
        signs = [k for k, sign in enumerate(mask) if sign == "1"]
        for i in range(len(item) - len(mask) + 1):
            first = max(0, min(i - (length - len(decontamination.MASKS[0])) // 2, len(item) - length))
            for d in range(len(doc) - len(mask) + 1):
                if any(item[i + k] != doc[d + k] for k in signs):
                    continue
                same = sum(0 <= k + d - i < len(doc) and item[k] == doc[k + d - i] for k in range(first, first + length))
                run = item[i : i + decontamination.EXACT_RUN]
                if same >= decontamination.AGREE * length or len(run) == decontamination.EXACT_RUN and run == doc[d : d + len(run)]:
                    return True
    return False


def test_long_text_that_quotes_all_the_time(spark):
    passage = [f"w{k}" for k in range(40)]
    texts = [(0, " ".join(passage * 1000))]
    texts += [(at, " ".join(["x"] * at + passage + ["y"] * 300)) for at in range(150, 450, 23)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, " ".join(passage))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.agreement) for r in found) == [(doc_id, 5, 1.0) for doc_id, _ in texts]
    assert all(r.doc_id <= r.word_start <= r.doc_id + 20 for r in found)
