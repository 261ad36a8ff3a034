"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from cadence.llm import simhash
from cadence.llm.graph import connected_components


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_pairs(marks, max_bits):
    """The least position that each mark reaches by steps of at most ``max_bits`` bits."""
    marks, home = np.array(marks, np.uint64), {}
    for start in range(len(marks)):
        if start in home:
            continue
        todo = [start]
        home[start] = start
        while todo:
            for other in np.flatnonzero(np.bitwise_count(marks ^ marks[todo.pop()]) <= max_bits).tolist():
                if other not in home:
                    home[other] = start
                    todo.append(other)
    return [home[k] for k in range(len(marks))]


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "One two", "a b c", "a b c d", "The the THE the the", "Ärger É x y z " * 50, "x" * 100_000])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    """A crowd around one point, chains and lone ones: both ways of searching are needed."""
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    crowd = {int(centre) ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (700, 2))}
    chain = [int(rng.integers(0, 1 << 63))]
    for bit in range(0, 60, 2):
        chain.append(chain[-1] ^ (3 << bit))
    lone = [int(x) for x in rng.integers(0, 1 << 63, 300)]
    marks = sorted({*crowd, *chain, *lone, 0, 1})
    signed = np.array(marks, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), max_bits)
    root = {row.node: row.root for row in connected_components(links).collect()}
    found = [root.get(m, m) for m in signed]
    wanted = groups_by_pairs(marks, max_bits)
    pairs = set(zip(found, wanted))
    assert len(pairs) == len({f for f, _ in pairs}) == len({w for _, w in pairs})


def test_groups_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(400))
    rows = [(3, long, "x"), (9, long.upper(), "x"), (5, None, "x"), (4, "", "x"), (None, long, "x"), (7, "other words here", "x"), (7, "other words here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or -1, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(-1, 3), (3, 3), (4, 4), (5, 4), (7, 7), (7, 7), (9, 3)]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 560)] + [(7, 7), (500, 501)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 500 for k in range(500, 560)}}
