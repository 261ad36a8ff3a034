"""Near-duplicate documents by SimHash, searched by the generalised pigeonhole principle.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of its word
shingles. Two fingerprints link when they differ in at most ``max_bits`` bits; documents that
links connect, directly or through others, form a group.

The search works on distinct fingerprints, so that exact copies cost nothing. The 64 bits are
split into ``max_bits + 1`` parts, correlated bits together. Give part *i* a threshold
``t_i``, with the thresholds adding up to 0: then any two linked fingerprints agree on some
part *i* to within ``t_i`` bits. -1 leaves a part out, 0 asks for equality, 1 also probes the
values one bit away. Each fingerprint gets the thresholds for which the counts of part values
promise the fewest candidates, found by dynamic programming.

Where even these promise more than ``CANDIDATES``, as among thousands of slightly different
copies, fingerprints are not probed but meet at the points at most one bit from them: two are
within two bits of each other exactly if they share such a point. That takes 65 rows for each
fingerprint, however many lie close together, and misses no link either.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.graph import connected_components
from cadence.llm.storage import settle

BITS = 64
CANDIDATES = 64
#: Counts of part values are gathered in this many cells for each part, whatever the input.
CELLS = 1 << 20
_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; 0 for a text without words.

    A-Z count as a-z, words are separated by ASCII white space. A text of fewer than
    ``shingle_words`` words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones, total = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), "<u8")):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    marks = (fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.large_binary()))
    return pa.array(np.fromiter(marks, np.uint64, len(texts)).view(np.int64))


def _bits(marks: np.ndarray) -> np.ndarray:
    return np.unpackbits(marks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, and on the diagonal each bit alone."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bits(batch["fingerprint"].to_numpy()).astype(np.float32)
        for k in range(0, len(bits), _BLOCK):
            total += bits[k : k + _BLOCK].T @ bits[k : k + _BLOCK]
    i, j = np.indices(total.shape).reshape(2, -1)
    yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "n"])


def bit_parts(together: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of nearly equal size, each grown from the most correlated
    pair that is left by the bit that correlates best with what it has."""
    share = together / max(total, 1)
    alone = np.diag(share)
    spread = np.sqrt(np.outer(alone * (1 - alone), alone * (1 - alone))) + 1e-9
    bond = np.abs(share - np.outer(alone, alone)) / spread
    np.fill_diagonal(bond, 0)
    free, found = list(range(len(bond))), []
    for k in range(parts):
        size = -(-len(free) // (parts - k))
        own = [free.pop(int(bond[np.ix_(free, free)].sum(axis=0).argmax()))]
        while len(own) < size:
            own.append(free.pop(int(bond[np.ix_(own, free)].sum(axis=0).argmax())))
        found.append(sorted(own))
    return found


def _part_values(marks: np.ndarray, part: list[int]) -> np.ndarray:
    out = np.zeros(len(marks), np.uint64)
    for place, bit in enumerate(part):
        out |= ((marks >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
    return out


def _index(batches: Iterator[pa.RecordBatch], parts: list[list[int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch["fingerprint"].to_numpy()
        for k, part in enumerate(parts):
            values = _part_values(marks.view(np.uint64), part).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(marks), k)), pa.array(values), pa.array(marks)], ["part", "value", "other"])


def thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the cheapest thresholds that add up to 0, and what they cost.

    ``costs[n, i, t + 1]`` is what threshold t (-1, 0 or 1) costs row n on part i.
    """
    n, parts, _ = costs.shape
    best = np.full((n, 2 * parts + 1), np.inf)
    best[:, parts] = 0
    chosen = []
    for i in range(parts):
        steps = np.full((3, n, 2 * parts + 1), np.inf)
        steps[0, :, :-1] = best[:, 1:] + costs[:, i, :1]
        steps[1] = best + costs[:, i, 1:2]
        steps[2, :, 1:] = best[:, :-1] + costs[:, i, 2:]
        chosen.append(steps.argmin(axis=0))
        best = steps.min(axis=0)
    out, at = np.zeros((n, parts), np.int8), np.full(n, parts)
    for i in reversed(range(parts)):
        out[:, i] = chosen[i][np.arange(n), at] - 1
        at = at - out[:, i]
    return out, best[:, parts]


def _probes(
    batches: Iterator[pa.RecordBatch], parts: list[list[int]], cells: list[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Rows (part, value, fingerprint) to look up; part -1 for points near a crowded one."""

    def known(i: int, values: np.ndarray) -> np.ndarray:
        names, counts = cells[i]
        if not len(names):
            return np.zeros(values.shape)
        cell = (values % np.uint64(CELLS)).astype(np.int64)
        at = np.minimum(np.searchsorted(names, cell), len(names) - 1)
        return np.where(names[at] == cell, counts[at], 0)

    def rows(part: int, values: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        wide = np.broadcast_to(marks[:, None], values.shape)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(values.size, part)), pa.array(values.ravel().view(np.int64)),
             pa.array(wide.ravel().view(np.int64))], ["part", "value", "fingerprint"])

    for batch in batches:
        marks = batch["fingerprint"].to_numpy().view(np.uint64)
        values = [_part_values(marks, p) for p in parts]
        near = [v[:, None] ^ np.concatenate([[0], 1 << np.arange(len(p))]).astype(np.uint64) for v, p in zip(values, parts)]
        costs = np.zeros((len(marks), len(parts), 3))
        for i, v in enumerate(values):
            costs[:, i, 1] = known(i, v)
            costs[:, i, 2] = known(i, near[i]).sum(axis=1) + len(parts[i])
        chosen, cost = thresholds(costs)
        crowded = cost > CANDIDATES
        for i in range(len(parts)):
            for t, probes in ((0, values[i][:, None]), (1, near[i])):
                own = ~crowded & (chosen[:, i] == t)
                yield rows(i, probes[own], marks[own])
        points = np.concatenate([[0], np.uint64(1) << np.arange(BITS, dtype=np.uint64)]).astype(np.uint64)
        yield rows(-1, marks[crowded][:, None] ^ points, marks[crowded])


def fingerprint_links(distinct: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values of column ``fingerprint`` that connect all those
    which differ in at most ``max_bits`` (1 or 2) bits, directly or through others."""
    if max_bits not in (1, 2):
        raise ValueError(f"max_bits must be 1 or 2, got {max_bits}")
    spark, marks = distinct.sparkSession, distinct.select("fingerprint")
    together = np.zeros((BITS, BITS))
    for i, j, n in marks.mapInArrow(_pair_counts, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n")).collect():
        together[i, j] = n
    parts = bit_parts(together, marks.count(), max_bits + 1)
    index = settle(marks.mapInArrow(partial(_index, parts=parts), "part long, value long, other long"), "index")
    counts = index.groupBy("part", F.pmod("value", F.lit(CELLS)).alias("cell")).count().where("count > 1").toPandas()
    cells = []
    for i in range(len(parts)):
        own = counts[counts["part"] == i].sort_values("cell")
        cells.append((own["cell"].to_numpy(), own["count"].to_numpy()))
    shared = spark.sparkContext.broadcast(cells)
    probes = settle(
        marks.mapInArrow(lambda b: _probes(b, parts, shared.value), "part long, value long, fingerprint long"), "probes")
    found = probes.where("part >= 0").join(index, ["part", "value"]).where(
        (F.col("fingerprint") != F.col("other"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits))
    meeting = probes.where("part < 0").groupBy("value").agg(F.collect_set("fingerprint").alias("near"))
    if max_bits == 1:
        meeting = meeting.where(F.array_contains("near", F.col("value"))).withColumn("hub", F.col("value"))
    else:
        meeting = meeting.where(F.size("near") > 1).withColumn("hub", F.array_min("near"))
    return found.select(F.col("fingerprint").alias("a"), F.col("other").alias("b")).union(
        meeting.select("hub", F.explode("near")).where("hub <> col"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2,
) -> DataFrame:
    """One row per row of ``docs``: its id, text_key (a hash of the text), fingerprint (a
    signed 64-bit number), root (the fingerprint that stands for its group) and component_id,
    the least id of the group.

    Null and empty texts have fingerprint 0 and link like any other. Rows may repeat; a null
    id is never the least unless a group has no other. Other columns of ``docs`` don't matter.
    """
    mark = F.arrow_udf(lambda texts: _fingerprints(texts, shingle_words), "long")
    marked = settle(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), mark(F.col(text_col)).alias("fingerprint"),
    ), "fingerprints")
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = settle(
        distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")), "roots")
    least = settle(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "groups")
    homes = settle(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "homes")
    return marked.join(homes, "fingerprint", "left").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def fingerprint_hex(column: str = "fingerprint"):
    """A fingerprint as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the least doc_id.

    Of repeated rows one stays. Rows without an id lose to any with one.
    """
    groups = near_duplicate_groups(docs, "doc_id", "text", shingle_words, max_bits)
    groups = groups.select(
        "root", F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key").alias("row"))
    kept = settle(groups.groupBy("root").agg(F.min("row").alias("row")).select(
        F.col("row.doc_id").alias("_kept_id"), F.col("row.text_key").alias("_kept_key")), "kept")
    out = docs.join(
        kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]) & (F.xxhash64(docs["text"]) == kept["_kept_key"]), "left_semi")
    if groups.groupBy("row").count().where("count > 1").isEmpty():
        return out
    key = F.xxhash64("text")
    return out.withColumn("_text_key", key).dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
