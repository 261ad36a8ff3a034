"""Aligning the tokens that two vocabularies make of the same texts.

Both tokenizers cut a text's bytes at offsets of their own. Where both cut, the text falls into
groups: the fewest tokens of either side that cover the same bytes. They are found by divide and
conquer: look for a shared cut near the middle of the text, by bisection of the other side's
offsets, and go on with both halves; what holds no shared cut is a group.

The two tokens that end a group end at the same byte and are linked. How often each pair of ids
is linked in the whole corpus says which ids of the two vocabularies stand for each other. The
counts of frequent pairs, as many as fit a fixed size, go to every task; the few links of rarer
pairs are joined with theirs. Between these steps a text is held as its tally: each of its pairs
once, and how many links hold it. Words repeat, so that is far less than all links.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.tokens import Tokenizer, tokenizer

#: Linked pairs whose counts are sent to every task at most, 17 bytes each.
FREQUENT_PAIRS = 2_000_000
#: Entries of tallies that a task gathers before it adds them up.
_GATHERED = 1 << 20
#: Both vocabularies have fewer ids than fit in so many bits.
_ID_BITS = 16
#: Texts are aligned together up to this number and, unless one alone is longer, so many bytes.
_TEXTS, _TEXT_BYTES = 64, 1 << 20


class PieceVocabulary:
    """A sentencepiece model and the bytes of its pieces."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.bytes_of = [self._bytes(self.model.id_to_piece(k)) for k in range(self.model.get_piece_size())]
        self.sizes = np.fromiter(map(len, self.bytes_of), np.int64, len(self.bytes_of))

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()


@functools.cache
def _pieces(model_file: str) -> PieceVocabulary:
    """One vocabulary for each Python process."""
    return PieceVocabulary(model_file)


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both sides end a token: the positions of these tokens in ``a_ends`` and ``b_ends``,
    in order. Both rise and end at the same offset.

    All intervals of one depth are halved at once. An interval ends at a shared cut, so only the
    tokens before its last are tried, those nearest to the middle first.
    """
    cut = np.zeros(len(a_ends), bool)
    cut[-1:] = True
    first, last = (np.array([0]), np.array([len(a_ends) - 1])) if len(a_ends) > 1 else (np.zeros(0, int), np.zeros(0, int))
    while len(first):
        halves, step = [], 0
        while len(first):
            at = (first + last) // 2 + (step + 1 >> 1) * (-1 if step & 1 else 1)
            shared = b_ends[np.searchsorted(b_ends, a_ends[at])] == a_ends[at]
            cut[at[shared]] = True
            halves += [(first[shared], at[shared]), (at[shared] + 1, last[shared])]
            step += 1
            left = ~shared & (step < last - first)
            first, last = first[left], last[left]
        first, last = (np.concatenate(side) for side in zip(*halves))
        first, last = first[first < last], last[first < last]
    a_cuts = np.flatnonzero(cut)
    return a_cuts, np.searchsorted(b_ends, a_ends[a_cuts])


@functools.cache
def _signed(sign: str, size: int) -> np.ndarray:
    return np.array([f"{k}{sign}" for k in range(size)], object)


def signed_ids(a_ids: np.ndarray, b_ids: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> np.ndarray:
    """The ids of both sides as text, group by group. Each has a sign after it: ``|`` between
    the sides, ``;`` after a group, and a comma elsewhere."""
    size = 1 << _ID_BITS
    a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
    a_places = np.arange(len(a_ids)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    b_places = np.arange(len(b_ids)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    out = np.empty(len(a_ids) + len(b_ids), object)
    out[a_places], out[b_places] = _signed(",", size)[a_ids], _signed(",", size)[b_ids]
    out[a_places[a_cuts]], out[b_places[b_cuts]] = _signed("|", size)[a_ids[a_cuts]], _signed(";", size)[b_ids[b_cuts]]
    return out


def _tallies(links: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The tally of each text, whose links lie between two ``edges``: its pairs, then their numbers of links."""
    pairs = links[:, 1] << _ID_BITS | links[:, 0]
    owners = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    found, times = np.unique(owners << 2 * _ID_BITS | pairs, return_counts=True)
    ends = np.searchsorted(found, np.arange(len(edges)) << 2 * _ID_BITS)
    both = np.stack([found & (1 << 2 * _ID_BITS) - 1, times]).astype("<u4")
    return [both[:, a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _tally(value: bytes) -> np.ndarray:
    """The pairs of a text, each as one number, and below them how many links hold each."""
    return np.frombuffer(value, "<u4").reshape(2, -1).astype(np.int64)


def _aligned(texts: list[str], words: Tokenizer, pieces: PieceVocabulary, tally: bool) -> list[tuple]:
    """The row of each text. All texts are laid end to end, where each end is a shared cut."""
    a_all = words.encode([" " + t if t else t for t in texts], added=False)
    b_all = [pieces.model.encode(t, num_threads=1) for t in texts]
    for k, text in enumerate(texts):
        if not text or b"".join(map(pieces.bytes_of.__getitem__, b_all[k])) != b" " + text.encode():
            a_all[k], b_all[k] = np.zeros(0, np.int64), []
    a_ids, b_ids = np.concatenate(a_all).astype(np.int64), np.fromiter(chain.from_iterable(b_all), np.int64)
    a_edges, b_edges = (np.cumsum([0, *map(len, side)]) for side in (a_all, b_all))
    a_cuts, b_cuts = shared_cuts(np.cumsum(words.sizes[a_ids]), np.cumsum(pieces.sizes[b_ids]))
    parts = signed_ids(a_ids, b_ids, a_cuts, b_cuts).tolist()
    links = np.column_stack([a_ids[a_cuts], b_ids[b_cuts]])
    groups = np.searchsorted(a_cuts, a_edges)
    held = _tallies(links, groups) if tally else [links[a:b].astype("<u4").tobytes() for a, b in zip(groups[:-1], groups[1:])]
    rows = []
    for k in range(len(texts)):
        text = "".join(parts[a_edges[k] + b_edges[k] : a_edges[k + 1] + b_edges[k + 1]])[:-1]
        rows.append((len(a_all[k]), len(b_all[k]), int(groups[k + 1] - groups[k]), text and hashlib.sha256(text.encode()).hexdigest(), held[k]))
    return rows


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows that are aligned together, in order."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < len(batch):
        fitting = int(np.searchsorted(ends, before + _TEXT_BYTES, "right"))
        end = max(start + 1, min(start + _TEXTS, fitting))
        yield batch.slice(start, end - start)
        start, before = end, int(ends[end - 1])


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str, tally: bool = False) -> DataFrame:
    """Encode column ``text`` both ways and align: doc_id, n_a, n_b, n_groups, groups_sha256 and
    links, the pairs of linked ids (8 bytes each: the id of the byte vocabulary, then that of the pieces).
    With ``tally``, links has each different pair once and how many links hold it, as ``link_counts`` takes them.

    The piece vocabulary puts a space before a text, so the other one gets it too. Special
    tokens named in a text are plain text. Texts that are null or empty, or that the pieces
    can't give back byte for byte, have no tokens: their counts are 0, groups_sha256 is empty.
    Both files must be readable at these paths on every executor.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces = tokenizer(ranks_file), _pieces(model_file)
        for batch in batches:
            for part in _slices(batch):
                rows = _aligned([t.as_py() or "" for t in part["text"]], words, pieces, tally)
                columns = [part["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.string(), pa.binary())))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    pairs, times = np.concatenate(held, axis=1)
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pa.RecordBatch.from_arrays([pa.array(pairs[first]), pa.array(np.add.reduceat(times[order], first))], ["pair", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts, from their tallies: pair (the piece's id
    above the lowest 16 bits, the other in them), n, and best: whether no other pair of the piece has more."""

    def own_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for links in (value.as_py() for batch in batches for value in batch["links"]):
            held.append(_tally(links))
            size += held[-1].shape[1]
            if size > _GATHERED:
                yield _counted(held)
                held, size = [], 0
        if size:
            yield _counted(held)

    counts = aligned.select("links").mapInArrow(own_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", _ID_BITS)))
    return counts.withColumn("best", F.col("n") == most)


def _frequent(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs are linked as often as, or more often."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    size, held = max(sizes, default=0) + 1, 0
    while size and held + sizes.get(size - 1, 0) <= most:
        size -= 1
        held += sizes.get(size, 0)
    return 1 << size


def aligned_documents(docs: DataFrame, ranks_file: str, model_file: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_a, n_b (tokens of either side), n_groups, n_links,
    n_best (links of pairs no rarer than any other of their piece), count_sum (how often the
    linked pairs are linked in all texts, added up over all links) and groups_sha256.

    Every group has one link. See ``align_tokens`` for texts without tokens; these get zeros.
    Repeated rows count as often; other columns don't matter.
    """
    aligned = settle(align_tokens(docs, ranks_file, model_file, tally=True).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = settle(link_counts(aligned), "counts")
    least = _frequent(counts, frequent_pairs)
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def compare(links: pa.Array) -> pa.Array:
        pairs, n, best = shared.value
        sums, bests, rest = [], [], []
        for value in links:
            own, times = _tally(value.as_py())
            at = np.searchsorted(pairs, own)
            at[at == len(pairs)] = 0
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums.append(int(n[at[known]] @ times[known]))
            bests.append(int(best[at[known]] @ times[known]))
            rest.append(np.repeat(own[~known], times[~known]))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(list(map(pa.array, (sums, bests, rest), kinds)), ["count_sum", "n_best", "rare"])

    compared = settle(aligned.withColumn("own", F.arrow_udf(compare, "count_sum long, n_best long, rare array<long>")("links")).select(
        "row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "own.*"), "compared")
    rare = compared.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    return compared.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
