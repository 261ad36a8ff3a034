"""Packing documents into sequences of a fixed number of tokens.

Documents end with a closing token; only those longer than a sequence are cut. How many pieces
there are of each length is all that packing needs to know, so it is planned on that histogram,
whose size is bounded by the sequence length.

The plan solves a configuration linear program: a configuration is a set of lengths that fits
into one sequence, and the program asks how often to use each so that all lengths are covered
with the fewest sequences. Multiplicative weights find the solution: every length has a price
that falls as it gets covered, a knapsack dynamic program finds the configuration that is worth
most at these prices, and that one is used next. Its fractions are rounded down, and best fit
places what that leaves. Pieces of a length are numbered task by task and look up their places by
these numbers, so that the token ids move only once, to their sequences. Until then an id takes
two bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.storage import settle
from cadence.llm.tokens import tokenizer
from cadence.operators.joins import broadcast_if_small

SEQUENCE = 2048
CLOSING_ID = 0
PRICE_ROUNDS = 300
_PIECES = "doc_id {}, piece int, start long, length long, task int, number long, ids binary"


def piece_bounds(total: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``total`` ids; only the first may be under ``most``."""
    first = total % most or most
    return [(0, first), *((at, most) for at in range(first, total, most))]


def token_pieces(docs: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenize column ``text`` and cut: doc_id, piece, start, length and ids (two bytes each), and
    which piece of its length in which task it is (number, from 0, and task). Null and empty texts
    are one piece, the closing token alone.

    Store the result before use: another run may deal the documents to other tasks. ``ranks_file``
    must be readable at that path on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen, task = tokenizer(ranks_file), [0] * (sequence + 1), TaskContext.get().partitionId()
        for batch in batches:
            for k in range(0, len(batch), 256):
                part, rows, kept = batch.slice(k, 256), [], []
                for at, ids in enumerate(own.encode([t.as_py() or "" for t in part["text"]])):
                    ids = np.append(ids, np.uint32(CLOSING_ID)).astype("<u2")
                    for piece, (start, length) in enumerate(piece_bounds(len(ids), sequence)):
                        rows.append((at, piece, start, length, task, seen[length]))
                        seen[length] += 1
                        kept.append(ids[start : start + length].tobytes())
                at, piece, start, length, tasks, number = np.array(rows, np.int64).T
                columns = [part["doc_id"].take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                           pa.array(tasks.astype(np.int32)), pa.array(number), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "task", "number", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def best_configuration(prices: np.ndarray) -> list[int]:
    """The lengths, longest first, that fit into ``len(prices) - 1`` and add up to the most."""
    most = len(prices) - 1
    worth, chosen = np.zeros(most + 1), np.zeros(most + 1, np.int64)
    for room in range(1, most + 1):
        values = prices[1 : room + 1] + worth[room - 1 :: -1] if room > 1 else prices[1:2] + worth[:1]
        k = int(values.argmax())
        if values[k] > worth[room - 1]:
            worth[room], chosen[room] = values[k], k + 1
        else:
            worth[room] = worth[room - 1]
    found, room = [], most
    while room:
        if chosen[room]:
            found.append(int(chosen[room]))
        room -= int(chosen[room]) or 1
    return sorted(found, reverse=True)


def fractional_plan(
    counts: np.ndarray, rounds: int = PRICE_ROUNDS, rate: float = 1.0, step: float = 0.3,
) -> dict[tuple[int, ...], float]:
    """How often to use which configuration so that ``counts[length]`` pieces are covered.

    Long pieces are dear at first, by the square of their length: few others go with them. Each
    round covers up to the part ``step`` of the scarcest length in its configuration.
    """
    most = len(counts) - 1
    covered, uses = np.zeros(most + 1), {}
    there = counts > 0
    for _ in range(rounds if there.any() else 0):
        prices = np.where(there, np.exp(-rate * (covered - covered[there].min())) * np.arange(most + 1.0) ** 2, -np.inf)
        found = best_configuration(prices)
        lengths, each = np.unique(found, return_counts=True)
        times = step * float((counts[lengths] / each).min())
        covered[lengths] += each * times / counts[lengths]
        uses[tuple(found)] = uses.get(tuple(found), 0.0) + times
    share = np.average(covered, weights=counts * np.arange(most + 1)) if there.any() else 1
    return {found: times / max(1.0, share) for found, times in uses.items()}


def best_fit(counts: np.ndarray) -> dict[tuple[int, ...], int]:
    """Place pieces, longest first, into the sequence with the least room that takes them."""
    most = len(counts) - 1
    open_by_room: dict[int, dict[tuple[int, ...], int]] = {}

    def put(found: tuple[int, ...], room: int, times: int) -> None:
        own = open_by_room.setdefault(room, {})
        own[found] = own.get(found, 0) + times

    for length in range(most, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, own in open_by_room.items() if r >= length and own), default=None)
            if room is None:
                each = most // length
                if left >= each:
                    put((length,) * each, most - each * length, left // each)
                if left % each:
                    put((length,) * (left % each), most - left % each * length, 1)
                break
            found, times = open_by_room[room].popitem()
            used = min(times, left)
            if times > used:
                open_by_room[room][found] = times - used
            put((*found, length), room - length, used)
            left -= used
    plan: dict[tuple[int, ...], int] = {}
    for own in open_by_room.values():
        for found, times in own.items():
            plan[found] = plan.get(found, 0) + times
    return plan


def packing_plan(counts: np.ndarray, rounds: int = PRICE_ROUNDS) -> dict[tuple[int, ...], int]:
    """Configurations and whole numbers of sequences that hold exactly ``counts`` pieces."""
    left, plan = counts.copy(), {}
    for found, times in sorted(fractional_plan(counts, rounds).items(), key=lambda use: (-use[1], use[0])):
        lengths, each = np.unique(found, return_counts=True)
        whole = min(int(times), int((left[lengths] // each).min()))
        if whole:
            left[lengths] -= each * whole
            plan[found] = whole
    for found, times in best_fit(left).items():
        plan[found] = plan.get(found, 0) + times
    return plan


@dataclass
class Places:
    """For pieces of one length, by their number among these: sequence and offset."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: dict[tuple[int, ...], int], most: int) -> Places:
        taken, rows, sequence = np.zeros(most + 1, np.int64), [], 0
        for found, times in plan.items():
            offset = 0
            for length in found:
                rows.append((length << 48 | int(taken[length]), sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 3).T)

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = lengths << 48 | numbers
        at = np.searchsorted(self.keys, keys, "right") - 1
        return self.sequences[at] + keys - self.keys[at], self.offsets[at]


def pack(pieces: DataFrame, sequence: int = SEQUENCE, rounds: int = PRICE_ROUNDS) -> DataFrame:
    """``pieces`` as ``token_pieces`` makes them, with sequence_id and offset instead of task and
    number.

    Every piece gets a place; pieces in a sequence follow each other from offset 0. An empty
    table stays empty.
    """
    by_task = settle(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    counts = np.zeros(sequence + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = pieces.sparkSession.sparkContext.broadcast(Places.of(packing_plan(counts, rounds), sequence))

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        found = places.value.find(lengths.to_numpy(), numbers.to_numpy())
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = settle(by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "before")
    found = pieces.join(broadcast_if_small(before), ["length", "task"]).withColumn(
        "_place", F.arrow_udf(place, "sequence_id long, offset long")("length", F.col("before") + F.col("number")))
    return found.select(*[c for c in pieces.columns if c not in ("task", "number")], "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenize ``docs`` and give each piece its sequence and offset there. Rows may repeat: each
    gets places of its own."""
    return pack(settle(token_pieces(docs, ranks_file, sequence), "pieces", "zstd"), sequence)


def _numbers(ids: pa.Array) -> pa.Array:
    sizes = [len(value.as_buffer()) // 2 for value in ids]
    values = np.frombuffer(b"".join(value.as_py() for value in ids), "<u2").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes], dtype=np.int32)), pa.array(values))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence of a packing: sequence_id, ids and pieces, an array of
    offset, doc_id, piece, start and length."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id", "piece", "start", "length")))
    whole = F.aggregate("parts.ids", F.lit(b""), lambda together, ids: F.concat(together, ids))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.arrow_udf(_numbers, "array<int>")(whole).alias("ids"),
        F.transform("parts", lambda p: p.dropFields("ids")).alias("pieces"))


def _checksums(ids: pa.Array) -> pa.Array:
    values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())


def write_sequences(docs: DataFrame, ranks_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """Write the token sequences that hold ``docs`` and list the pieces that are read back:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    written = settle(sequences(pack_documents(docs, ranks_file, sequence)), "sequences", "zstd")
    pieces = F.transform("pieces", lambda p: p.withField(
        "ids", F.slice(F.col("ids"), (p["offset"] + 1).cast("int"), p["length"].cast("int"))))
    return written.select("sequence_id", F.explode(pieces).alias("own")).select(
        "own.doc_id", "own.piece", "own.start", "own.length",
        F.arrow_udf(_checksums, "long")("own.ids").alias("ids_crc32"), "sequence_id", "own.offset")
