"""Conversations as training text, with the spans that a model learns from.

A turn reads ``<|turn|>role<|text|>text<|end|>``. A text may say such strings itself: every
``<|`` in it gets a backslash, ``<\\|``, and those that have some get one more, so the original
comes back exactly and control strings are only where the template put them.

A batch is assembled column by column: the lengths of all segments give the offsets of all, and
headers and contents are copied to their places in one buffer, which becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
_BATCH_BYTES = 4 << 20
_LAYOUT = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts and the last ends."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[starts[0] : starts[-1]], starts - starts[0]


def assemble(roles: pa.Array, texts: pa.Array, first_turns: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The formatted conversations, and for every turn where its text starts and ends there,
    in characters. ``first_turns`` has the number of each conversation's first turn, and the
    number of turns at its end. There are no nulls."""
    contents = [escaped(roles), escaped(texts)]
    headers = [np.frombuffer(mark.encode(), np.uint8) for mark in (TURN, TEXT, END)]
    data = [_content(column) for column in contents]
    sizes = np.empty((len(roles), 5), np.int64)
    sizes[:, 0::2] = [len(header) for header in headers]
    sizes[:, 1], sizes[:, 3] = np.diff(data[0][1]), np.diff(data[1][1])
    ends = np.cumsum(sizes).reshape(sizes.shape)
    starts = ends - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    for k, header in enumerate(headers):
        out[starts[:, 2 * k, None] + np.arange(len(header))] = header
    for k, (source, offsets) in enumerate(data):
        column = 2 * k + 1
        out[np.repeat(starts[:, column] - offsets[:-1], sizes[:, column]) + np.arange(len(source))] = source
    edges = np.append(starts[:, 0], len(out))[first_turns]
    formatted = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)])
    chars = sizes.copy()
    chars[:, 1], chars[:, 3] = (pc.utf8_length(column).to_numpy(zero_copy_only=False) for column in contents)
    char_ends = np.cumsum(chars).reshape(chars.shape)
    before = np.append(char_ends[:, 4] - chars.sum(axis=1), 0)[first_turns[:-1]] if len(roles) else np.zeros(len(edges) - 1, np.int64)
    before = np.repeat(before, np.diff(first_turns))
    return formatted, char_ends[:, 2] - before, char_ends[:, 3] - before


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch["turns"]
        offsets = np.asarray(turns.offsets.to_numpy() - turns.offsets[0].as_py(), np.int64)
        flat = turns.flatten()
        roles, texts = flat.field("role"), flat.field("text")
        weights = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])[offsets]
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(weights, weights[start] + _BATCH_BYTES, "right")) - 1)
            own = slice(int(offsets[start]), int(offsets[stop]))
            size = own.stop - own.start
            formatted, begins, ends = assemble(
                roles.slice(own.start, size), texts.slice(own.start, size), offsets[start : stop + 1] - own.start)
            learned = pc.equal(roles.slice(own.start, size), LEARNED_ROLE).to_numpy(zero_copy_only=False)
            counts = np.concatenate([[0], np.cumsum(learned)])[offsets[start : stop + 1] - own.start].astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(begins[learned]), pa.array(ends[learned])], ["start", "end"])
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].slice(start, stop - start), formatted.cast(pa.string()), pa.ListArray.from_arrays(pa.array(counts), spans)],
                ["conv_id", "formatted", "learned"])
            start = stop


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (conv_id, turn, role, text): conv_id,
    formatted and learned, the spans of assistant texts in characters of ``formatted``.

    Turns follow their numbers, equal ones role and text; repeated rows are repeated turns.
    Null roles and texts are empty; rows without a conv_id form a conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(_format, f"conv_id {kind}, formatted string, learned array<struct<start:long,end:long>>")


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation, as they were."""
    return [(unescaped(role), unescaped(text)) for role, text in _LAYOUT.findall(formatted)]


def _parse(formatted: pa.Array, learned: pa.Array) -> pa.Array:
    rows = []
    for text, spans in zip(formatted.to_pylist(), learned.to_pylist()):
        rows.append({
            "turns": [{"role": role, "text": own} for role, own in parse_conversation(text)],
            "learned_texts": [unescaped(text[span["start"] : span["end"]]) for span in spans]})
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("learned_texts", pa.list_(pa.string()))]))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` read back: columns turns (role and text) and learned_texts are added."""
    parse = F.arrow_udf(_parse, "turns array<struct<role:string,text:string>>, learned_texts array<string>")
    return formatted.withColumn("_read", parse("formatted", "learned")).select(
        *formatted.columns, "_read.turns", "_read.learned_texts")
