"""Token ids of whole texts, word by word.

A byte-pair vocabulary encodes each word of a text on its own, and words repeat. So the words
are found for many texts at once in numpy, their ids are looked up by a 64-bit hash, and only
words not met before go to ``tiktoken``. A word found by its hash is compared letter by letter
with the one remembered, so words of equal hashes keep their own ids. The split is that of the
vocabulary's own pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import regex
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The token that the vocabulary adds to its ranks, with the id after them, wherever a text names it.
ADDED_TOKEN = "<|endoftext|>"
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_FACTOR = 0x9E3779B97F4A7C15
#: Words that are remembered, and places for them: a word whose place is taken is encoded anew.
_WORDS, _PLACE_BITS = 1 << 19, 21
#: Texts are taken together up to so many characters; longer ones are cut between words.
BLOCK_CHARS = 1 << 18
#: Longer words are encoded anew each time.
_LONGEST = 64
_CUT = regex.compile(r"(?<=\S) (?=\S)")


@functools.cache
def _kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]) : ord(run[0][-1]) + 1] = kind
    return kinds


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pattern starts a new word, for texts that lie end to end in ``points``."""
    kind = _kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[text_starts] = first[-1] = True
    space = kind == _SPACE
    starts = first[:-1].copy()
    # A space starts a word after another sign, and before one: the last of several spaces.
    starts[1:] |= space[1:] & ~space[:-1]
    starts[:-1] |= space[:-1] & ~space[1:] & ~first[1:-1]
    # Other signs start one where the kind changes, but for a single blank that they take in.
    starts[1:] |= ~space[1:] & (kind[1:] != kind[:-1]) & (points[:-1] != ord(" "))
    for at in np.flatnonzero(starts & (points == ord("'"))):
        tail = points[at + 1 : at + 3].tolist()
        ends = np.flatnonzero(first[at + 1 : at + 3])
        tail = "".join(map(chr, tail[: ends[0]] if len(ends) else tail))
        size = 2 if tail[:1] in ("s", "t", "m", "d") and tail else 3 if tail in ("re", "ve", "ll") else 0
        if size:
            starts[at + 1 : at + size] = False
            starts[at + size : at + size + 1] = True
    return starts


class _Parts:
    """Arrays of different lengths, end to end, that grows at its end and can be cut there."""

    def __init__(self, kind: type):
        self._values, self.ends = np.zeros(1 << 16, kind), np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.ends) - 1

    def add(self, values: np.ndarray, counts: np.ndarray) -> None:
        start, end = int(self.ends[-1]), int(self.ends[-1]) + len(values)
        if end > len(self._values):
            self._values = np.concatenate([self._values[:start], np.zeros(end, self._values.dtype)])
        self._values[start:end] = values
        self.ends = np.concatenate([self.ends, start + np.cumsum(counts)])

    def cut(self, size: int) -> None:
        self.ends = self.ends[: size + 1]

    def sizes(self, which: np.ndarray) -> np.ndarray:
        return self.ends[which + 1] - self.ends[which]

    def take(self, which: np.ndarray) -> np.ndarray:
        """The chosen arrays end to end."""
        sizes = self.sizes(which)
        before = np.cumsum(sizes) - sizes
        return self._values[np.repeat(self.ends[which] - before, sizes) + np.arange(int(sizes.sum()))]


class Tokenizer:
    """Encodes texts with the ranks in ``ranks_file`` (lines of base64 bytes and a rank)."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n"]
        self._added = np.array([len(ranks)], np.uint32)
        #: How many bytes each id stands for.
        self.sizes = np.zeros(len(ranks) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.sizes[-1] = len(ADDED_TOKEN)
        factors = np.full(2 * BLOCK_CHARS, _FACTOR, np.uint64)
        factors[0] = 1
        self._powers = np.cumprod(factors)
        factors[1:] = pow(_FACTOR, -1, 1 << 64)
        self._inverse = np.cumprod(factors)
        self._names = np.zeros(1 << _PLACE_BITS, np.uint64)
        self._word_at = np.zeros(1 << _PLACE_BITS, np.int32)
        self._ids, self._letters = _Parts(np.uint32), _Parts(np.uint32)

    def _hashes(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(points) > len(self._powers):  # one word longer than a block
            factors = np.full(2 * len(points), _FACTOR, np.uint64)
            factors[0] = 1
            powers = np.cumprod(factors)
            factors[1:] = pow(_FACTOR, -1, 1 << 64)
            inverse = np.cumprod(factors)
        else:
            powers, inverse = self._powers, self._inverse
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((points + np.uint64(1)) * powers[: len(points)], out=sums[1:])
        names = np.diff(sums[ends]) * inverse[ends[:-1]] * np.uint64(0xD6E8FEB86659FD93)
        return np.maximum(names, np.uint64(1))  # 0 marks a free place

    def _new_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each has. One call encodes all words
        with a sign, each after a line end, which is a word and an id by itself."""
        blank = [k for k, word in enumerate(words) if word.isspace() or "\n" in word]
        if blank:
            own = dict(zip(blank, (self._encoding.encode_ordinary(words[k]) for k in blank)))
            words = [word if k not in own else "a" for k, word in enumerate(words)]
        ids = np.array(self._encoding.encode_ordinary("\n" + "\n".join(words)), np.uint32)
        marks = np.append(np.flatnonzero(ids == self._line_end), len(ids))
        counts = np.diff(marks) - 1
        if not blank:
            return np.delete(ids, marks[:-1]), counts
        parts = [np.array(own[k], np.uint32) if k in own else ids[a + 1 : b]
                 for k, (a, b) in enumerate(zip(marks[:-1].tolist(), marks[1:].tolist()))]
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in texts]
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_starts = np.cumsum([0, *map(len, texts)])
        starts = np.flatnonzero(word_starts(points, text_starts))
        ends = np.append(starts, len(points))
        sizes = np.diff(ends)
        names = self._hashes(points, ends)
        places = (names >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)
        word = self._word_at[places].astype(np.int64)
        known = len(self._ids)

        def learn(at: np.ndarray) -> None:
            found = self._new_words([joined[a:b] for a, b in zip(ends[at].tolist(), ends[at + 1].tolist())])
            self._ids.add(*found)
            self._letters.add(np.concatenate([points[a:b] for a, b in zip(ends[at].tolist(), ends[at + 1].tolist())]), sizes[at])

        new = np.flatnonzero(self._names[places] != names)
        kept = 0
        if len(new):
            _, at, which = np.unique(names[new], return_index=True, return_inverse=True)
            short = sizes[new[at]] <= _LONGEST
            order = np.argsort(~short, kind="stable")  # short words first: these can be remembered
            some = new[at[order]]
            learn(some)
            word[new] = known + np.argsort(order)[which]
            if known < _WORDS:
                kept = int(short.sum())
                free = np.flatnonzero(self._names[places[some[:kept]]] == 0)
                # Two new words may want one place: the later one has it, with its own number.
                self._word_at[places[some[free]]] = word[some[free]]
                self._names[places[some[free]]] = names[some[free]]
        differs = self._letters.sizes(word) != sizes
        same = np.flatnonzero(~differs)
        off = self._letters.take(word[same]) != (points if len(same) == len(sizes) else points[np.repeat(~differs, sizes)])
        if off.any():
            differs[same[np.searchsorted(np.cumsum(sizes[same]), np.flatnonzero(off), "right")]] = True
        if differs.any():  # other words of the same hash
            wrong = np.flatnonzero(differs)
            word[wrong] = len(self._ids) + np.arange(len(wrong))
            learn(wrong)
        found = self._ids.take(word)
        total = np.concatenate([[0], np.cumsum(self._ids.sizes(word))])
        self._ids.cut(known + kept)
        self._letters.cut(known + kept)
        edges = total[np.searchsorted(starts, text_starts)]
        return [found[a:b] for a, b in zip(edges[:-1], edges[1:])]

    def encode(self, texts: list[str], added: bool = True) -> list[np.ndarray]:
        """The ids of each text. ``ADDED_TOKEN`` in a text is one id and parts the words around it;
        without ``added`` it is plain text."""
        parts, owner, after_added = [], [], set()
        for k, text in ((k, part) for k, text in enumerate(texts) for part in (text.split(ADDED_TOKEN) if added else [text])):
            if owner and owner[-1] == k:
                after_added.add(len(parts))
            start = 0
            while len(text) - start > BLOCK_CHARS and (cut := _CUT.search(text, start + BLOCK_CHARS)):
                parts.append(text[start : cut.start()])
                owner.append(k)
                start = cut.start()
            parts.append(text[start:] if start else text)
            owner.append(k)
        found: list[list[np.ndarray]] = [[] for _ in texts]
        start = size = 0
        for k, part in enumerate([*parts, ""]):
            if k == len(parts) or k > start and size + len(part) > BLOCK_CHARS:
                for at, ids in enumerate(self._encode(parts[start:k]), start):
                    found[owner[at]] += [self._added, ids] if at in after_added else [ids]
                start, size = k, 0
            size += len(part)
        return [ids[0] if len(ids) == 1 else np.concatenate(ids) for ids in found]


@functools.cache
def tokenizer(ranks_file: str) -> Tokenizer:
    """One tokenizer for each Python process."""
    return Tokenizer(ranks_file)
