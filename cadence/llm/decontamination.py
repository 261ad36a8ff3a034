"""Documents that contain passages of a benchmark, with words exchanged or not.

Runs of words are hashed through fixed masks that leave out some positions (spaced seeds), so
a run still matches when the words at those positions were replaced. A mask's hashes of the
benchmark are looked up for every position of every document. Around each hit the two texts
are laid side by side, and the hit counts if most words of a stretch of the passage agree, or
all words of a shorter run. Passages shorter than the masks are looked up as a whole.

A phrase that many passages share says little about which of them a document quotes. Such a hit
is looked up again together with one more word of the passage: since few words of a stretch may
differ, one of its rarest words beside the phrase must agree. So the work follows the quotes,
not the number of passages that use a phrase.

Only column expressions are used: hashing, lookup and comparison run inside one stage, and
nothing but the found pairs is shuffled. Texts are searched in blocks of words, since every hit
carries the words around it: so memory doesn't grow with the length of a text.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle

#: 1: the word at this position counts; 0: it may be any.
MASKS = ("1110111", "11011011", "1111110")
#: The stretch of a passage that is compared, and the share of its words that must agree.
STRETCH, AGREE = 20, 0.8
#: So many words in a row that all agree are enough, whatever stands around them.
EXACT_RUN = 13
#: Letters of scripts without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each is a word.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"
#: Hashes that stand at more places of the benchmark are looked up with a further word.
COMMON_SEED = 16
#: Words of a document that are searched together.
BLOCK = 200
#: Hashes of the benchmark that are broadcast at once; more go in further passes.
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation; none for null. In scripts without
    spaces every letter is a word."""
    words = F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $1 "), r"[^\p{L}\p{N}]+")
    return F.array_remove(words, "")


def _seeds(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """One row for each position in ``words`` and mask: seed and at (from 0), besides all
    columns. Masks that reach over the end find nothing there."""
    shortest = min(map(len, masks))
    placed = rows.where(F.size("words") >= shortest).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - shortest)).alias("at"))
    seeds = [
        F.when(F.col("at") + len(mask) <= F.size("words"),
               F.xxhash64(F.lit(int("1" + mask, 2)), *[F.get("words", F.col("at") + k) for k, sign in enumerate(mask) if sign == "1"]))
        for mask in masks
    ]
    return placed.select("*", F.explode(F.array(*seeds)).alias("seed")).where("seed IS NOT NULL")


def _blocks(texts: DataFrame, reach: int) -> DataFrame:
    """``texts`` with ``words`` cut into blocks of ``BLOCK`` words, each with up to ``reach`` more words on
    both sides; ``block_start`` is where in the text its words begin, ``lead`` how many of them come before the block."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(BLOCK))
    block = F.transform(starts, lambda at: F.struct(
        F.greatest(at - reach, F.lit(0)).alias("block_start"), F.least(at, F.lit(reach)).alias("lead"),
        F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.least(at, F.lit(reach)) + BLOCK + reach).alias("words")))
    others = [name for name in texts.columns if name != "words"]
    return texts.select(*others, F.explode_outer(block).alias("block")).select(*others, "block.*")


def _stretch(stretch: int, lead: int) -> tuple[Column, Column]:
    """How long the compared stretch of ``words`` is, and where it begins around a hit at ``item_at``."""
    size = F.size("item_words")
    length = F.least(size, F.lit(stretch))
    return length, F.greatest(F.lit(0), F.least(F.col("item_at") - F.floor((length - lead) / 2).cast("int"), size - length))


def _lookups(seeds: DataFrame, passages: DataFrame, agree: float, common: int) -> DataFrame:
    """What to look up to find each place of ``seeds``: its seed, and offset and key, which is a
    hash of the seed and the word at that offset from the place; besides passage and item_at.

    Offset 0 is a word of the seed itself and so adds nothing; common seeds get the offsets of
    their rarest words, one more than may differ, and the rarest of the exact run.
    """
    may_differ = F.floor(F.col("length") * (1 - agree) + 1e-6).cast("int")
    often = seeds.groupBy("seed").count().where(F.col("count") > common).select("seed", F.lit(True).alias("often"))
    marked = seeds.join(often, "seed", "left").withColumn(
        "often", F.col("often").isNotNull() & (F.col("length") - F.length(F.replace("mask", F.lit("0"))) > may_differ))
    place = ["seed", "passage", "item_at"]
    in_stretch = F.col("offset").between(F.col("low"), F.col("low") + F.col("length") - 1)
    in_run = F.col("offset").between(0, EXACT_RUN - 1) & (F.col("item_at") + EXACT_RUN <= F.size("words"))
    hashed = (F.col("offset") >= 0) & (F.col("mask").substr(F.greatest(F.col("offset"), F.lit(0)) + 1, F.lit(1)) == "1")
    beside = marked.where("often").join(passages, "passage").select("*", F.explode(F.sequence(
        F.least("low", F.lit(0)), F.greatest(F.col("low") + F.col("length") - 1, F.lit(EXACT_RUN - 1)))).alias("offset"))
    beside = settle(beside.where((in_stretch | in_run) & ~hashed).select(
        *place, "offset", F.get("words", F.col("item_at") + F.col("offset")).alias("word"), in_stretch.alias("in_stretch"),
        in_run.alias("in_run"), may_differ.alias("may_differ")), "beside")
    ranked = beside.join(beside.groupBy("seed", "offset", "word").count(), ["seed", "offset", "word"])
    choice = F.struct("count", "offset", "word")
    chosen = ranked.groupBy(*place, "may_differ").agg(
        F.array_sort(F.collect_list(F.when(F.col("in_stretch"), choice))).alias("stretch"),
        F.array_sort(F.collect_list(F.when(F.col("in_run"), choice))).alias("run"))
    chosen = chosen.select(*place, F.explode(F.array_distinct(F.concat(
        F.slice("stretch", F.lit(1), F.col("may_differ") + 1), F.slice("run", 1, 1)))).alias("own"))
    alone = marked.where("NOT often").select(*place, F.lit(0).alias("offset"), "word")
    return alone.union(chosen.select(*place, "own.offset", "own.word")).select(
        "seed", "offset", F.xxhash64("seed", "offset", "word").alias("key"), "passage", "item_at")


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, stretch: int = STRETCH,
    agree: float = AGREE, broadcast_rows: int = BROADCAST_ROWS, common_seed: int = COMMON_SEED,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains: doc_id, text_key (a hash of
    the text), item_id, agreement (the largest share of agreeing words in a stretch) and
    word_start (where in the document's words that stretch begins, at its first occurrence).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A run of ``EXACT_RUN`` equal words
    is enough for a pair, whose agreement may then be under ``agree``. Items of fewer words than
    the shortest mask are found by all their words in a row; empty and null texts aren't searched. Items that say the same are all reported. Repeated rows give one pair.

    Every mask begins with 1. ``common_seed`` changes how pairs are searched, not which are found.
    """
    items = settle(benchmark.select("item_id", plain_words(F.col("text")).alias("words")).distinct(), "items")
    passages = settle(items.select(F.xxhash64("words").alias("passage"), "words").distinct(), "passages")
    size, shortest = F.size("words"), min(map(len, masks))
    short = [r.n for r in passages.where((size > 0) & (size < shortest)).select(size.alias("n")).distinct().orderBy("n").collect()]
    length, first = _stretch(stretch, len(masks[0]))
    placed = []
    for mask in (*masks, *("1" * n for n in short)):
        own = passages.where(size == len(mask) if len(mask) < shortest else size >= shortest)
        own = _seeds(own, (mask,)).withColumnsRenamed({"words": "item_words", "at": "item_at"})
        placed.append(own.select(
            "seed", "passage", "item_at", F.get("item_words", "item_at").alias("word"), F.lit(mask).alias("mask"),
            length.alias("length"), (first - F.col("item_at")).alias("low"),
            F.xxhash64(F.slice("item_words", first + 1, length)).alias("around"),
            F.xxhash64(F.slice("item_words", F.col("item_at") + 1, EXACT_RUN)).alias("onward")))
    # places of a passage with the same words around them give the same pairs
    alike = functools.reduce(DataFrame.union, placed).groupBy("seed", "passage", "word", "mask", "length", "low", "around", "onward")
    seeds = settle(alike.agg(F.min("item_at").alias("item_at")), "seeds")
    lookups = settle(_lookups(seeds, passages, agree, common_seed), "lookups")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    blocks = _blocks(texts, max(stretch, EXACT_RUN, *map(len, masks)))
    positions = _seeds(blocks, (*masks, *("1" * n for n in short))).where(F.col("at").between(F.col("lead"), F.col("lead") + BLOCK - 1))
    passes = max(1, math.ceil(lookups.count() / broadcast_rows))
    found = []
    for number in range(passes):
        own = F.pmod("passage", F.lit(passes)) == number
        wanted = lookups.where(own)
        offsets = wanted.groupBy("seed").agg(F.collect_set("offset").alias("offsets"))
        hits = positions.join(F.broadcast(offsets), "seed").select("*", F.explode("offsets").alias("offset"))
        hits = hits.withColumn("key", F.xxhash64("seed", "offset", F.get("words", F.col("at") + F.col("offset"))))
        hits = hits.join(F.broadcast(wanted.select("key", "passage", "item_at")), "key").join(
            F.broadcast(passages.where(own).withColumnRenamed("words", "item_words")), "passage")
        run = (F.col("item_at") + EXACT_RUN <= F.size("item_words")) & (
            F.slice("item_words", F.col("item_at") + 1, EXACT_RUN) == F.slice("words", F.col("at") + 1, EXACT_RUN))
        hits = hits.select("doc_id", "text_key", "passage", run.alias("run"), "words", "item_words", length.alias("length"),
                           first.alias("first"), (F.col("at") - F.col("item_at")).alias("shift"), "block_start")
        same = F.filter(F.sequence("first", F.col("first") + F.col("length") - 1),
                        lambda k: F.get("item_words", k) == F.when(k + F.col("shift") >= 0, F.get("words", k + F.col("shift"))))
        found.append(hits.select("doc_id", "text_key", "passage", "run", (F.size(same) / F.col("length")).alias("agreement"),
                                 (F.col("block_start") + F.greatest(F.lit(0), F.col("first") + F.col("shift"))).alias("start")))
    pairs = functools.reduce(DataFrame.union, found).where((F.col("agreement") >= agree) | F.col("run"))
    best = pairs.groupBy("doc_id", "text_key", "passage").agg(
        F.max(F.struct("agreement", (-F.col("start")).alias("start"))).alias("best"))
    names = items.select("item_id", F.xxhash64("words").alias("passage"))
    return best.join(names, "passage").select(
        "doc_id", "text_key", "item_id", F.col("best.agreement").alias("agreement"), (-F.col("best.start")).alias("word_start"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no passage of the benchmark was found."""
    leaks = settle(benchmark_overlaps(docs, benchmark).select(
        F.col("doc_id").alias("_leak_id"), F.col("text_key").alias("_leak_key")).distinct(), "leaks")
    return docs.join(
        leaks, docs["doc_id"].eqNullSafe(leaks["_leak_id"]) & (F.xxhash64(docs["text"]) == leaks["_leak_key"]), "left_anti")
