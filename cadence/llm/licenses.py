"""Licence notices in documents, found by diagonal voting against known wordings.

All runs of a few words in a document are hashed and joined with those of the wordings. A match
at word i of the document and word j of a wording votes for the diagonal i - j: a copy puts all
its votes on one, and words added or left out move the rest of it to a neighbouring one. Votes
are counted per diagonal, neighbouring diagonals are merged into a span, and a span counts if
the runs found there cover enough of the wording.

Only column expressions are used, and nothing but matches is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.license_texts import MORE_PHRASES, PHRASES, TEXTS
from cadence.llm.storage import settle

#: Words in a run, for phrases and for texts.
PHRASE_RUN, TEXT_RUN = 2, 5
#: The share of a text's words that a span must cover, and by what part of its length the span may
#: be longer or shorter.
COVERED, SLACK = 0.5, 0.1


class Wording(NamedTuple):
    """``text`` stands for the licence ``label``; a phrase must be there word for word."""

    text: str
    label: str
    phrase: bool
    base: bool = False


WORDINGS = (
    *(Wording(text, label, True, True) for text, label in PHRASES),
    *(Wording(text, label, True) for text, label in MORE_PHRASES),
    *(Wording(text, label, False) for label, text in TEXTS),
)


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all other letters and signs beyond ASCII, A-Z in
    lower case; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(rows: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """One row for each position in ``words`` and run size: run (its hash), size and at (from 0)."""
    placed = rows.where(F.size("words") >= min(sizes)).select(
        "*", F.explode(F.sequence(F.lit(0), F.size("words") - min(sizes))).alias("at"))
    hashes = [
        F.when(F.col("at") + size <= F.size("words"), F.xxhash64(F.lit(size), *[F.get("words", F.col("at") + k) for k in range(size)]))
        for size in sizes
    ]
    return placed.select("*", F.explode(F.array(*hashes)).alias("run")).where("run IS NOT NULL")


def license_spans(docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS) -> DataFrame:
    """Where column ``text`` has one of the wordings: doc_id, text_key (a hash of the text),
    wording (its number), label, base, first_word (from 0), and covered, the share of its words.

    Phrases that overlap are all reported. Repeated rows give their spans once.
    """
    spark = docs.sparkSession
    rows = [(k, w.text, w.label, w.base, PHRASE_RUN if w.phrase else TEXT_RUN, 1.0 if w.phrase else COVERED) for k, w in enumerate(wordings)]
    known = spark.createDataFrame(rows, "wording int, text string, label string, base boolean, size int, least double").withColumn(
        "words", plain_words(F.col("text"))).withColumn("length", F.size("words"))
    if not known.where("length < size").isEmpty():
        raise ValueError(f"phrases need {PHRASE_RUN} words, texts {TEXT_RUN}")
    own = [_runs(known.where(F.col("size") == size), (size,)) for size in (PHRASE_RUN, TEXT_RUN)]
    places = settle(own[0].union(own[1]).select(
        "run", "wording", F.col("at").alias("known_at"), "size", F.slice("words", F.col("at") + 1, F.col("size")).alias("known_words")), "places")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    votes = _runs(texts, (PHRASE_RUN, TEXT_RUN)).join(F.broadcast(places), "run").where(
        F.slice("words", F.col("at") + 1, F.col("size")) == F.col("known_words"))
    named = ["doc_id", "text_key", "wording"]
    diagonals = votes.groupBy(*named, (F.col("at") - F.col("known_at")).alias("diagonal")).agg(F.collect_set("known_at").alias("voted"))
    diagonals = diagonals.join(F.broadcast(known.drop("text", "words")), "wording")
    in_order = Window.partitionBy(*named).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("least") < 1, F.floor(F.col("length") * SLACK)).otherwise(0)
    spans = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(in_order))
    words = F.flatten(F.transform("voted", lambda at: F.sequence(at, at + F.col("size") - 1)))
    merged = spans.groupBy(*named, "span", "label", "base", "length", "least").agg(
        F.min(F.col("diagonal") + F.array_min("voted")).alias("first_word"), F.collect_list(words).alias("words"))
    covered = F.size(F.array_distinct(F.flatten("words"))) / F.col("length")
    return merged.withColumn("covered", covered).where("covered >= least").select(*named, "label", "base", "first_word", "covered")


def scan_licenses(docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, how often a base phrase occurs
    (n_base) and where first and last (first_word, last_word; null if nowhere), the licences of
    base phrases and of all wordings (base_labels, labels: sorted, joined by commas), and score,
    the largest share found of any wording.

    Null and empty texts have no words. Rows may repeat; other columns don't matter.
    """
    base = F.col("base")
    found = license_spans(docs, wordings).groupBy("doc_id", "text_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base_labels"), F.collect_set("label").alias("labels"),
        F.max("covered").alias("score"))
    found = settle(found.withColumnsRenamed({"doc_id": "_id", "text_key": "_key"}), "licences")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    listed = [F.coalesce(F.array_join(F.array_sort(name), ","), F.lit("")).alias(name) for name in ("base_labels", "labels")]
    return joined.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word", *listed,
                         F.coalesce("score", F.lit(0.0)).alias("score"))
