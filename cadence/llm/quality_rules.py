"""Quality rules on whole texts, with column expressions only.

Simple counts reject very short and very repetitive texts. The rest are compared with their
language: how a text spreads over classes of characters, and over common and other words, must
not diverge too far, by the Jensen-Shannon distance, from what is usual (the median) among all
documents in that language.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle

SPACES = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
#: Largest Jensen-Shannon distance (0 to 1) of a text from its language, for each histogram.
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.4
#: A language needs so many documents before others are held against it.
MIN_DOCUMENTS = 20

#: Common words by language; each is one bin of the language's histogram, all others another.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "une", "que"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las"],
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has more than once.

    Most texts repeat no window and are done with after a distinct count. In others, sorting the
    windows with their places brings equal ones together; each repeated one covers three words,
    less those that the next one covers.
    """
    windows = F.when(F.size(words) > 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda at: F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))))

    def covered(names: Column) -> Column:
        placed = F.sort_array(F.transform(names, lambda name, at: F.struct(name.alias("name"), at.alias("at"))))
        places = _with(placed, lambda all_: F.sort_array(F.transform(
            F.filter(all_, lambda one, k: (F.get(all_, k - 1)["name"] == one["name"])
                     | (F.get(all_, k + 1)["name"] == one["name"])), lambda one: one["at"])))
        steps = _with(places, lambda at: F.transform(at, lambda one, k: F.least(F.lit(3), F.get(at, k + 1) - one)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.coalesce(_with(windows, lambda names: F.when(
        F.size(F.array_distinct(names)) < F.size(names), covered(names))), F.lit(0)).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, lang): doc_id, language, the counts that the rules
    need, and the histograms of character classes and common words."""
    text = F.coalesce("text", F.lit(""))
    every = sorted({word for words in COMMON_WORDS.values() for word in words})
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id", F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("").alias("language"), text.alias("text"),
        F.array_remove(F.split(text, SPACES), "").alias("words"), lines.alias("lines"),
        F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "").alias("marks"))
    rows = rows.select(
        "doc_id", "language", F.length("text").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("marks") - F.length(F.translate("marks", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.length("marks").alias("n_marks"), F.length(F.translate("marks", ".,;:!?'\"()-", "")).alias("n_signs"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[^\p{N}]+", "")).alias("n_digits"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.filter("words", lambda word: word.isin(every)).alias("common"))
    small = F.col("word_chars") - F.col("n_marks") - F.col("n_capitals") - F.col("n_digits")
    kinds = [small, F.col("n_capitals"), F.col("n_digits"), F.col("n_chars") - F.col("word_chars"),
             F.col("n_marks") - F.col("n_signs"), F.col("n_signs")]
    lists = F.lit(None).cast("array<string>")
    for language, words in COMMON_WORDS.items():
        lists = F.when(F.col("language") == language, F.array(*map(F.lit, words))).otherwise(lists)
    counts = _with(F.col("common"), lambda common: F.transform(
        lists, lambda word: (F.size(common) - F.size(F.array_remove(common, word))).cast("double")))
    counts = _with(counts, lambda own: F.concat(own, F.array(F.col("n_words") - _total(own))))
    return rows.select(
        "doc_id", "language", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.array(*[F.greatest(kind, F.lit(0)).cast("double") for kind in kinds]).alias("characters"), counts.alias("common"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def shares(counts: Column) -> Column:
    """The counts as parts of 1; null where they are all 0."""
    return _with(counts, lambda all_: _with(_total(all_), lambda total: F.when(
        total > 0, F.transform(all_, lambda value: value / total))))


def divergence(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for ones
    with nothing in common."""
    def part(own: Column, other: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (own + other))).otherwise(0.0)

    return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(left, right, lambda a, b: part(a, b) + part(b, a))) / 2))


def language_references(counted: DataFrame) -> DataFrame:
    """The median shares of every language with enough documents, and under '' those of all
    documents. At most one row for each language of ``COMMON_WORDS`` and one more."""
    rows = counted.where(~_base_failed()).select("language", shares(F.col("characters")).alias("c"), shares(F.col("common")).alias("w"))
    bins = 1 + len(next(iter(COMMON_WORDS.values())))

    def usual(column: str, size: int) -> Column:
        return shares(F.array(*[F.coalesce(F.percentile_approx(F.get(column, F.lit(k)), 0.5, 1000), F.lit(0.0)) for k in range(size)]))

    medians = [F.count("*").alias("documents"), usual("c", 6).alias("usual_characters"), usual("w", bins).alias("usual_common")]
    every = rows.agg(*medians).select(F.lit("").alias("language"), "usual_characters", F.lit(None).cast("array<double>").alias("usual_common"))
    own = rows.where("language <> ''").groupBy("language").agg(*medians).where(F.col("documents") >= MIN_DOCUMENTS)
    return own.select("language", "usual_characters", "usual_common").union(every)


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The rules' verdict on every row of ``docs`` (doc_id, text, lang).

    Returns doc_id; n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words;
    base_failed, for texts of under ``MIN_WORDS`` words or with over half of them in repeated
    windows; character_distance and word_distance from the language, null where there is
    nothing to compare; and kept. Null and empty texts have no words and fail. Texts in an
    unknown language are held against all documents, by characters only.
    """
    counted = settle(text_counts(docs), "counts")
    usual = F.broadcast(settle(language_references(counted), "languages"))
    known = usual.select(F.col("language").alias("name")).where("name <> ''")
    rows = counted.join(F.broadcast(known), F.col("language") == F.col("name"), "left").withColumn(
        "language", F.coalesce("name", F.lit(""))).join(usual, "language")
    rows = rows.withColumns({
        "base_failed": _base_failed(),
        "character_distance": divergence(shares(F.col("characters")), F.col("usual_characters")),
        "word_distance": divergence(shares(F.col("common")), F.col("usual_common")),
    })
    near = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "character_distance", "word_distance", (~F.col("base_failed") & near).alias("kept"))
