"""Forum submissions: flattening, engagement, top posts and word frequencies.

Tokens are produced by native higher-order functions and counted with a plain
``groupBy(term).count()``, which Spark combines per partition before the shuffle, so a
very frequent word or a community holding most posts never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.dates import epoch_seconds_to_utc_text
from cadence.functions.text import DEFAULT_STOP_WORDS, fill_default_text, strip_symbols, tokenize
from cadence.operators.ordering import top_k

# Landed submissions as fetched from the forum API.
FORUM_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("score", T.LongType()),
    T.StructField("community", T.StructType([
        T.StructField("display_name", T.StringType()),
        T.StructField("subscribers", T.LongType()),
    ])),
])

FLAT_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("post_text", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("posted_at", T.StringType()),
    T.StructField("upvotes", T.LongType()),
    T.StructField("community", T.StringType()),
])


def flatten_posts(raw: DataFrame) -> DataFrame:
    """Flat submission rows, body kept exactly as fetched (empty and null stay apart)."""
    return raw.select(
        "post_id",
        "title",
        F.col("selftext").alias("post_text"),
        "author",
        epoch_seconds_to_utc_text("created_utc").alias("posted_at"),
        F.col("score").alias("upvotes"),
        F.col("community.display_name").alias("community"),
    )


def normalize_posts(raw: DataFrame) -> DataFrame:
    """Flat rows with a null or empty body replaced by the placeholder text."""
    flat = flatten_posts(raw)
    return flat.withColumn("post_text", fill_default_text("post_text"))


def post_engagement(posts: DataFrame) -> DataFrame:
    """Per community: posts and mean upvotes; plus the mean over all posts on every row.

    One aggregation per community (posts without a community kept as their own group for
    the overall figure); the overall mean is a scalar subquery over those per-community
    rows, evaluated once and inlined as a constant.
    """
    per_community = posts.groupBy("community").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.avg("upvotes").alias("mean_upvotes"),
        F.sum("upvotes").alias("_sum"),
        F.count("upvotes").alias("_n"),
    )
    overall = per_community.select(F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double")).scalar()
    return (
        per_community.where(F.col("community").isNotNull())
        .select("community", "post_count", "mean_upvotes", overall.alias("overall_mean_upvotes"))
    )


def top_posts(posts: DataFrame, communities: Sequence[str] | None = None, k: int = 200) -> DataFrame:
    """The k most upvoted posts of the chosen communities, each post counted once.

    A post fetched several times is represented by its row with the most upvotes, then the
    smallest title; the choice is an aggregate per post id, so it combines map-side.
    """
    rows = posts.where(F.col("community").isNotNull())
    if communities is not None:
        rows = rows.where(F.col("community").isin(list(communities)))
    best = rows.groupBy("post_id").agg(
        F.min_by(
            F.struct("title", "community", "upvotes"),
            F.struct(F.isnull("upvotes").alias("unscored"), (-F.col("upvotes")).alias("neg_upvotes"), "title"),
        ).alias("best")
    ).select("post_id", "best.title", "best.community", "best.upvotes")
    ranked = top_k(best, [F.col("upvotes").desc(), F.col("post_id").asc()], k)
    return ranked.select("rank", "post_id", "title", "community", "upvotes")


def tokenize_posts(posts: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    stops = list(stop_words)
    return posts.select(
        "post_id",
        tokenize("title", stops).alias("title_tokens"),
        tokenize("post_text", stops).alias("body_tokens"),
    )


def term_counts(texts: DataFrame, text: Column | str, stop_words=DEFAULT_STOP_WORDS, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each token (per ``keys`` group), case kept."""
    words = texts.select(*keys, F.explode(tokenize(text, list(stop_words))).alias("term"))
    return words.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(texts: DataFrame, text: Column | str, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """The k most frequent tokens, ties by term in byte order."""
    counts = term_counts(texts, text, stop_words)
    return top_k(counts, [F.col("n").desc(), F.col("term").asc()], k).select("rank", "term", "n")


def top_body_terms(posts: DataFrame, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    return top_terms(posts, "post_text", k, stop_words)


def top_title_terms(posts: DataFrame, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    return top_terms(posts, "title", k, stop_words)


def top_body_terms_stripped(posts: DataFrame, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Top body terms after every character but ASCII letters and '#' becomes a space."""
    return top_terms(posts, strip_symbols("post_text"), k, stop_words)


def community_top_terms(posts: DataFrame, k: int = 10, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """The k most frequent body tokens of each community.

    The rank filter over a window is planned with a per-partition group limit before the
    shuffle, so at most k candidates per community leave each task.
    """
    counts = term_counts(
        posts.where(F.col("community").isNotNull()), "post_text", stop_words, keys=["community"]
    )
    order = Window.partitionBy("community").orderBy(F.col("n").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("community", "rank", "term", "n")
    )


DIGITS_PATTERN = r"^\p{Nd}+$"


def term_cloud_weights(posts: DataFrame, max_words: int = 150, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Word-cloud terms: digits dropped, lower-cased, simple plurals folded, weighted by
    count over the largest count.

    A word ending in 's' (not 'ss') counts as its singular when the singular also occurs.
    The fold joins the vocabulary with itself, never individual occurrences.
    """
    words = posts.select(F.explode(tokenize("post_text", list(stop_words))).alias("w"))
    counts = (
        words.where(~F.col("w").rlike(DIGITS_PATTERN))
        .groupBy(F.lower("w").alias("term"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    singular = F.when(
        F.col("term").endswith("s") & ~F.col("term").endswith("ss"),
        F.expr("substring(term, 1, char_length(term) - 1)"),
    )
    vocabulary = counts.select(F.col("term").alias("stem"))
    folded = (
        counts.withColumn("_singular", singular)
        .join(vocabulary, F.col("_singular") == F.col("stem"), "left")
        .groupBy(F.coalesce("stem", "term").alias("term"))
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k(folded, [F.col("n").desc(), F.col("term").asc()], max_words)
    weight = F.col("n") / F.max("n").over(Window.partitionBy())
    return ranked.select("rank", "term", "n", weight.cast("double").alias("weight"))


def approx_top_body_terms(
    posts: DataFrame, k: int = 20, tracked: int = 10_000, stop_words=DEFAULT_STOP_WORDS
) -> DataFrame:
    """Estimated top body terms from a sketch of frequent items.

    Every task keeps at most ``tracked`` counters, so the shuffle carries a fixed amount
    whatever the vocabulary. With 10,000 an estimate is off by under 0.03 % of all words.
    """
    words = posts.select(F.explode(tokenize("post_text", list(stop_words))).alias("term"))
    found = words.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("found")).select(F.inline("found"))
    terms = found.where(F.col("item").isNotNull()).select(F.col("item").alias("term"), F.col("count").alias("n"))
    return top_k(terms, [F.col("n").desc(), F.col("term").asc()], k).select("rank", "term", "n")


def community_posting_hours(raw: DataFrame) -> DataFrame:
    """Submissions per community and UTC hour of posting (0-23), repeats counted."""
    hour = F.pmod(F.floor(F.col("created_utc") / 3600), F.lit(24)).cast("int")
    return (
        raw.where(F.col("community.display_name").isNotNull() & F.col("created_utc").isNotNull())
        .groupBy(F.col("community.display_name").alias("community"), hour.alias("posting_hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
