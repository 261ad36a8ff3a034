"""Search interest set against forum posts (``keyword_weekly``, ``forum_posts``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.joins import broadcast_if_small
from cadence.operators.trends import clean_series
from cadence.tables import KEYWORDS, read_table


def weekly_posts(posts: DataFrame) -> DataFrame:
    """Different posts per community and week (from Sunday, in UTC), from the first week with a post
    of any community to the last: community, week, posts. Weeks without posts have 0."""
    date = F.date_from_unix_date(F.floor(F.col("created_utc") / 86_400).cast("int"))
    dated = posts.select(F.col("community.display_name").alias("community"), "post_id",
                         F.date_sub(date, F.dayofweek(date) - 1).alias("week")).where(F.col("week").isNotNull())
    counts = dated.groupBy("community", "week").agg(F.count_distinct("post_id").alias("posts"))
    span = dated.agg(F.min("week"), F.max("week")).first()
    weeks = F.explode(F.sequence(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"), F.expr("INTERVAL 7 DAYS")))
    every_week = counts.where(F.col("community").isNotNull()).select("community").distinct().withColumn("week", weeks)
    return every_week.join(counts, ["community", "week"], "left").select(
        "community", "week", F.coalesce("posts", F.lit(0)).alias("posts"))


def lagged_correlations(posts: DataFrame, interest: DataFrame, max_lag: int = 8, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Correlation of a community's weekly ``posts`` with the ``interest`` in each keyword 0 to
    ``max_lag`` weeks earlier: keyword, community, lag, n_weeks, correlation.

    Weeks for which no earlier interest is known drop out. The correlation is null where either side
    has fewer than two different values.
    """
    earlier = interest.select(F.to_date("week").alias("_earlier"), *keywords)
    pairs = posts.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))).withColumn(
        "_earlier", F.date_sub("week", F.col("lag") * 7)).join(broadcast_if_small(earlier), "_earlier", "left")
    results = []
    for keyword in keywords:
        x, y = F.col(keyword).cast("double"), F.when(F.col(keyword).isNotNull(), F.col("posts").cast("double"))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        results.append(F.struct(F.lit(keyword).alias("keyword"), F.count(x).alias("n_weeks"),
                                F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(
                                    F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))))).alias("correlation")))
    return pairs.groupBy("community", "lag").agg(F.array(*results).alias("_found")).select(
        "community", "lag", F.inline("_found")).select("keyword", "community", "lag", "n_weeks", "correlation")


def interest_before_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether search interest in a keyword runs ahead of posting in a community, by up to eight weeks."""
    return lagged_correlations(
        weekly_posts(read_table(spark, tables_dir, "forum_posts")), clean_series(read_table(spark, tables_dir, "keyword_weekly")))


INTEREST_BEFORE_POSTS_SQL = f"""
WITH dated AS (
    SELECT community.display_name AS community, post_id,
           DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day FROM forum_posts),
posts AS (
    SELECT community, day - CAST(dayofweek(day) AS INTEGER) AS week, count(DISTINCT post_id) AS posts FROM dated GROUP BY ALL),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM posts),
grid AS (
    SELECT c.community, w.week, coalesce(p.posts, 0) AS posts
    FROM (SELECT DISTINCT community FROM posts WHERE community IS NOT NULL) c CROSS JOIN weeks w
    LEFT JOIN posts p ON p.community = c.community AND p.week = w.week),
interest AS (
    UNPIVOT (SELECT CAST(week AS DATE) AS week, {', '.join(KEYWORDS)} FROM keyword_weekly
             WHERE {' AND '.join(f'{k} IS NOT NULL' for k in KEYWORDS)})
    ON {', '.join(KEYWORDS)} INTO NAME keyword VALUE interest)
SELECT k.keyword, g.community, CAST(l.lag AS INTEGER) AS lag, count(i.interest) AS n_weeks,
       CASE WHEN count(DISTINCT i.interest) > 1 AND count(DISTINCT g.posts) FILTER (i.interest IS NOT NULL) > 1
            THEN corr(i.interest, g.posts) END AS correlation
FROM grid g CROSS JOIN (SELECT DISTINCT keyword FROM interest) k CROSS JOIN range(9) l(lag)
LEFT JOIN interest i ON i.keyword = k.keyword AND i.week = g.week - 7 * CAST(l.lag AS INTEGER)
GROUP BY ALL
"""
