"""Forum jobs bound to a folder holding ``forum_posts``, with SQL statements of them.

The SQL statements tokenise with the same patterns as the Spark code (see
``cadence.functions.text``); both engines use Unicode letter and number classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.text import (
    fill_default_text,
    ALNUM_PATTERN, CLITIC_PATTERN, DEFAULT_STOP_WORDS, NON_ASCII_LETTER_PATTERN, WORD_PATTERN,
)
from cadence.operators import posts as ops
from cadence.session import new_work_folder
from cadence.sources.text_files import read_text_csv, split_json_lines, write_text_csv
from cadence.tables import table_path


def read_forum_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed submissions under their declared schema."""
    return spark.read.schema(ops.FORUM_POSTS_SCHEMA).parquet(table_path(tables_dir, "forum_posts"))


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_posts(read_forum_posts(spark, tables_dir))


def normalize_posts(spark: SparkSession, tables_dir: str, raw_zone: str | None = None) -> DataFrame:
    """Flatten submissions and land them in the raw zone as headed CSV."""
    raw_zone = raw_zone or new_work_folder(spark, "posts") + "/raw/posts"
    flat = _posts(spark, tables_dir)
    write_text_csv(flat, raw_zone)
    return flat


def load_json_posts(spark: SparkSession, landed: str, root: str) -> DataFrame:
    """Load submissions landed as JSON lines into the flat posts of the raw zone.

    Lines that are not one complete JSON object go unchanged to ``<root>/rejected``, so one bad
    line stops nothing. Both outputs are replaced on a rerun. Returns the flat posts as written.
    """
    posts, rejected = split_json_lines(spark, landed, ops.FORUM_POSTS_SCHEMA)
    rejected.write.mode("overwrite").text(f"{root}/rejected", lineSep="\n")
    write_text_csv(ops.normalize_posts(posts), f"{root}/raw/posts")
    return read_text_csv(spark, f"{root}/raw/posts", ops.FLAT_POSTS_SCHEMA)


def write_posts_csv(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write submissions (community as its name) as headed CSV and read them back."""
    target = target or new_work_folder(spark, "posts") + "/posts_csv"
    rows = read_forum_posts(spark, tables_dir).withColumn("community", F.col("community.display_name"))
    write_text_csv(rows, target)
    return read_text_csv(spark, target, rows.schema)


def posts_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole forum job: flatten submissions into the raw zone, fill empty bodies again into
    the processed zone (read from the raw zone, as a later stage would), and report
    engagement from the processed rows. Both zones are replaced on a rerun."""
    root = root or new_work_folder(spark, "posts")
    write_text_csv(_posts(spark, tables_dir), f"{root}/raw/posts")
    landed = read_text_csv(spark, f"{root}/raw/posts", ops.FLAT_POSTS_SCHEMA)
    write_text_csv(landed.withColumn("post_text", fill_default_text("post_text")), f"{root}/processed/posts")
    return ops.post_engagement(read_text_csv(spark, f"{root}/processed/posts", ops.FLAT_POSTS_SCHEMA))


def post_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean upvotes per community, with the mean over all posts."""
    return ops.post_engagement(_posts(spark, tables_dir))


def top_posts(
    spark: SparkSession, tables_dir: str, communities: str | list[str] | None = None, k: int = 200
) -> DataFrame:
    """The k (200) most upvoted posts of the chosen communities (comma-separated text or a
    list; all by default), a post fetched twice counted once."""
    if isinstance(communities, str):
        communities = [c for c in communities.split(",") if c]
    return ops.top_posts(_posts(spark, tables_dir), communities, k)


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and body word lists of every post."""
    return ops.tokenize_posts(_posts(spark, tables_dir))


def top_body_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k (twenty) most frequent body words, case kept."""
    return ops.top_body_terms(_posts(spark, tables_dir), k)


def top_title_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k (twenty) most frequent title words, case kept."""
    return ops.top_title_terms(_posts(spark, tables_dir), k)


def top_body_terms_stripped(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k (twenty) most frequent body words after non-letters become spaces."""
    return ops.top_body_terms_stripped(_posts(spark, tables_dir), k)


def community_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k (ten) most frequent body words of each community."""
    return ops.community_top_terms(_posts(spark, tables_dir), k)


def term_cloud_weights(spark: SparkSession, tables_dir: str, max_words: int = 150) -> DataFrame:
    """Up to ``max_words`` (150) word-cloud terms weighted by count over the largest count."""
    return ops.term_cloud_weights(_posts(spark, tables_dir), max_words)


def approx_top_body_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Estimated k (twenty) most frequent body words from bounded summaries."""
    return ops.approx_top_body_terms(_posts(spark, tables_dir), k)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def unicode_lower_sql(expr: str) -> str:
    """Lower-case as Java and Python do: dotted capital I keeps its dot as a combining mark
    and a word-final capital sigma becomes the final form."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    return f"lower(regexp_replace({dotted}, '(\\p{{L}})Σ$', '\\1ς'))"


def tokens_sql(text_expr: str, stop_words=DEFAULT_STOP_WORDS) -> str:
    """SQL list expression of the tokens of ``text_expr`` (same rules as ``tokenize``)."""
    stops = "[" + ", ".join(_lit(w) for w in sorted(set(stop_words))) + "]"
    words = f"regexp_extract_all(coalesce({text_expr}, ''), {_lit(WORD_PATTERN)})"
    cut = f"list_transform({words}, lambda w: regexp_replace(w, {_lit(CLITIC_PATTERN)}, ''))"
    kept = f"list_filter({cut}, lambda w: NOT list_contains({stops}, lower(w)))"
    return f"list_filter({kept}, lambda w: regexp_matches(w, {_lit(ALNUM_PATTERN)}))"


# Submissions flattened, body placeholder filled.
POSTS_CTE = """posts AS (
    SELECT post_id, title,
           CASE WHEN selftext IS NULL OR selftext = '' THEN 'No text' ELSE selftext END AS post_text,
           author,
           strftime(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
               AS posted_at,
           score AS upvotes, community.display_name AS community
    FROM forum_posts)"""

NORMALIZE_POSTS_SQL = f"WITH {POSTS_CTE} SELECT * FROM posts"

WRITE_POSTS_CSV_SQL = """
SELECT post_id, title, selftext, author, created_utc, score, community.display_name AS community
FROM forum_posts
"""

POST_ENGAGEMENT_SQL = f"""
WITH {POSTS_CTE}
SELECT community, count(*) AS post_count, avg(upvotes) AS mean_upvotes,
       (SELECT avg(upvotes) FROM posts) AS overall_mean_upvotes
FROM posts WHERE community IS NOT NULL GROUP BY community
"""

TOP_POSTS_SQL = f"""
WITH {POSTS_CTE},
best AS (
    SELECT post_id, title, community, upvotes,
           row_number() OVER (PARTITION BY post_id ORDER BY upvotes DESC, title ASC) AS pick
    FROM posts WHERE community IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY upvotes DESC, post_id ASC) AS INTEGER) AS rank,
       post_id, title, community, upvotes
FROM best WHERE pick = 1
ORDER BY upvotes DESC, post_id ASC LIMIT 200
"""

TOKENIZE_POSTS_SQL = f"""
WITH {POSTS_CTE}
SELECT post_id, {tokens_sql('title')} AS title_tokens, {tokens_sql('post_text')} AS body_tokens
FROM posts
"""


def _top_terms_sql(text_expr: str, k: int) -> str:
    return f"""
WITH {POSTS_CTE},
words AS (SELECT unnest({tokens_sql(text_expr)}) AS term FROM posts),
counted AS (SELECT term, count(*) AS n FROM words GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term ASC) AS INTEGER) AS rank, term, n
FROM counted ORDER BY n DESC, term ASC LIMIT {k}
"""


TOP_BODY_TERMS_SQL = _top_terms_sql("post_text", 20)
TOP_TITLE_TERMS_SQL = _top_terms_sql("title", 20)
TOP_BODY_TERMS_STRIPPED_SQL = _top_terms_sql(
    f"regexp_replace(post_text, {_lit(NON_ASCII_LETTER_PATTERN)}, ' ', 'g')", 20
)

COMMUNITY_TOP_TERMS_SQL = f"""
WITH {POSTS_CTE},
words AS (SELECT community, unnest({tokens_sql('post_text')}) AS term FROM posts WHERE community IS NOT NULL),
counted AS (SELECT community, term, count(*) AS n FROM words GROUP BY community, term),
ranked AS (
    SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY n DESC, term ASC) AS INTEGER)
               AS rank, term, n
    FROM counted)
SELECT * FROM ranked WHERE rank <= 10
"""

TERM_CLOUD_WEIGHTS_SQL = f"""
WITH {POSTS_CTE},
words AS (SELECT unnest({tokens_sql('post_text')}) AS w FROM posts),
counted AS (
    SELECT {unicode_lower_sql('w')} AS term, count(*) AS n FROM words
    WHERE NOT regexp_matches(w, {_lit(ops.DIGITS_PATTERN)}) GROUP BY 1),
folded AS (
    SELECT CASE WHEN c.term LIKE '%s' AND c.term NOT LIKE '%ss'
                     AND EXISTS (SELECT 1 FROM counted s WHERE s.term = left(c.term, length(c.term) - 1))
                THEN left(c.term, length(c.term) - 1) ELSE c.term END AS term,
           n
    FROM counted c),
summed AS (SELECT term, CAST(sum(n) AS BIGINT) AS n FROM folded GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term ASC) AS INTEGER) AS rank, term, n,
       n / max(n) OVER () AS weight
FROM summed ORDER BY n DESC, term ASC LIMIT 150
"""


def community_posting_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions per community and UTC hour of posting."""
    return ops.community_posting_hours(read_forum_posts(spark, tables_dir))


COMMUNITY_POSTING_HOURS_SQL = """
SELECT community.display_name AS community,
       CAST(hour(make_timestamp(CAST(floor(created_utc) AS BIGINT) * 1000000)) AS INTEGER) AS posting_hour,
       count(*) AS n_posts
FROM forum_posts
WHERE community.display_name IS NOT NULL AND created_utc IS NOT NULL
GROUP BY 1, 2
"""
