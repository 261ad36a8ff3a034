"""Forum jobs against SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import random

import pytest
from support import assert_same

from cadence.functions.text import tokenize
from cadence.operators import posts as ops
from cadence.plans import forum
from cadence.sources import text_files

CASES = [
    (forum.normalize_posts, forum.NORMALIZE_POSTS_SQL),
    (forum.write_posts_csv, forum.WRITE_POSTS_CSV_SQL),
    (forum.post_engagement, forum.POST_ENGAGEMENT_SQL),
    (forum.posts_refresh, forum.POST_ENGAGEMENT_SQL),
    (forum.top_posts, forum.TOP_POSTS_SQL),
    (forum.tokenize_posts, forum.TOKENIZE_POSTS_SQL),
    (forum.top_body_terms, forum.TOP_BODY_TERMS_SQL),
    (forum.top_title_terms, forum.TOP_TITLE_TERMS_SQL),
    (forum.top_body_terms_stripped, forum.TOP_BODY_TERMS_STRIPPED_SQL),
    (forum.community_top_terms, forum.COMMUNITY_TOP_TERMS_SQL),
    (forum.term_cloud_weights, forum.TERM_CLOUD_WEIGHTS_SQL),
    (forum.community_posting_hours, forum.COMMUNITY_POSTING_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_tokenizer_example(spark):
    df = spark.createDataFrame([("The Work, work! Don't re-use café 42 3.5 Sam's",)], "t string")
    got = df.select(tokenize("t", ["the", "and", "do"]).alias("w")).first().w
    assert got == ["Work", "work", "café", "42", "Sam"]


def test_cloud_weights_fold_plurals(spark):
    rows = spark.createDataFrame(
        [("p1", "x", "Job jobs job boss 42", "a", 0.0, 1, ("c", 1))], ops.FORUM_POSTS_SCHEMA
    )
    got = {r.term: r.weight for r in ops.term_cloud_weights(ops.normalize_posts(rows)).collect()}
    assert got == {"job": 1.0, "boss": pytest.approx(1 / 3)}


def test_placeholder_rules(spark):
    rows = spark.createDataFrame(
        [("p1", "t", "", None, 1.5, 1, ("c", 1)), ("p2", "t", None, "u", 2.0, 2, ("c", 1)),
         ("p3", "t", " ", "u", 3.0, 3, None)],
        ops.FORUM_POSTS_SCHEMA,
    )
    got = {r.post_id: (r.post_text, r.community, r.posted_at) for r in ops.normalize_posts(rows).collect()}
    assert got == {
        "p1": ("No text", "c", "1970-01-01 00:00:01"),
        "p2": ("No text", "c", "1970-01-01 00:00:02"),
        "p3": (" ", None, "1970-01-01 00:00:03"),
    }


def test_approx_top_terms_within_bounds(spark):
    """Made-up bodies with 30,000 different words, of which 40 are frequent."""
    counts = {f"common{k}": 2000 - 40 * k for k in range(40)} | {f"rare{k}": 1 + k % 3 for k in range(30_000)}
    words = [word for word, n in counts.items() for _ in range(n)]
    random.Random(1).shuffle(words)
    posts = spark.createDataFrame([(" ".join(words[k::400]),) for k in range(400)], "post_text string").repartition(8)
    reported = {r.term: r.n for r in ops.approx_top_body_terms(posts).collect()}
    total, least = len(words), counts["common19"]
    assert len(reported) == 20
    assert all(abs(n - counts[term]) <= 0.001 * total for term, n in reported.items())
    assert all(term in reported for term, n in counts.items() if n > least + 0.002 * total)
    assert all(counts[term] >= least - 0.002 * total for term in reported)


def test_text_survives_the_csv_zone(spark, scratch_dir):
    """Made-up bodies that look like null markers, quotes and empty fields."""
    bodies = ["\\N", "", None, '""', '"', " ", "a,b", "line\nline", "null", 'say ""x""', "\\"]
    rows = spark.createDataFrame([(k, body, "end") for k, body in enumerate(bodies)], "id int, body string, tail string")
    text_files.write_text_csv(rows, f"{scratch_dir}/csv")
    back = text_files.read_text_csv(spark, f"{scratch_dir}/csv", rows.schema)
    assert [r.body for r in back.orderBy("id").collect()] == bodies


def test_posting_time_is_utc_in_any_session_zone(spark):
    rows = spark.createDataFrame([("p1", "t", "b", "a", 1741487400.9, 1, ("c", 1))], ops.FORUM_POSTS_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert ops.normalize_posts(rows).first().posted_at == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_job_parameters(spark, sf001):
    some = forum.top_posts(spark, sf001, communities="nonexistent,also_missing", k=5)
    assert some.count() == 0
    assert forum.top_body_terms(spark, sf001, k=3).count() == 3
    ranks = [r["rank"] for r in forum.community_top_terms(spark, sf001, k=2).collect()]
    assert set(ranks) <= {1, 2}
