"""Reports and checks on a few made-up rows, with every expected row written out."""

from __future__ import annotations

import datetime as dt

from cadence.operators import posts, profiling, quality, requests
from cadence.plans import forum, trends
from cadence.sources.text_files import read_text_csv
from cadence.tables import ACTIVITY_SCHEMA, CATALOG_SCHEMA, KEYWORDS


def event(when, user=1, content=10, action="play", device="tv", region="EU", session="s1", landed=None):
    time = when and dt.datetime.fromisoformat(when)
    return user, content, action, time, device, region, session, landed or when[:10]


def rows_of(df):
    return sorted((tuple(str(v) if isinstance(v, dt.date) else v for v in row) for row in df.collect()), key=repr)


def test_log_and_catalogue_checks(spark):
    twice = event("2025-03-03 10:00:00", action=None)
    late = event("2025-03-02 23:00:00", user=2, content=99, landed="2025-03-03")
    log = spark.createDataFrame([
        twice, twice, late, event("2025-03-04 00:10:00", content=99, landed="2025-03-03"),
        event(None, content=None, landed="2025-03-03"), event("2025-03-04 08:00:00", user=2, content=99),
    ], ACTIVITY_SCHEMA)
    catalog = spark.createDataFrame([
        (10, "a", "jazz", 200, "x"), (10, "a", "jazz", 200, "x"), (10, "a", "jazz", 210, "x"), (11, "b", None, None, None),
        (None, "c", None, 1, None)], CATALOG_SCHEMA)
    assert rows_of(quality.log_day_quality(log, catalog)) == [
        ("2025-03-03", 5, 1, 1, 1, 1, 2, 3), ("2025-03-04", 1, 0, 0, 0, 0, 0, 1)]
    assert quality.duplicate_event_rows(log).collect() == [(*twice, 2)]
    assert rows_of(quality.unknown_content_events(log, catalog)) == [(99, 3, 2)]
    assert rows_of(quality.catalog_conflicts(catalog)) == [(10, 3, 2)]
    asked = spark.createDataFrame(
        [(1, "2025-03-02", 4), (2, "2025-3-2", 4), (3, "2025-03-05", 0), (4, "2025-03-03", 2), (5, "2025-02-28", 2)],
        "request_id long, run_date string, num_days int")
    assert rows_of(requests.missing_days(asked, log)) == [
        (1, "2025-03-02"), (1, "2025-03-05"), (5, "2025-02-28"), (5, "2025-03-01")]


# Made-up posts: p1 was fetched three times, p4 has no community, p5 no score.
POSTS = [
    ("p1", "Old title", "river river stone", "a", 3600.0, 5, ("ponds", 9)),
    ("p1", "New title", "river river stone", "a", 3600.0, 8, ("ponds", 9)),
    ("p1", "Unscored", "", "a", 3600.5, None, ("ponds", 9)),
    ("p2", "Boats", "boat3boat, stone #river", None, 90000.0, 8, ("ponds", 9)),
    ("p3", "Snow", None, "b", 7199.0, 1, ("hills", 2)),
    ("p4", "Lost", "boat", "b", 1.0, 100, None),
    ("p5", "Quiet", "snow", "b", 0.0, None, ("hills", 2)),
]


def test_forum_reports(spark):
    raw = spark.createDataFrame(POSTS, posts.FORUM_POSTS_SCHEMA)
    flat = posts.normalize_posts(raw)
    assert rows_of(posts.post_engagement(flat)) == [("hills", 2, 1.0, 24.4), ("ponds", 4, 7.0, 24.4)]
    assert rows_of(posts.top_posts(flat)) == [
        (1, "p1", "New title", "ponds", 8), (2, "p2", "Boats", "ponds", 8), (3, "p3", "Snow", "hills", 1),
        (4, "p5", "Quiet", "hills", None)]
    assert rows_of(posts.top_posts(flat, ["hills"], 1)) == [(1, "p3", "Snow", "hills", 1)]
    assert rows_of(posts.community_top_terms(flat, 2)) == [
        ("hills", 1, "snow", 1), ("hills", 2, "text", 1), ("ponds", 1, "river", 5), ("ponds", 2, "stone", 3)]
    assert rows_of(posts.community_posting_hours(raw)) == [("hills", 0, 1), ("hills", 1, 1), ("ponds", 1, 4)]


def test_shares_leave_out_missing_values(spark):
    table = spark.createDataFrame([("a", 1), ("a", None), ("b", 1), (None, None)], "letter string, number int")
    assert rows_of(profiling.value_shares(table, ["letter", "number"])) == [
        ("letter", "a", 66.7), ("letter", "b", 33.3), ("number", "1", 100.0)]


def test_written_post_zones(spark, scratch_dir):
    """Both zones hold every fetched post, with a placeholder for missing bodies."""
    spark.createDataFrame(POSTS, posts.FORUM_POSTS_SCHEMA).write.parquet(f"{scratch_dir}/forum_posts.parquet")
    forum.posts_refresh(spark, scratch_dir, root=f"{scratch_dir}/out")
    for zone in ("raw", "processed"):
        written = read_text_csv(spark, f"{scratch_dir}/out/{zone}/posts", posts.FLAT_POSTS_SCHEMA)
        assert written.count() == len(POSTS)
        assert {r.title: r.post_text for r in written.collect()} == {post[1]: post[2] or "No text" for post in POSTS}


def test_written_trend_zones(spark, scratch_dir):
    keywords = ", ".join(f"{name} long" for name in KEYWORDS)
    weeks = [("2025-03-02", 1, 2, 3, 4, 5, 6, False), ("2025-03-09", 3, None, 3, 4, 5, 6, False), ("2025-03-16", 0, 0, 0, 0, 0, 0, True)]
    regions = [("Åland", 9, 1, 0, 0, 0, 0), ("Nowhere", 0, 0, 0, 0, 0, 0), ("Half", None, 1, 1, 1, 1, 1), ("Peru", 5, 7, 0, 0, 0, 0)]
    spark.createDataFrame(weeks, f"week string, {keywords}, is_partial boolean").write.parquet(f"{scratch_dir}/keyword_weekly.parquet")
    spark.createDataFrame(regions, f"geo_name string, {keywords}").write.parquet(f"{scratch_dir}/keyword_regional.parquet")
    means = trends.trend_refresh(spark, scratch_dir, root=f"{scratch_dir}/out")
    assert dict(map(tuple, means.collect())) == dict(zip(KEYWORDS, (0.5, 1.0, 1.5, 2.0, 2.5, 3.0)))

    def written(name, schema):
        return rows_of(read_text_csv(spark, f"{scratch_dir}/out/{name}", spark.createDataFrame([], schema).schema))

    assert written("raw/series", f"week string, {keywords}, is_partial boolean") == sorted(weeks, key=repr)
    assert written("processed/series", f"week string, {keywords}") == [weeks[0][:-1], weeks[2][:-1]]
    assert written("processed/regions", f"geo_name string, {keywords}") == [regions[3], regions[0]]
