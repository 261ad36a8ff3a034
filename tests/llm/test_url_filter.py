"""Rules by longest match, and verdicts of templates learned from labelled pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadence.llm.jobs import url_verdicts
from cadence.llm.url_filter import Rule, judge_urls, names_spam

RULES = [Rule("net", "/", "block"), Rule("a.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]


def test_rules_and_parts(spark):
    rows = [
        ("http://X.A.NET/en/1?q=/fr/", "x.a.net", "/en/1", "a.net/en/", "allow"), ("http://a.net/de/", "a.net", "/de/", "net/", "block"),
        ("http://a.net", "a.net", "", None, "allow"), ("s://b.org/fr/#x", "b.org", "/fr/", "org/fr/", "allow"), ("http://borg/fr/", "borg", "/fr/", None, "allow"),
        ("http://Ä.org?://z.net/", "Ä.org", "", None, "allow"), ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    pages = spark.createDataFrame([(k, row[0], "x") for k, row in enumerate([*rows, rows[0]])], "page_id long, url string, host string")
    found = sorted(judge_urls(pages, RULES).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [row[1:] for row in [*rows, rows[0]]]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_bad_branches_are_blocked_apart_from_their_siblings(spark):
    """Most pages under /win/ are bad, few elsewhere; two of them and a new one have no label."""
    rows = []
    for k in range(400):
        branch = ("win", "news", "blog", "shop")[k % 4]
        rows.append((k, f"http://h.com/{branch}/{k}.html", None if k < 8 else k % 50 != 1 if branch == "win" else k % 50 == 2))
    rows.append((900, "http://h.com/rare-page/1", None))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    verdicts = {r.page_id: r.verdict for r in judge_urls(pages, [], F.col("bad")).collect()}
    assert {k for k, verdict in verdicts.items() if verdict == "block"} == set(range(0, 400, 4))


def test_spam_words_are_whole_words_of_host_and_path(spark):
    urls = {
        "http://m.Casino-win.com/en/1": True, "http://a.com/free_BETS24/": True, "http://a.com/x?q=casino": False,
        "http://sussex.com/alphabets": False, None: False, "casino": False}
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", names_spam(F.col("url")).alias("spam"))
    assert {r.url: r.spam for r in rows.collect()} == urls


def test_templates_of_spam_urls_are_blocked(spark, scratch_dir):
    """Made-up pages with clean sources: most under /offers/ name a spam trade, one doesn't."""
    urls = [f"http://www.free-bets.com/en/{k}" for k in range(30)] + [f"http://shop.com/offers/casino-{k}" for k in range(30)]
    urls += ["http://shop.com/offers/plain"] + [f"http://shop.com/help/{k}" for k in range(60)]
    pages = spark.createDataFrame([(k, url, "<p>text</p>") for k, url in enumerate(urls)], "page_id long, url string, html string")
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    verdicts = {r.page_id: r.verdict for r in url_verdicts(spark, scratch_dir).collect()}
    assert {k for k, verdict in verdicts.items() if verdict == "block"} == set(range(61))


def judged(spark, sections):
    """The verdicts by section of made-up pages: (path before the page's number, pages, whether bad)."""
    rows = [(f"https://site.org{path}{k}", bad) for path, n, bad in sections for k in range(n)]
    pages = spark.createDataFrame([(k, url, bad) for k, (url, bad) in enumerate(rows)], "page_id long, url string, bad boolean")
    verdicts = {}
    for row in judge_urls(pages, (), F.col("bad")).collect():
        verdicts.setdefault(row.path.rstrip("0123456789"), set()).add(row.verdict)
    return verdicts


def test_sections_below_the_third_level_are_told_apart(spark):
    assert judged(spark, [("/a/b/c/spam/", 200, True), ("/a/b/c/news/", 200, False), ("/a/b/c/d/e/f/x", 30, None)]) == {
        "/a/b/c/spam/": {"block"}, "/a/b/c/news/": {"allow"}, "/a/b/c/d/e/f/x": {"allow"}}


def test_split_off_sections_do_not_count_for_the_rest(spark):
    found = judged(spark, [("/win/", 600, True), ("/news/", 300, False), ("/docs/", 50, None), ("/docs/good/", 2, False), ("/", 3, None)])
    assert found == {"/win/": {"block"}, "/news/": {"allow"}, "/docs/": {"allow"}, "/docs/good/": {"allow"}, "/": {"allow"}}
