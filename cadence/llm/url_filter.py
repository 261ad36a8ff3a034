"""Judging URLs by hand-kept rules and by templates learned from labelled pages.

The paths of every host form a tree of templates. Digits in a segment stand for any number,
and segments too rare to say anything of their own become a wildcard. The tree grows level by
level, as long as branches have enough pages. From the leaves up, a branch whose share of bad
pages doesn't differ from its siblings' by more than chance is merged with them; one that does is
split off with a verdict of its own and no longer counts for the branches above it. A template is
blocked when the share of bad pages among its labelled ones, smoothed towards the share among all
pages outside such split-off branches, is too high.

Labels are counted per template before anything is shuffled, so a host with very many pages is
no more work than others.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.storage import settle

#: Pages that a segment needs under its parent to stand for itself.
MIN_PAGES = 20
#: Standard deviations from the siblings' share at which a branch is kept apart.
APART = 3.0
#: The prior weighs as much as so many labelled pages; over this smoothed share is blocked.
PRIOR_PAGES, MAX_BAD_SHARE = 10, 0.5
#: Share of symbols in a page's source from which on it is labelled bad.
NOISY_SHARE = 0.05
#: Trades that live on unwanted pages. A url with one of these words in its host or path is
#: labelled bad; words are whole runs of letters, so that "sussex" and "alphabets" stay clean.
SPAM_WORDS = (
    "ads", "adult", "bet", "bets", "betting", "casino", "casinos", "cialis", "escort", "escorts", "gambling", "jackpot",
    "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx",
)


class Rule(NamedTuple):
    """``verdict`` (allow or block) for urls of ``host`` and its subdomains under ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = [
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
               F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def noisy_source(html: Column) -> Column:
    """Whether symbols make up much of a page's source; null without a source."""
    signs = F.length(F.regexp_replace(html, r"[^#*$%|]+", ""))
    return F.when(F.length(html) > 0, signs / F.length(html) > NOISY_SHARE)


def names_spam(url: Column) -> Column:
    """Whether host or path of a url has one of ``SPAM_WORDS``; false for null."""
    return F.concat_ws("/", *url_parts(url)).rlike(rf"(?i)(?<!\p{{L}})({'|'.join(SPAM_WORDS)})(?!\p{{L}})")


def path_shape(path: Column) -> Column:
    """The path with every number as 0 and without empty segments."""
    return F.array_join(F.filter(F.split(F.regexp_replace(path, r"[0-9]+", "0"), "/"), lambda part: part != ""), "/")


def _template_tree(pages: DataFrame) -> DataFrame:
    """Every (host, shape) with its counts of pages, labelled and bad ones, and ``nodes``: the
    templates it belongs to, from its host down. Each level of the tree is a step of its own."""
    paths = settle(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"),
    ).withColumns({"nodes": F.array("host"), "segments": F.when(F.col("shape") != "", F.split("shape", "/")), "node": F.col("host")}), "paths")
    for level in count():
        # A path without ``node`` grows no further.
        growing = paths.where(F.col("node").isNotNull() & (F.size("segments") > level)).withColumn("own", F.get("segments", F.lit(level)))
        if growing.isEmpty():
            return paths.drop("segments", "node")
        common = settle(growing.groupBy("node", "own").agg(F.sum("pages").alias("n")).where(F.col("n") >= MIN_PAGES).select(
            "node", "own", F.lit(True).alias("common")), "segments")
        named = settle(growing.join(common, ["node", "own"], "left").select(
            "host", "shape", F.concat_ws("/", "node", F.when(F.col("common"), F.col("own")).otherwise("*")).alias("next"), "pages"), "named")
        large = settle(named.groupBy("next").agg((F.sum("pages") >= MIN_PAGES).alias("large")), "sizes")
        steps = named.drop("pages").join(large, "next")
        paths = settle(paths.join(steps, ["host", "shape"], "left").select(
            "host", "shape", "pages", "labelled", "bad", "segments",
            F.when(F.col("next").isNotNull(), F.concat("nodes", F.array("next"))).otherwise(F.col("nodes")).alias("nodes"),
            F.when(F.col("large"), F.col("next")).alias("node")), "paths")


def template_verdicts(pages: DataFrame) -> DataFrame:
    """For every host and path shape in ``pages`` (host, shape, bad): the branch that decides, as
    text, and its smoothed share of bad pages. ``bad`` is null for unlabelled pages."""
    paths = _template_tree(pages)
    depth = paths.agg(F.max(F.size("nodes"))).first()[0] or 1
    paths = paths.withColumn("by", F.lit(None).cast("struct<branch:string,bad:bigint,labelled:bigint>"))
    for level in range(depth - 1, 0, -1):
        left = paths.where("by IS NULL").select(
            F.get("nodes", F.lit(level)).alias("branch"), F.get("nodes", F.lit(level - 1)).alias("above"), "bad", "labelled").where("above IS NOT NULL")
        own = left.groupBy("above", "branch").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled"))
        own = settle(own, "branches")
        every = own.groupBy("above").agg(F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
        share = F.coalesce(F.try_divide("all_bad", "all_labelled"), F.lit(0.0))
        off = F.abs(F.col("bad") - F.col("labelled") * share)
        apart = off > APART * F.sqrt(F.greatest(F.col("labelled") * share * (1 - share), F.lit(1.0)))
        split = own.where("branch IS NOT NULL").join(every, "above").where(apart).select(
            "branch", F.struct("branch", "bad", "labelled").alias("new"))
        paths = settle(paths.withColumn("branch", F.get("nodes", F.lit(level))).join(split, "branch", "left").withColumn(
            "by", F.coalesce("by", "new")).drop("branch", "new"), "decided")
    hosts = settle(paths.where("by IS NULL").groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("labelled").alias("labelled")), "hosts")
    rest = hosts.agg(F.sum("bad"), F.sum("labelled")).first()
    prior = (rest[0] or 0) / max(rest[1] or 0, 1)
    whole = hosts.select("host", F.struct(F.col("host").alias("branch"), "bad", "labelled").alias("whole"))
    decided = paths.join(whole, "host", "left").select("host", "shape", F.coalesce("by", "whole").alias("by"))
    return decided.select("host", "shape", F.col("by.branch").alias("branch"),
                          ((F.col("by.bad") + PRIOR_PAGES * prior) / (F.col("by.labelled") + PRIOR_PAGES)).alias("bad_share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], bad: Column | None = None) -> DataFrame:
    """A verdict on every row of ``pages`` (page_id, url).

    ``bad`` tells bad pages from good ones, null where unknown; pages that a rule lists are
    labelled by it. Returns page_id, host, path, rule (null if none fits), verdict (allow or
    block), branch and bad_share, the template that would decide and its smoothed share. Rows
    may repeat; null and malformed urls share the empty host.
    """
    host, path = url_parts(F.col("url"))
    known = F.lit(None).cast("boolean") if bad is None else bad
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), known.alias("bad"))
    rows = rows.withColumn("listed", listed(F.col("host"), F.col("path"), rules))
    rows = settle(rows.select(
        "page_id", "host", "path", "listed", path_shape(F.col("path")).alias("shape"),
        F.coalesce(F.col("listed.verdict") == "block", "bad").alias("bad")), "urls")
    verdicts = settle(template_verdicts(rows), "verdicts")
    own = F.when(F.col("bad_share") > MAX_BAD_SHARE, "block").otherwise("allow")
    return rows.join(verdicts, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", own).alias("verdict"), "branch", "bad_share")
