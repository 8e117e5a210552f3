"""Judging urls by rules, and hosts that no rule covers by whom they are linked with.

Trust is a personalised PageRank that starts at hosts whose pages the rules allow and follows links.
Distrust starts at hosts whose pages the rules block and goes against links: who links to bad hosts is
suspect, however many others do too. Both are taken per link of the host, so a host with many links is
judged by the share of them that is bad. It is blocked if its distrust is greater than its trust, and
at least `LEAST`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epochal.llm.shared import ascii_lower, lookup, matches
from epochal.session import Scratch

DAMPING = 0.85
# About what a host has of whose eight links one leads to a blocked host.
LEAST = 0.1
# Rank of less than this a link is not passed on.
SETTLED = 0.01
LINK = r"""(?i)<a\s[^>]*href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z lower-cased; empty if there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or the fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits, or NULL. A rule fits its host and all subdomains, where
    the path starts with the rule's."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(fits)
    return fits


def host_links(pages: DataFrame, url: str, html: str) -> DataFrame:
    """Links between hosts (`source`, `target`): those of the pages' anchors, and both ways between a host
    and the domains above it that have pages themselves, as they are run by the same people. Domains that only
    hand out names, like `co.uk`, have no pages, so they link nobody. Links within a host don't count."""
    host = host_of(F.col(url))
    linked = pages.select(host.alias("source"), F.explode(F.regexp_extract_all(html, F.lit(LINK))).alias("target"))
    hosts = pages.select(host.alias("source")).distinct()
    labels = F.split("source", r"\.")
    above = F.when(F.size(labels) > 2, F.transform(F.sequence(F.lit(2), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    inside = hosts.select("source", F.explode(above).alias("target")).join(hosts.select(F.col("source").alias("target")), "target", "left_semi").select("source", "target")
    every = linked.select("source", ascii_lower(F.col("target")).alias("target")).union(inside).union(inside.select("target", "source"))
    return every.where("source <> target AND source <> '' AND target <> ''").distinct()


def rank_from(seeds: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Personalised PageRank: the `rank` that reaches each `host` from `seeds` (`host`), per link that leads to it.

    Seeds start with as much rank as they have links, so that the rank a link carries doesn't fall with
    their number. A host passes on what has reached it once that is more than `SETTLED` for each of its
    links. Seeds take none in, as they are judged already. Hosts without links are left out."""
    ends = links.select(F.col("source").alias("host"), F.lit(1).alias("links_out"), F.lit(0).alias("links_in"))
    ends = ends.union(links.select("target", F.lit(0), F.lit(1))).groupBy("host").agg(F.sum("links_out").alias("links_out"), F.sum("links_in").alias("links_in"))
    first = ends.join(seeds.select("host", F.lit(True).alias("seed")), "host", "left")
    waiting = F.when(F.col("seed"), F.col("links_out")).otherwise(0).cast("double")
    hosts = scratch.save(first.select("host", "links_out", "links_in", F.lit(0.0).alias("reached"), waiting.alias("waiting")))
    steps = scratch.save(links.join(seeds.select(F.col("host").alias("target")), "target", "left_anti"))
    passes = F.col("waiting") > F.col("links_out") * SETTLED
    while True:
        table = hosts.where(passes & (F.col("links_out") > 0)).select(F.col("host").alias("source"), (F.col("waiting") / F.col("links_out")).alias("share"), "links_out")
        if table.isEmpty():
            return hosts.select("host", (F.col("reached") / F.greatest("links_in", F.lit(1))).alias("rank"))
        new = matches(steps, table, "source", "share", "links_out").groupBy("target").agg((F.sum("share") * DAMPING).alias("new"))
        rest = hosts.withColumn("waiting", F.when(passes, 0.0).otherwise(F.col("waiting")))
        both = rest.union(new.select("target", F.lit(0), F.lit(0), "new", "new")).groupBy("host")
        before, hosts = hosts, scratch.save(both.agg(*[F.sum(c).alias(c) for c in ("links_out", "links_in", "reached", "waiting")]))
        scratch.drop(before)


def judge_urls(pages: DataFrame, rules: dict[str, str], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, `host`, `path`, the longest `rule` that fits and the `verdict`, allow or block.

    `rules` maps rules to verdicts. Where none fits, the host's links decide; a host that nothing is
    known about, or a url without a host, is allowed. Hosts start trust or distrust when over half of
    their pages are allowed or blocked by rule. A missing url has an empty host and path, a missing
    page text has no links. Repeated rows give repeated results; other columns are not read."""
    scratch = Scratch(pages.sparkSession)
    judged = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    said = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")]
    judged = scratch.save(judged.withColumn("said", said))
    share = lambda verdict: F.avg(F.coalesce(F.col("said") == verdict, F.lit(False)).cast("double"))
    hosts = scratch.save(judged.groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad"), F.count("*").alias("n")))
    links = scratch.save(host_links(pages, url, html))
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    trusted, blocked = hosts.where("good > 0.5").select("host"), hosts.where("bad > 0.5").select("host")
    trust, distrust = rank_from(trusted, links, scratch), rank_from(blocked, backwards, scratch)
    by_links = (F.col("distrust") > F.coalesce("trust", F.lit(0.0))) & (F.col("distrust") >= LEAST)
    worse = F.when(F.col("bad") > 0.5, True).when(F.col("good") > 0.5, False).otherwise(by_links)
    scores = (
        hosts.join(trust.withColumnRenamed("rank", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("rank", "distrust"), "host", "left")
        .select("host", "n", F.when(worse, "block").otherwise("allow").alias("linked"))
    )
    found = lookup(judged, scratch.save(scores), "host", "linked", "n", F.col("id").cast("string"))
    return found.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("said", "linked").alias("verdict"))
