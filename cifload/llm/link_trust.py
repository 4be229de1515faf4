"""Allowing or blocking web pages by url rules and, where no rule fits, by trust spread over links.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block are distrusted ones.
Trust flows along links (personalised PageRank from the trusted seeds); distrust flows against them, as a
host that links to blocked ones is suspect. Links come from the pages' anchors; a host and the domain it
belongs to also vouch for each other. A host is blocked if its distrust clearly exceeds its trust. Each seed
weighs the same however many there are, and the spread goes on until every host's scores have settled, so hosts
that no links connect never change each other's verdicts.

Defined cases: a null url, or one without `://`, has an empty host and path; hosts that neither trust nor
distrust reaches are allowed; repeated pages count as often as they come, but only once per link.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifload.llm.staging import staged


@dataclass(frozen=True)
class UrlRule:
    """Fits `host` and its subdomains where the path starts with `path`."""
    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
         UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"))


#: Distrust must exceed trust by this factor, wider than what an unfinished spread or a sum's order can change.
CLEARLY = 1.001


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parts(url: Column) -> tuple[Column, Column]:
    url = F.coalesce(url, F.lit(""))
    return _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target): distinct links between hosts, and between each host and the domain above it."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    anchors = pages.select(F.col("host").alias("source"), F.explode(targets).alias("target")).withColumn("target", _ascii_lower(F.col("target")))
    anchors = anchors.where("source != '' and source != target").distinct()
    hosts = pages.select("host").unionByName(anchors.select(F.col("target").alias("host"))).where("host != ''").distinct()
    # Every domain above a host with at least two labels: www.a.example.com belongs to a.example.com, that to example.com.
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    domains = hosts.where(F.size(labels) > 2).select(chain.alias("chain"))
    above = domains.select(F.explode(F.arrays_zip(F.slice("chain", F.lit(1), F.size("chain") - 1).alias("source"),
                                                  F.slice("chain", F.lit(2), F.size("chain") - 1).alias("target"))).alias("e")).select("e.*")
    both = above.unionByName(above.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return anchors.unionByName(both).distinct()


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, close: float = 1e-4, steps: int = 6) -> DataFrame:
    """(host, trust, distrust) from seeds (host, trust, distrust). Ends when no host is newly reached and each
    host's scores moved by less than `close` of themselves in the last `steps` steps, which run as one job."""
    ways = links.select(F.lit("trust").alias("way"), F.col("source").alias("host"), F.col("target").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("way"), F.col("target").alias("host"), F.col("source").alias("to")))
    degree = ways.groupBy("way", "host").agg(F.count(F.lit(1)).alias("degree"))
    ways = staged(ways.join(degree, ["way", "host"]), "links")
    start = staged(seeds.unpivot("host", ["trust", "distrust"], "way", "score").where("score > 0").select("way", "host", "score"), "seeds")
    scores = start
    moving = True
    while moving:
        following = scores
        for _ in range(steps):
            passed = following.join(ways, ["way", "host"]).select("way", F.col("to").alias("host"), (damping * F.col("score") / F.col("degree")).alias("score"))
            following = (passed.unionByName(start.withColumn("score", (1 - damping) * F.col("score")))
                         .groupBy("way", "host").agg(F.sum("score").alias("score")))
        following = staged(following, "scores")
        before = scores.withColumnRenamed("score", "before")
        moved = F.abs(F.col("score") - F.coalesce("before", F.lit(0.0))) > close * F.col("score")
        moving = not following.join(before, ["way", "host"], "left").where(moved).isEmpty()
        scores = following
    by = {way: F.sum(F.when(F.col("way") == way, F.col("score")).otherwise(0.0)).alias(way) for way in ("trust", "distrust")}
    return scores.groupBy("host").agg(*by.values())


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule (the longest that fits, else null), verdict, and the
    host's trust and distrust. `rules` is a short list; it becomes part of the query."""
    host, path = _parts(F.col("url"))
    split = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fitting = [r.fits(F.col("host"), F.col("path")) for r in ordered]
    rule = F.coalesce(*[F.when(fit, F.lit(r.host + r.path)) for fit, r in zip(fitting, ordered)], F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(fit, F.lit(r.verdict)) for fit, r in zip(fitting, ordered)], F.lit(None).cast("string"))
    judged = staged(split.select("page_id", "host", "path", rule.alias("rule"), ruled.alias("ruled")), "ruled-pages")
    counts = judged.where("host != ''").groupBy("host").agg(F.count_if(F.col("ruled") == "allow").alias("allow"),
                                                            F.count_if(F.col("ruled") == "block").alias("block"), F.count(F.lit(1)).alias("pages"))
    seeds = counts.select("host", (F.col("allow") / F.col("pages")).alias("trust"), (F.col("block") / F.col("pages")).alias("distrust"))
    scores = spread(staged(host_links(split), "host-links"), seeds)
    spread_verdict = F.when(F.coalesce("distrust", F.lit(0.0)) > CLEARLY * F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", spread_verdict).alias("verdict"), "trust", "distrust")
