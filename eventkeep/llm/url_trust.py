"""Judging page addresses by rules, and by links where no rule fits.

Hosts with pages that a rule allows are trusted, hosts with pages that a rule
blocks are not. Personalised PageRank carries trust along the links between
hosts and distrust against them, since who links to bad pages is suspect. A
host whose distrust outweighs its trust is blocked.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm.common import stored

DAMPING = 0.85
#: Rank is passed on until less than this share of it is still on its way.
TOLERANCE = 1e-4
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict on the pages below ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the path; empty for a null url or one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[Rule, ...]) -> Column:
    """The rule (rule, verdict) that fits the columns host and path; the longest if several do, else null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), "host").endswith(f".{r.host}") & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and weight: links in the html of ``pages`` (host, html), and each host with its parent domain.

    The parent domain is joined in both directions, as one owner has both. It
    must be a host of its own, with pages or linked to: public suffixes such as
    ``co.uk`` are not, and have many owners below them.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    linked = linked.withColumn("target", lower_ascii(F.col("target"))).groupBy("source", "target").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").union(linked.select("target")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    up = hosts.select(F.col("host").alias("source"), parent.alias("target"), F.lit(1).alias("weight")).join(hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target", "weight")
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    links = linked.union(up).union(down).where("source != target and source != '' and target != ''")
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def ranked_hosts(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """host, trust and distrust, from ``links`` and ``seeds`` (host, trust, distrust).

    Each kind of rank starts at its seeds and sums to 1 at most. In each round a
    host keeps a part of what has just reached it and passes the rest on. Hosts
    that no rank reaches are left out; without seeds the result is empty.
    """
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    both = links.withColumn("kind", F.lit("trust")).unionByName(back.withColumn("kind", F.lit("distrust")))
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    moves = stored(both.join(out, ["kind", "source"]).select("kind", "source", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")))
    start = seeds.unpivot("host", ["trust", "distrust"], "kind", "rank").where("rank > 0")
    total = start.groupBy("kind").agg(F.sum("rank").alias("total"))
    start = stored(start.join(total, "kind").select("kind", "host", (F.col("rank") / F.col("total")).alias("rank")))
    rank = start.select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank"), F.col("rank").alias("moving"))
    while (rank.agg(F.sum("moving")).first()[0] or 0) > TOLERANCE:
        moved = rank.where("moving > 0").withColumnRenamed("host", "source").join(moves, ["kind", "source"])
        moved = moved.groupBy("kind", F.col("target").alias("host")).agg(F.sum(F.col("moving") * F.col("share")).alias("moving"))
        moved = moved.select("kind", "host", (F.col("moving") * (1 - DAMPING)).alias("rank"), "moving")
        kept = rank.withColumn("moving", F.lit(0.0))
        rank = stored(kept.unionByName(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving")))
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for every row of ``pages`` (page_id, url, html).

    Where no rule fits, rule is null and the host's rank decides. Pages without
    a host, and hosts that no rank reaches, are allowed. Repeated rows stay.
    """
    judged = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), "html").withColumn("fit", longest_rule(rules))
    hits = lambda verdict: F.count_if(F.col("fit.verdict") == verdict).cast("double")
    seeds = judged.where("host != ''").groupBy("host").agg(hits("allow").alias("trust"), hits("block").alias("distrust"))
    ranks = ranked_hosts(host_links(judged), seeds)
    verdict = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return judged.drop("html").join(ranks, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", verdict).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge(spark.read.parquet(f"{sf_dir}/pages.parquet"))
