"""URL filtering by rules, and by trust that spreads over the host graph.

A rule names a host and the beginning of a path.  It fits that host and its
subdomains, and the longest fitting rule decides.  For all other addresses the
host decides: personalised PageRank carries trust from hosts whose pages the
rules mostly allow along the links, and distrust from hosts they mostly block
against them, to whoever links there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twofold.llm.scratch import Scratch

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
DAMPING = 0.85
#: Ranks sum to 1 at most; they may miss this much of it in all.
TOLERANCE = 1e-6
#: A host is blocked when its distrust is more than this many times its trust.
MOST_DISTRUST = 1.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), _UPPER, _LOWER), found(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        here = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        fits = F.when(here, F.lit(rule)).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` from hosts to those that their pages point at."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.where(F.col("host") != "").select(F.col("host").alias("source"), F.explode(F.array_distinct(targets)).alias("target"))
    return linked.withColumn("target", F.translate("target", _UPPER, _LOWER)).where("source <> target and target <> ''").distinct()


def personalised_rank(links: DataFrame, seeds: DataFrame, scratch: Scratch, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank ``host, rank`` that restarts at the seeds, all of equal weight.

    What a host without links holds returns to no one, so ranks sum to at most
    1.  A round moves the rank that arrived in the round before (``wave``) one
    link on.  The rounds end when no new host was reached and all rank still to
    come is below the tolerance, so even the far end of a chain has its rank.
    """
    count = seeds.count()
    start = F.lit((1 - DAMPING) / max(1, count))
    state = seeds.select("host", start.alias("rank"), start.alias("wave"))
    if not count:
        return state.drop("wave")
    fan = links.groupBy("source").agg(F.count("*").alias("fan"))
    weighed = scratch.table(links.join(fan, "source"), "links")
    reached = count
    while True:
        moved = weighed.join(state.withColumnRenamed("host", "source"), "source").select(F.col("target").alias("host"), F.lit(0.0).alias("rank"), (F.col("wave") * DAMPING / F.col("fan")).alias("wave"))
        summed = moved.unionByName(state.withColumn("wave", F.lit(0.0))).groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("wave").alias("wave"))
        state = scratch.table(summed.withColumn("rank", F.col("rank") + F.col("wave")), "rank")
        hosts, wave = state.agg(F.count("*"), F.sum("wave")).first()
        if hosts == reached and wave * DAMPING / (1 - DAMPING) < tolerance:
            return state.drop("wave")
        reached = hosts


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust``.

    A null address, or one without ``://``, has an empty host and path; such
    pages fit no rule and are allowed, as are hosts that neither trust nor
    distrust reaches.  Each row is judged, repeated ones alike.
    """
    rules = RULES if rules is None else rules
    scratch = Scratch(pages.sparkSession, "hosts")
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", "html", host.alias("host"), path.alias("path"))
    judged = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for r in rules.items() for x in r]) if rules else F.create_map().cast("map<string,string>")
    judged = judged.withColumn("_ruled", by_rule[F.col("rule")])
    share = lambda verdict: F.count_if(F.col("_ruled") == verdict) * 2 > F.count("*")
    hosts = scratch.table(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = scratch.table(host_links(placed), "links")
    trust = personalised_rank(links, hosts.where("allowed").select("host"), scratch)
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"))
    distrust = personalised_rank(against, hosts.where("blocked").select("host"), scratch)
    scores = hosts.select("host").join(trust.withColumnRenamed("rank", "trust"), "host", "left").join(distrust.withColumnRenamed("rank", "distrust"), "host", "left")
    scores = scratch.table(scores.na.fill(0.0), "scores")
    verdict = F.when(F.col("distrust") > MOST_DISTRUST * F.col("trust"), "block").otherwise("allow")
    return judged.drop("html").join(scores, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("_ruled", verdict).alias("verdict"), F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return judge_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
