"""Judging pages by URL rules and, where no rule speaks, by the company their host keeps.

Hosts form a graph: links in their pages, and ties between a host and its parent domain.
A host's seed trust is the share of its pages that a rule allows, its seed distrust the
share that a rule blocks together with its whole host.  Both spread by personalised PageRank: trust along links, to what
a trusted host points to; distrust against them, to those who point to a bad host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalstar.operators.star import small_side
from medalstar.session import checkpoint_root

# (verdict, host, path): holds for the host and its subdomains where the path starts so.
Rule = tuple[str, str, str]

DAMPING = 0.5
ROUNDS = 8
THRESHOLD = 0.25
CHECKPOINT_ROUNDS = 4

_AUTHORITY = "(?s)^.*?://([^/?#]*)"
_LINK = "(?i)<a\\b[^>]*?\\bhref\\s*=\\s*[\"']?\\s*(?:https?:)?//([^/?#\"'>\\s]+)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment; empty if there is none."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, _AUTHORITY, 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AUTHORITY + "([^?#]*)", 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule[1]) | host.endswith("." + rule[1])) & path.startswith(rule[2])
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found.cast("string")


def host_edges(pages: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` from ``pages (host, html)``: pages of src that link to dst, and parent domains."""
    linked = pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("dst"))
    links = linked.select("src", lower_ascii(F.col("dst")).alias("dst")).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("src"), F.regexp_extract("host", "^[^.]+\\.(.+\\..+)$", 1).alias("dst"))
    family = parents.join(hosts, parents["dst"] == hosts["host"], "left_semi").withColumn("weight", F.lit(1).cast("long"))
    both = family.unionAll(family.select("dst", "src", "weight"))
    return links.unionAll(both).where("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, rounds: int = ROUNDS) -> DataFrame:
    """``(host, trust, distrust)`` after ``rounds`` steps from ``seeds (host, trust, distrust)``.

    A host that has nowhere to pass its score keeps it, so a host without links ends at its
    seed.  What is left out after the last round is below ``damping ** rounds`` of the seeds.
    """
    checkpoint_root(seeds.sparkSession)
    ways = edges.select(F.lit("trust").alias("kind"), "src", "dst", "weight").unionAll(
        edges.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    )
    total = ways.groupBy("kind", "src").agg(F.sum("weight").alias("total"))
    hosts = seeds.select("host").unionAll(edges.select("src")).unionAll(edges.select("dst")).distinct()
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.coalesce(k, F.lit(0.0)).alias("seed")) for k in ("trust", "distrust")]))
    start = hosts.join(seeds, "host", "left").select("host", kinds.alias("_")).select("host", "_.kind", "_.seed")
    stuck = start.select("kind", F.col("host").alias("src")).join(total, ["kind", "src"], "left_anti")
    flows = ways.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    flows = flows.unionAll(stuck.select("kind", "src", F.col("src").alias("dst"), F.lit(1.0).alias("share"))).checkpoint()
    scores = start.withColumn("score", F.col("seed")).checkpoint()
    for step in range(1, rounds + 1):
        passed = scores.withColumnRenamed("host", "src").join(flows, ["kind", "src"])
        received = passed.groupBy("kind", F.col("dst").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("received"))
        score = (1 - damping) * F.col("seed") + damping * F.coalesce("received", F.lit(0.0))
        scores = scores.join(received, ["kind", "host"], "left").select("host", "kind", "seed", score.alias("score"))
        if step % CHECKPOINT_ROUNDS == 0 or step == rounds:
            scores = scores.checkpoint()
    return scores.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in ("trust", "distrust")])


def judge_pages(pages: DataFrame, rules: list[Rule], threshold: float = THRESHOLD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` for every row of ``pages (page_id, url, html)``.

    The longest rule that fits decides.  Without one, a page is blocked if its host's
    distrust is at least ``threshold`` and above its trust.  A page without a host, such as
    one with a null url, is allowed.  Repeated rows stay repeated.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    named = parts.select(
        "page_id", "host", "path",
        longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[1] + r[2]).alias("rule"),
        longest_rule(F.col("host"), F.col("path"), rules, lambda r: r[0]).alias("ruled"),
    )
    good = F.col("ruled") == "allow"
    evil = (F.col("ruled") == "block") & F.col("rule").isin([host + path for _, host, path in rules if path in ("", "/")])
    shares = [F.avg(F.when(seed, 1.0).otherwise(0.0)).alias(kind) for seed, kind in ((good, "trust"), (evil, "distrust"))]
    seeds = named.where("host <> ''").groupBy("host").agg(*shares)
    scores = spread(seeds, host_edges(parts.where("host <> ''")).checkpoint())
    bad = (F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("ruled", F.when(bad, "block").otherwise("allow"))
    return named.join(small_side(scores.checkpoint()), "host", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
