"""URL filter: path rules first, then trust and distrust that links pass between hosts.

Trust starts at hosts with allowed pages and follows the links; distrust
starts at hosts with blocked pages and follows the links backwards, since a
page answers for what it points to.  Both are personalised PageRanks over the
weighted host edges.  A page that no rule fits gets the verdict of its host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import Scratch


@dataclass(frozen=True)
class Rule:
    """Pages under ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty for null or no ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its first slash to ``?``, ``#`` or the end; empty for null or no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, else null."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def host_edges(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and their number ``n``."""
    links = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    target = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (
        pages.select(url_host(F.col("url")).alias("src"), F.explode(links).alias("link"))
        .select("src", url_host(target).alias("dst"))
        .where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )


def personalised_rank(edges: DataFrame, seeds: DataFrame, scratch: Scratch, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Rank of every host reached from the seeds: ``host``, ``rank``.

    ``edges`` has ``src``, ``dst``, ``n``; ``seeds`` has ``host`` and
    ``seed``, summing to 1.  Rank that reaches a host without links ends
    there.  Steps go on until none adds more than ``tolerance`` of its rank to
    any host, so every host that links reach from a seed has a rank.
    """
    weighted = scratch.store(
        edges.join(edges.groupBy("src").agg(F.sum("n").alias("total")), "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))
    )
    rank = seeds.select("host", ((1 - damping) * F.col("seed")).alias("rank"))
    start = rank
    if weighted.isEmpty():
        return rank
    grown = 1.0
    while grown > tolerance:
        passed = weighted.join(rank, weighted.src == rank.host).select(F.col("dst").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        parts = start.union(passed).withColumn("before", F.lit(0.0)).union(rank.select("host", F.lit(0.0), "rank"))
        step = scratch.store(parts.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")))
        # Ranks only grow; one too small for a number counts as settled.
        grown = step.where("rank > 0").agg(F.max(1 - F.col("before") / F.col("rank"))).first()[0] or 0.0
        rank = step.select("host", "rank")
    return rank


def host_scores(pages: DataFrame, judged: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, each scaled to the host's share of all rank of its kind.

    A host seeds trust (distrust) by the number of its pages that rules allow (block).
    """
    scratch = Scratch(pages.sparkSession, "hosts")
    ruled = F.col("found.verdict")
    seeds = scratch.store(
        judged.where("host != ''").groupBy("host").agg(F.count_if(ruled == "allow").alias("allow"), F.count_if(ruled == "block").alias("block"))
    )
    edges = scratch.store(host_edges(pages))
    ranks = []
    for kind, graph, name in (("allow", edges, "trust"), ("block", edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n"), "distrust")):
        total = seeds.agg(F.sum(kind)).first()[0] or 0
        start = seeds.where(F.col(kind) > 0).select("host", (F.col(kind) / F.lit(max(total, 1))).alias("seed"))
        ranks.append(personalised_rank(graph, start, scratch, damping, tolerance).withColumnRenamed("rank", name))
    return scratch.store(ranks[0].join(ranks[1], "host", "full").na.fill(0.0))


def url_verdicts(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Host, path, rule and verdict of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  Where no rule fits, the page is blocked if distrust makes up
    more than ``threshold`` of its host's trust and distrust; hosts that
    neither reaches, and pages without a host, are allowed.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("found"))
    scores = host_scores(pages, judged).select("host", (F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).alias("bad"))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"),
    )
