"""Which pages to block, by rules for hosts and by the company that other hosts keep.

Pages that a rule fits are decided by it. For the rest, trust spreads from
hosts with allowed pages along links, and distrust from blocked hosts against
them (who links to a blocked host is suspect), both as personalised PageRank
over the graph of hosts. A host's distrust is the share of its own links that
lead to blocked hosts, at once or over others with less weight, so it doesn't
shrink when many hosts link to the same one. A host is blocked if distrust
prevails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.keys import materialize

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``host/path``) that fits a host, its subdomains and the begin of the path, as a struct with its verdict."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def spread(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``host, score``: personalised PageRank from ``seeds`` (``host, weight``) along ``edges`` (``u, v, share``).

    A seed without links keeps its weight as score. Each round is a join and a
    grouped sum over edges that are folded per pair of hosts; rounds go on until
    four of them change no score by more than ``tolerance``.
    """
    start = seeds.select("host", F.col("weight").alias("score"))
    score, changed = materialize(start), True
    while changed:
        before = score
        for _ in range(4):
            moved = score.join(edges, score["host"] == edges["u"]).select(F.col("v").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            score = moved.unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
        score = materialize(score)
        known = before.withColumnRenamed("score", "before")
        step = F.abs(F.coalesce("score", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
        changed = (score.join(known, "host", "full").agg(F.max(step)).first()[0] or 0) > tolerance
    return score


def _shares(links: DataFrame) -> DataFrame:
    """``source, target, share``: for each link of a host, its part in all of them."""
    total = links.groupBy("source").agg(F.sum("n").alias("all"))
    return links.join(total, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", least_distrust: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every page.

    ``rules`` are pairs like ``("example.com/de/", "block")``. Hosts that a
    whole-host block rule fits are the seeds of distrust, those with an allowed
    page the seeds of trust. Another host is blocked if its distrust is at
    least ``least_distrust`` and above its trust. A NULL url, or one without
    ``://``, has an empty host and path and is allowed. Links of a host to
    itself don't count. Other columns of ``pages`` are ignored.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col), _lower(F.regexp_extract(url, _URL, 1)).alias("host"), F.regexp_extract(url, _URL, 2).alias("path"), F.col(html_col).alias("_html"))
    judged = parts.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))

    links = judged.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("_html", F.lit(_LINK))).alias("target")).withColumn(
        "target", _lower(F.col("target"))).where("source != '' and source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    links = materialize(links)
    whole = [rule for rule in rules if rule[0].endswith("/") and rule[0].count("/") == 1]
    hosts = judged.where("host != ''").groupBy("host").agg(F.max((F.col("_rule.verdict") == "allow").cast("int")).alias("allowed"))
    everyone = materialize(hosts.join(links.select(F.col("target").alias("host")).distinct(), "host", "full")).withColumn(
        "blocked", F.coalesce(match_rule(F.col("host"), F.lit("/"), whole)["verdict"] == "block", F.lit(False)))
    weight = F.lit(1.0).alias("weight")
    bad = everyone.where("blocked").select("host", weight)
    good = everyone.where("allowed = 1 and not blocked").select("host", weight)
    shares = materialize(_shares(links))
    trust = spread(good, shares.select(F.col("source").alias("u"), F.col("target").alias("v"), "share")).withColumnRenamed("score", "trust")
    distrust = spread(bad, shares.select(F.col("target").alias("u"), F.col("source").alias("v"), "share")).withColumnRenamed("score", "distrust")
    scores = trust.join(distrust, "host", "full").na.fill(0.0, ["trust", "distrust"])
    suspect = (F.col("distrust") >= least_distrust) & (F.col("distrust") > F.col("trust"))
    return judged.drop("_html").join(scores, "host", "left").na.fill(0.0, ["trust", "distrust"]).select(
        id_col, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
