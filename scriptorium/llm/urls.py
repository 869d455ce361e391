"""URL filters: written rules first, then trust that spreads along links between hosts.

A rule names a host and the start of a path, and holds for the host's
subdomains too; the longest rule that fits a url decides. Hosts with allowed
pages start with trust and hosts with blocked pages with distrust, in
proportion to their share of the host. Trust follows links as in a
personalised PageRank; distrust runs against them, to the hosts that link to
blocked ones, by the share of their links that do, however many hosts do so. A
url without a rule is blocked when its host carries more distrust than trust
and more than a host half of whose pages are blocked.

A null url, or one without ``://``, has an empty host and path, no rule, and is
allowed. Null html has no links. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.steps import saved

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
DAMPING = 0.85
SETTLED = 1e-3
LIMIT = 0.5

#: (rule, verdict)
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): links between different hosts. Relative links stay on their host and don't count."""
    links = pages.select(
        host_of(F.col("url")).alias("source"),
        F.explode(F.regexp_extract_all(F.coalesce(F.col("html"), F.lit("")), F.lit(LINK), 1)).alias("link"),
    ).where(F.col("link").rlike("^([A-Za-z][A-Za-z0-9+.-]*:)?//"))
    target = host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link")))
    return (
        links.select("source", target.alias("target"))
        .where("source != '' and target != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, trust, distrust) after both have settled, from seeds with the same columns.

    Each step adds to a host's seed what its neighbours pass on. Trust is divided
    among the hosts that its giver links to. Distrust is not divided: a host takes
    the mean over its own links. What is passed on shrinks by :data:`DAMPING` with
    each step, so the steps go on until a step adds next to nothing.
    """
    out = links.groupBy("source").agg(F.sum("n").alias("total"))
    forward = links.join(out, "source").select(
        F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), (F.col("n") / F.col("total")).alias("share")
    )
    backward = links.join(out, "source").select(
        F.lit("distrust").alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), (F.col("n") / F.col("total")).alias("share")
    )
    flows = saved(forward.union(backward), "host-flows")
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed"))
    start = saved(start.where("seed > 0"), "host-seeds")
    scores = start.withColumnRenamed("seed", "score")
    total = None
    for step in count():
        passed = flows.join(scores.withColumnRenamed("host", "giver"), ["kind", "giver"]).select(
            F.col("taker").alias("host"), "kind", (DAMPING * F.col("share") * F.col("score")).alias("score")
        )
        merged = start.select("host", "kind", F.col("seed").alias("score")).unionByName(passed)
        scores = saved(merged.groupBy("host", "kind").agg(F.sum("score").alias("score")), f"host-scores{step}")
        before, total = total, scores.agg(F.sum("score")).first()[0] or 0.0
        if before is not None and total - before <= SETTLED * total:
            break
    return scores.groupBy("host").agg(_score("trust"), _score("distrust"))


def _score(kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)


def _share(decision: str) -> Column:
    return F.avg(F.when(F.col("ruling") == decision, 1.0).otherwise(0.0))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every page."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = saved(parts.withColumn("rule", rule).withColumn("ruling", verdict), "url-rules")
    seeds = ruled.where("host != ''").groupBy("host").agg(_share("allow").alias("trust"), _share("block").alias("distrust"))
    scores = spread(host_links(pages), seeds)
    judged = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = (F.col("distrust") > F.col("trust")) & (F.col("distrust") > LIMIT)
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruling", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
