"""URL filtering: rules for hosts and paths, and for all other pages the standing of
their host in the link graph.

Trust starts at hosts whose pages the rules allow and follows links; distrust starts at
hosts whose pages the rules block and follows links backwards, to those who link there
(personalised PageRank on the graph and on the reversed graph).  A host more
distrusted than trusted is blocked.  Spark functions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imagelake.llm.texts import saved

# An address with a host, as a value of href or src; relative links stay on their host.
LINK = r"""(?i)\b(?:href|src)\s{0,9}=\s{0,9}["']?\s{0,9}(?:https?:)?//([^/?#"'\s<>]{1,255})"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of one host are joined in so many parts.
PARTS = 32


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z lower-cased, and the path up to a query or
    fragment; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits, null if none does.  A rule is a host, which
    stands for its subdomains too, and the beginning of a path: ``example.org/private/``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        found = F.when(on_host & path.startswith(slash + rest), rule).otherwise(found)
    return found


def _edges(judged: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(side, source, target, share)``: which part of a host's standing a neighbour
    gets.  Hosts are neighbours by links and by name, as a host and the one it is a
    subdomain of.  Distrust (side ``block``) goes against the links."""
    links = (judged.select("host", F.explode("links").alias("other"))
             .select("host", F.translate("other", UPPER, LOWER).alias("other")))
    above = hosts.select("host", F.regexp_replace("host", r"^[^.]*\.", "").alias("other"))
    above = above.join(hosts.select(F.col("host").alias("other")), "other", "left_semi").select("host", "other")
    both = above.unionByName(above.select(F.col("other").alias("host"), F.col("host").alias("other")))
    pairs = (links.unionByName(both).where("host != other AND host != '' AND other != ''")
             .groupBy("host", "other").agg(F.count("*").alias("n")))
    sides = saved(pairs.select(F.lit("allow").alias("side"), F.col("host").alias("source"), F.col("other").alias("target"), "n")
                  .unionByName(pairs.select(F.lit("block").alias("side"), F.col("other").alias("source"), F.col("host").alias("target"), "n")),
                  "links")
    out = sides.groupBy("side", "source").agg(F.sum("n").alias("total"))
    part = F.pmod(F.xxhash64("target"), F.lit(PARTS)).alias("part")
    return saved(sides.join(out, ["side", "source"]).select("side", "source", "target", part, (F.col("n") / F.col("total")).alias("share")),
                 "edges")


def standing(edges: DataFrame, seeds: DataFrame, passed_on: float = 0.7, left: float = 0.01) -> DataFrame:
    """``(side, host, weight)``: what ``seeds(side, host, weight)`` and all hosts that
    they reach end up with.  Each host passes on the share ``passed_on`` of what it got,
    until no more than the share ``left`` of the seeds' weight is under way."""
    moving, rounds = saved(seeds, "seeds"), [seeds]
    start = moving.agg(F.sum("weight")).first()[0] or 0.0
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    while True:
        moving = saved(edges.join(moving.select("side", F.col("host").alias("source"), "weight", parts), ["side", "source", "part"])
                       .groupBy("side", F.col("target").alias("host"))
                       .agg((passed_on * F.sum(F.col("weight") * F.col("share"))).alias("weight")), "moving")
        under_way = moving.agg(F.sum("weight")).first()[0]
        if not under_way:
            break
        rounds.append(moving)
        if under_way <= left * start:
            break
    all_rounds = rounds[0]
    for more in rounds[1:]:
        all_rounds = all_rounds.unionByName(more)
    return all_rounds.groupBy("side", "host").agg(F.sum("weight").alias("weight"))


def filter_urls(pages: DataFrame, rules: Mapping[str, str], most_distrust: float = 0.6,
                id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: one row per row of ``pages``.

    ``rules`` maps rules (see :func:`fitting_rule`) to ``allow`` or ``block``.  A page
    without a fitting rule is blocked if distrust makes up more than the share
    ``most_distrust`` of its host's standing, and allowed otherwise, as on hosts that no
    known host is linked with.  A page without a host is allowed.  Null ids and html,
    repeated rows and other columns do no harm.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"),
                         F.regexp_extract_all(html_column, F.lit(LINK), F.lit(1)).alias("links"))
    judged = saved(pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)), "judged")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    judged = judged.withColumn("by_rule", by_rule)

    hosts = saved(judged.groupBy("host").agg(F.avg(by_rule.eqNullSafe("allow").cast("double")).alias("allow"),
                                             F.avg(by_rule.eqNullSafe("block").cast("double")).alias("block")), "hosts")
    seeds = hosts.select("host", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("weight")) for s in ("allow", "block")])))
    found = standing(_edges(judged, hosts), seeds.where("weight > 0 AND host != ''").select("side", "host", "weight"))
    distrust = F.sum(F.when(F.col("side") == "block", F.col("weight")).otherwise(0)) / F.sum("weight")
    blocked = (found.groupBy("host").agg(distrust.alias("distrust")).where(F.col("distrust") > most_distrust)
               .select(F.col("host").alias("bad_host"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("bad_part")))
    return (judged.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(PARTS)))
            .join(blocked, (F.col("host") == F.col("bad_host")) & (F.col("part") == F.col("bad_part")), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.when(F.col("bad_host").isNotNull(), "block"), F.lit("allow")).alias("verdict")))
