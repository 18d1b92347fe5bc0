"""Allow or block pages by their URL: by rules first, by what their host links to otherwise.

Trust flows from hosts whose pages the rules allow along links; distrust flows from hosts
whose pages they block against them, to the hosts that link there.  Both are personalised
PageRanks over the links between hosts.
"""

from __future__ import annotations

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffscope.llm.tables import saved
from staffscope.session import work_dir

RULES = "host string, path string, verdict string"
# Links to other hosts in attributes; those within a host name none.
LINK = r"""(?i)\b(?:href|src)\s{0,9}=\s{0,9}["']?(?:https?:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to the path in lower case, and the path; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    return _lower(F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 1)), F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", 2)


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: for each host that rules name, itself or a domain above it, those rules, the longest first."""
    rules = rules.select(_lower(F.col("host")).alias("domain"), "path", "verdict")
    labels = F.size(F.split("domain", r"\."))
    most = rules.agg(F.max(labels)).first()[0] or 0  # longer endings of a host match no rule
    parts = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most))), lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."))
    rule = F.struct((-F.length("domain") - F.length("path")).alias("order"), (-F.length("domain")).alias("nearer"),
                    F.when(F.col("verdict") == "block", 0).otherwise(1).alias("strict"), F.concat("domain", "path").alias("rule"), "path", "verdict")
    found = hosts.where(F.lit(most > 0)).select("host", F.explode(endings).alias("domain")).join(rules, "domain")
    return found.groupBy("host").agg(F.array_sort(F.collect_set(rule)).alias("rules"))


def _flow(seeds: DataFrame, links: DataFrame, folder: str, damping: float, tolerance: float) -> DataFrame:
    """``kind, host, mass``: seeds plus what flows along ``links`` (``kind, host, to, share``) until it hardly grows.

    What a host passes on fades by ``damping`` with each link.
    """
    total = moving = seeds
    for step in count():
        if links.isEmpty() or moving.where(F.col("mass") > tolerance).isEmpty():
            return total
        moving = moving.join(links, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg((damping * F.sum(F.col("mass") * F.col("share"))).alias("mass"))
        moving = saved(moving, folder, f"moving-{step}")
        total = saved(total.union(moving).groupBy("kind", "host").agg(F.sum("mass").alias("mass")), folder, f"total-{step}")


def judge_urls(pages: DataFrame, rules: DataFrame, damping: float = 0.85, threshold: float = 0.5, tolerance: float = 0.01) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url, html``).

    A rule (``host, path, verdict``) fits its host and all hosts below it, if the page's path
    starts with the rule's.  The longest rule decides, of equally long ones that with the longer
    host, and "block" between two verdicts.  ``rule`` is null where none fits.

    There, the page's host decides.  It starts with as much trust as the share of its pages that rules
    allow, and as much distrust as the share that they block.  It is blocked when its distrust exceeds its
    trust by more than ``threshold``, and allowed otherwise, as are pages without a host.
    Flows below ``tolerance`` are not followed further.  Links of repeated pages count once.
    """
    folder = work_dir(pages.sparkSession, "url-filters")
    host, path = host_and_path(F.col("url").cast("string"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = named.join(_rules_by_host(named.where("host != ''").select("host").distinct(), rules), "host", "left")
    fits = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    judged = saved(ruled.withColumn("fits", fits).select("page_id", "host", "path", "fits.rule", "fits.verdict"), folder, "by-rule")

    # Masses are shares of a host's pages, so that they don't depend on the number of pages or hosts.
    shares = judged.where("host != ''").groupBy("host").agg(*(F.avg(F.when(F.col("verdict") == v, 1.0).otherwise(0.0)).alias(v) for v in ("allow", "block")))
    seeds = saved(shares.unpivot("host", ["allow", "block"], "kind", "mass").where("mass > 0").select("kind", "host", "mass"), folder, "seeds")
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.col("html").cast("string"), F.lit(LINK), F.lit(1))))
    edges = pages.select(host.alias("source"), targets.alias("target")).withColumn("target", _lower(F.col("target"))).where("source != '' and source != target").distinct()
    edges = saved(edges, folder, "edges")
    links = None
    for kind, start, end in (("allow", "source", "target"), ("block", "target", "source")):
        degrees = edges.groupBy(F.col(start).alias("host")).agg((1 / F.count("*")).alias("share"))
        one = edges.select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("to")).join(degrees, "host")
        links = one if links is None else links.unionByName(one)
    masses = _flow(seeds, saved(links, folder, "links"), folder, damping, tolerance)
    blocked = (masses.groupBy("host").agg(F.sum(F.when(F.col("kind") == "block", F.col("mass")).otherwise(-F.col("mass"))).alias("distrust"))
               .where(F.col("distrust") > threshold).select("host", F.lit("block").alias("by_host")))
    return judged.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
