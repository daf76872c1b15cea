"""Allow or block page addresses by rules, and by path templates where no rule fits.

Addresses that a rule judges are the labelled ones. The paths of each host form a tree
of segments. Segments that vary, like numbers or rare names, become wildcards, and
sibling branches whose blocked shares do not differ beyond chance are merged. What
remains are templates. A template's blocked share is smoothed by that of the same path
on all hosts, and templates beyond a limit are rejected with all their addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.shared import kept

VARIABLE = r"^[^A-Za-z]*[0-9][^/]*$|[0-9]{3,}|^[0-9a-fA-F-]{16,}$"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between ``://`` and the path, and the path without query and fragment."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"^(?s:.*?)://((?s:.*))$", 1)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, as ``example.org/news/``, whose host or parent host and path start fit."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
    return F.coalesce(*[F.when(fits(rule), rule) for rule in sorted(rules, key=len, reverse=True)], F.lit(None).cast("string"))


def _templates(paths: DataFrame, rare: float) -> DataFrame:
    """``host, template`` of each path pattern: rare segments under a branch become wildcards, level by level.

    Every level sums the branches and joins the sums back, so no task holds a whole host.
    A path that is alone on its branch has nothing left to be compared with and ends there.
    """
    live, done, level = paths.withColumn("segments", F.split("pattern", "/")).withColumn("template", F.lit("")), None, 0
    names = live.columns
    while True:
        level += 1
        live = live.withColumn("segment", F.get("segments", F.lit(level)))
        branches = live.groupBy("host", "template").agg(F.sum("n").alias("of"), F.count(F.lit(1)).alias("paths"))
        shares = live.groupBy("host", "template", "segment").agg(F.sum("n").alias("own")).join(branches, ["host", "template"])
        rest = F.array_join(F.slice("segments", level + 1, F.greatest(F.lit(1), F.size("segments") - level)), "/")
        own = F.when(F.col("paths") == 1, rest).when(F.col("own") / F.col("of") < rare, "*").otherwise(F.col("segment"))
        grown = kept(live.join(shares, ["host", "template", "segment"], "left")
                     .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), own))))
        goes_on = F.coalesce(F.col("paths") > 1, F.lit(False))
        ended = grown.where(~goes_on).select(names)
        done, live = ended if done is None else done.unionByName(ended), grown.where(goes_on).select(names)
        if live.isEmpty():
            return done.drop("segments")


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], rare: float = 0.02,
               smoothing: float = 10.0, limit: float = 0.8) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for every row of ``pages``.

    ``verdict`` is that of the longest rule that fits, else ``block`` where the template's
    smoothed blocked share is ``limit`` or more, else ``allow``. Without labelled addresses
    nothing but rules blocks. Only ``page_id`` and ``url`` are read, so other columns may
    have any name. Null addresses and those without ``://`` have an empty host and path;
    repeated rows stay; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    segments = F.transform(F.split("path", "/"), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
    rows = (rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
            .withColumn("pattern", F.array_join(segments, "/")))
    blocked = F.col("rule").isin(block).cast("int")
    paths = rows.groupBy("host", "pattern").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"),
                                                F.count("rule").alias("labelled"))
    leaves = kept(_templates(paths, rare))

    # The same template on all hosts is the prior of each host's own.
    everywhere = (leaves.groupBy("template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"))
                  .select("template", (F.col("b") / (F.col("l") + 1)).alias("prior")))
    branches = leaves.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))

    # Siblings in order of their blocked share: a new group begins where the next differs beyond chance.
    parent = F.regexp_replace("template", "/[^/]*$", "")
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    share = (F.col("blocked") + 1) / (F.col("labelled") + 2)
    error = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("labelled") + 2))
    apart = F.coalesce(F.col("share") - F.lag("share").over(siblings) > 2 * (F.col("error") + F.lag("error").over(siblings)), F.lit(False))
    merged = (branches.withColumn("parent", parent).withColumn("share", share).withColumn("error", error)
              .withColumn("apart", apart.cast("int")).withColumn("branch", F.sum("apart").over(siblings)))
    own = Window.partitionBy("host", "parent", "branch")
    judged = (merged.join(everywhere, "template")
              .withColumn("blocked_share", (F.sum("blocked").over(own) + smoothing * F.col("prior")) / (F.sum("labelled").over(own) + smoothing))
              .select("host", "template", "blocked_share"))
    known = leaves.select("host", "pattern", "template").join(judged, ["host", "template"])
    verdict = (F.when(F.col("rule").isin(block), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("blocked_share") >= limit, "block").otherwise("allow"))
    return (rows.join(known, ["host", "pattern"], "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "blocked_share"))
