"""Judge URLs by rules and, where none fits, by what pages like them were.

The paths of each host form a tree. Segments that vary from page to page become
wildcards, so that many pages share one template. Branches that hang on the
same node, lead to the same kind of pages and were blocked alike are merged. A
template is rejected if its labelled pages, smoothed, were mostly blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundtrip.llm.tables import filled, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The last segment that is no wildcard and holds no number, and what follows it.
LAST_WORD = r"^(.*/)[^/*#]+((?:/[^/]*[*#][^/]*)*/?)$"
# Segments that are told apart; what follows is one segment.
DEPTH = 12


@dataclass(frozen=True)
class Rule:
    """Blocks or allows ``prefix``: a host with all its subdomains, and how paths start."""

    prefix: str
    block: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, start = self.prefix.split("/", 1)
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def host_of(url: str) -> Column:
    """Small letters after ``://``; empty for null and for what is no URL."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], max_branches: int = 50, min_blocked: float = 0.8,
               id_col: str = "page_id", url_col: str = "url", label_col: str | None = None) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``blocked``, ``template``, ``purity``.

    The longest rule that fits a URL decides; of equally long ones, the one
    with the longer host. Other URLs are blocked if the ``purity`` of their
    ``template`` is ``min_blocked`` or more: the part of its labelled pages
    that were blocked, with one page of each kind added, so that few labels
    decide nothing. Labels are the boolean ``label_col`` (null: none) or, where
    that isn't given or null, what the rules say. Templates without labels are
    allowed. A node with more than ``max_branches`` branches has a wildcard
    in their place; numbers are always wildcards (``#``).

    Null URLs, and those without ``://``, have an empty host and path.
    Repeated rows each have a row, and each counts as a label. An empty table
    gives no rows. Other columns are not carried along.
    """
    known = F.col(label_col).cast("boolean") if label_col else F.lit(None).cast("boolean")
    urls = pages.select(F.col(id_col).alias("page_id"), known.alias("known"), filled(url_col).alias("url")).select(
        "page_id", "known", host_of("url").alias("host"), path_of("url").alias("path"))
    rule = block = F.lit(None)
    for each in sorted(rules, key=lambda r: (len(r.prefix), r.prefix.index("/"))):
        fits = each.fits(F.col("host"), F.col("path"))
        rule, block = F.when(fits, each.prefix).otherwise(rule), F.when(fits, each.block).otherwise(block)
    ruled = urls.withColumns({"rule": rule.cast("string"), "by_rule": block.cast("boolean"),
                              "shape": F.regexp_replace("path", "[0-9]+", "#")})
    learnt = url_templates(ruled.withColumn("label", F.coalesce("known", "by_rule")), max_branches)
    learnt = learnt.withColumnsRenamed({"host": "of_host", "shape": "of_shape"})
    return (ruled.join(learnt, (F.col("host") == F.col("of_host")) & (F.col("shape") == F.col("of_shape")), "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", F.col("purity") >= min_blocked).alias("blocked"), "template", "purity"))


def url_templates(urls: DataFrame, max_branches: int) -> DataFrame:
    """``host``, ``shape``, ``template``, ``purity``: the template of each path.

    ``urls`` has ``host``, ``shape`` (a path with its numbers replaced) and
    ``label`` (whether it was blocked, or null). Every step is a grouped sum
    over one level of all trees, so a host of any size is spread over tasks.
    """
    shapes = stored(urls.groupBy("host", "shape").agg(
        F.count("label").alias("labels"), F.count_if("label").alias("blocked")).withColumns({
            "segments": F.split(F.regexp_replace("shape", "^/", ""), "/", DEPTH), "template": F.lit("")}), "url-shapes")
    deepest = shapes.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(deepest):
        segment = F.get("segments", F.lit(level))
        nodes = shapes.where(segment.isNotNull()).groupBy("host", "template").agg(
            F.count_distinct(segment).alias("branches")).where(F.col("branches") > max_branches)
        step = F.when(segment.isNull(), "").when(F.col("branches").isNotNull(), "/*").otherwise(F.concat(F.lit("/"), segment))
        shapes = stored(shapes.join(nodes, ["host", "template"], "left").withColumn(
            "template", F.concat("template", step)).drop("branches"), "url-shapes")
    return shapes.select("host", "shape", "template").join(_purity(shapes), ["host", "template"])


def _purity(shapes: DataFrame) -> DataFrame:
    """Smoothed part of blocked pages per template, similar branches taken together."""
    branches = shapes.groupBy("host", "template").agg(
        F.sum("labels").alias("labels"), F.sum("blocked").alias("blocked")).withColumns({
            # What is left of a template without the branch that it belongs to.
            "node": F.regexp_replace("template", LAST_WORD, "$1?$2"), "part": F.col("blocked") / F.nullif("labels", F.lit(0))})
    # Branches of a node are few, as many ones would be a wildcard.
    by_part = Window.partitionBy("host", "node", F.col("labels") > 0).orderBy("part", "template")
    before = {name: F.lag(name).over(by_part) for name in ("labels", "blocked")}
    pooled = (F.col("blocked") + before["blocked"]) / F.nullif(F.col("labels") + before["labels"], F.lit(0))
    # Two parts differ if they lie two standard errors apart.
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.nullif("labels", F.lit(0)) + 1 / F.nullif(before["labels"], F.lit(0))))
    apart = F.col("part") - before["blocked"] / F.nullif(before["labels"], F.lit(0)) > 2 * error
    merged = branches.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn(
        "kind", F.sum("apart").over(by_part))
    alike = Window.partitionBy("host", "node", F.col("labels") > 0, "kind")
    return merged.select("host", "template", (
        (F.sum("blocked").over(alike) + 1) / (F.sum("labels").over(alike) + 2)).alias("purity"))
