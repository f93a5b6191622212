"""URL filtering by hand-kept rules and a tree of path templates per host."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import settled

MIN_SUPPORT = 20
MIN_SHARE = 0.01
SIMILAR_Z = 1.96
PRIOR_WEIGHT = 5.0
WILDCARD = "*"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a url that is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = [F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2)]
    return F.translate(found[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), found[1]


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template``, ``block_share``.

    Urls that a rule decides also teach the tree what the other urls of their
    kind are worth.  Path segments that few urls share become wildcards; the
    others keep their name, whether or not a rule decides any of their urls.
    Sibling branches of a host are merged where both have labelled urls that
    are blocked about as often.  The share of blocked urls in a template is
    smoothed towards that of the same kind of path on all hosts, and this
    towards the share overall; from one half on, the url is blocked.

    All levels of the tree are computed together, so long paths take no more
    passes than short ones.  Statistics are summed per distinct path before
    they are joined, so a host with a third of all pages is no hot key.  Rows
    that share a ``page_id`` are judged each by its own url.
    """
    host, path = host_and_path(F.col(url))
    read = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", F.filter(F.split("path", "/"), lambda s: s != ""))
    labelled = F.col("found").isNotNull().cast("long")
    blocked = F.coalesce((F.col("found.verdict") == "block").cast("long"), F.lit(0))
    paths = settled(judged.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.sum(labelled).alias("labelled"), F.sum(blocked).alias("blocked"))
        .withColumn("row", F.monotonically_increasing_id()))
    named = settled(paths.join(_names(paths), "row", "left").withColumn("names", F.coalesce("names", F.array())))
    kinds = settled(named.groupBy("host", "names").agg(*_sums()).withColumn("row", F.monotonically_increasing_id()))
    shares = named.select("host", "segments", "names").join(_block_shares(_templates(kinds)), ["host", "names"])
    return judged.join(shares, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("block_share") >= 0.5, "block").otherwise("allow")).alias("verdict"),
        "template", "block_share")


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]


def _names(paths: DataFrame) -> DataFrame:
    """``row`` and ``names``: the path's segments, with a wildcard for each that few urls share.

    A segment keeps its name if it is frequent in its place: after the segment
    before it, on its host, or on all hosts, so that both large sections and
    small hosts are split.
    """
    steps = F.transform("segments", lambda s, i: F.struct(
        s.alias("segment"), F.when(i > 0, F.get("segments", i - 1)).otherwise("").alias("before")))
    parts = paths.select("row", "host", "n", F.posexplode(steps).alias("place", "step")).select(
        "row", "host", "n", "place", "step.before", "step.segment")
    branches = settled(parts.groupBy("host", "place", "before", "segment").agg(F.sum("n").alias("n")))
    # Written first, so that the joins may split a segment that holds many pages.
    known = branches.select("host", "place", "before", "segment")
    for i, parent in enumerate((["host", "place", "before"], ["host", "place"], ["place"])):
        frequent = settled(_frequent(branches, parent).withColumn(f"frequent_{i}", F.lit(True)))
        known = known.join(frequent, [*parent, "segment"], "left")
    known = settled(known.where(F.coalesce("frequent_0", "frequent_1", "frequent_2")).select(
        "host", "place", "before", "segment", F.col("segment").alias("name")))
    name = F.struct("place", F.coalesce("name", F.lit(WILDCARD)).alias("name"))
    return parts.join(known, ["host", "place", "before", "segment"], "left").groupBy("row").agg(
        F.array_sort(F.collect_list(name))["name"].alias("names"))


def _frequent(branches: DataFrame, parent: list[str]) -> DataFrame:
    """``parent`` and ``segment`` where a segment holds enough of its parent's urls."""
    sums = branches.groupBy(*parent, "segment").agg(F.sum("n").alias("n"))
    parents = branches.groupBy(*parent).agg(F.sum("n").alias("all_n"))
    return sums.where(F.col("n") >= MIN_SUPPORT).join(parents, parent).where(
        F.col("n") >= MIN_SHARE * F.col("all_n")).select(*parent, "segment")


def _templates(kinds: DataFrame) -> DataFrame:
    """``kinds`` with ``kind``, the path of its names, and ``template``, the same with the host's similar branches merged."""
    steps = F.transform("names", lambda n, i: F.struct(F.xxhash64(i, F.slice("names", F.lit(1), i)).alias("parent"), n.alias("name")))
    parts = kinds.select("row", "host", "labelled", "blocked", F.posexplode(steps).alias("place", "step")).select(
        "row", "host", "labelled", "blocked", "place", "step.parent", "step.name")
    merged = settled(_merged(parts))
    name = F.struct("place", F.coalesce("merged", "name").alias("name"))
    joined = parts.join(merged, ["host", "parent", "name"], "left").groupBy("row").agg(
        F.array_sort(F.collect_list(name))["name"].alias("merged_names"))

    def path(names: Column) -> Column:
        return F.array_join(F.transform(names, lambda n: F.concat(F.lit("/"), n)), "")

    return kinds.join(joined, "row", "left").select(
        "host", "names", "n", "labelled", "blocked", path(F.col("names")).alias("kind"),
        F.coalesce(path(F.col("merged_names")), F.lit("")).alias("template"))


def _merged(parts: DataFrame) -> DataFrame:
    """``host``, ``parent``, ``name`` and the ``merged`` name of branches whose labelled urls are blocked alike.

    Only branches on the same side of one half are merged, so no branch is
    outvoted by its siblings.  Of these, the ones whose share doesn't differ
    significantly from that of all together become one.
    """
    branches = parts.groupBy("host", "parent", "name").agg(
        F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")).where("labelled > 0")
    side = Window.partitionBy("host", "parent", F.col("blocked") * 2 >= F.col("labelled"))
    share = F.sum("blocked").over(side) / F.sum("labelled").over(side)
    alike = branches.withColumn("share", share).where(
        F.abs(F.col("blocked") - F.col("labelled") * F.col("share"))
        <= SIMILAR_Z * F.sqrt(F.col("labelled") * F.col("share") * (1 - F.col("share"))))
    return alike.select("host", "parent", "name",
                        F.array_join(F.array_sort(F.collect_list("name").over(side)), "|").alias("merged"))


def _block_shares(kinds: DataFrame) -> DataFrame:
    """``host``, ``names``, ``template`` and the smoothed ``block_share`` of its template."""
    branches = settled(kinds.groupBy("host", "template", "kind").agg(*_sums()))
    templates = branches.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    everywhere = branches.groupBy("kind").agg(F.sum("labelled").alias("kind_labelled"), F.sum("blocked").alias("kind_blocked"))
    total = everywhere.agg(F.sum("kind_labelled"), F.sum("kind_blocked")).first()
    overall = (total[1] or 0) / (total[0] or 1)

    def smoothed(blocked: str, labelled: str, prior: Column) -> Column:
        return (F.col(blocked) + PRIOR_WEIGHT * prior) / (F.col(labelled) + PRIOR_WEIGHT)

    kind = smoothed("kind_blocked", "kind_labelled", F.lit(overall))
    judged = settled(branches.select("host", "template", "kind").join(templates, ["host", "template"]).join(everywhere, "kind").select(
        "host", "template", "kind", smoothed("blocked", "labelled", kind).alias("block_share")))
    return kinds.join(judged, ["host", "template", "kind"]).select("host", "names", "template", "block_share")
