"""Judging URLs by path templates learned from labelled ones.

For every host the path's segments form a tree. Going down level by level, a segment that few
URLs of its branch share becomes a wildcard, since it is an id, a date or a title and not a
part of the site. Sister branches whose shares of bad labels do not differ by more than chance
count as one. A template is rejected when bad URLs prevail among its labelled ones, smoothed
so that few labels do not decide. Explicit rules for hosts and paths go first. Segments that a
rule names stay as they are, however rare, so that its verdict does not spread to other pages.

All steps are DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.tables import stored

#: Levels of the tree; what lies deeper is one wildcard.
LEVELS = 4
#: Share of its branch's URLs, and number of URLs, that a segment needs to stay as it is.
SEGMENT_SHARE, SEGMENT_URLS = 0.02, 5
#: Standard errors by which branches must differ to count apart.
DIFFERENCE = 2.0
#: Good labels added to every template, and the share of bad ones that rejects it.
SMOOTHING, REJECT = 2.0, 0.5

#: The last segment of a template that is no wildcard, and the wildcards after it.
_LAST_NAMED = r"/(?!\*+(?:/|\z))[^/]+((?:/\*+)*)\z"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str  #: allow or block
    host: str  #: this host and all below it
    path: str  #: what the URL's path begins with


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path after the host, up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _below(host: str) -> Column:
    return (F.col("host") == host) | F.endswith("host", F.lit("." + host))


def _named(rules: list[Rule], level: int) -> Column:
    """Whether a rule's path names ``segment``, at this level below ``template``."""
    named = F.lit(False)
    for rule in rules:
        names = [s for s in rule.path.split("/") if s]
        if level < len(names):
            whole = level < len(names) - 1 or rule.path.endswith("/")
            fits = F.col("segment") == names[level] if whole else F.startswith("segment", F.lit(names[level]))
            named |= _below(rule.host) & (F.col("template") == "".join("/" + s for s in names[:level])) & fits
    return named


def matching_rule(rules: list[Rule]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``: a struct of rule and verdict, or null."""
    fitting = [F.when(_below(r.host) & F.startswith("path", F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                               F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    return F.greatest(none, none, *fitting)


def _templates(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct ``(host, path)`` with their counts and the template of each."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = urls.withColumn("segments", segments).withColumn("template", F.lit(""))
    for level in range(LEVELS):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        counts = tree.filter("segment is not null").groupBy("host", "template", "segment").agg(F.sum("n").alias("in_segment"))
        total = counts.groupBy("host", "template").agg(F.sum("in_segment").alias("in_branch"))
        fixed = counts.join(total, ["host", "template"]) \
            .filter((F.col("in_segment") >= SEGMENT_URLS) & (F.col("in_segment") >= SEGMENT_SHARE * F.col("in_branch"))
                    | _named(rules, level)) \
            .select("host", "template", "segment", F.lit(True).alias("fixed"))
        step = F.concat(F.lit("/"), F.when(F.col("fixed"), F.col("segment")).otherwise("*"))
        tree = tree.join(fixed, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", step))) \
            .drop("segment", "fixed")
        tree = stored(tree, "url-tree")
    deep = F.size("segments") > LEVELS
    return tree.withColumn("template", F.when(deep, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))


def _alike(a: Column, b: Column) -> Column:
    """Whether two branches' shares of bad labels differ by less than ``DIFFERENCE`` standard errors.

    Written as a chi-squared test, which is exact for small counts: a few bad URLs and a few good
    ones stay apart before the bad ones could prevail among both.
    """
    bad, labelled = a["bad"] + b["bad"], (a["labelled"] + b["labelled"]).cast("double")
    apart = F.pow(a["bad"] * b["labelled"].cast("double") - b["bad"] * a["labelled"].cast("double"), F.lit(2)) * labelled
    return apart < DIFFERENCE ** 2 * a["labelled"] * b["labelled"].cast("double") * bad * (labelled - bad)


def _merged_shares(templates: DataFrame) -> DataFrame:
    """The smoothed share of bad labels of every template, by the labels of all sisters like it.

    Sisters are the templates of a host that differ in their last named segment only, where a
    wildcard may stand as well. Those with equal shares count as one. Then, from the smallest
    share to the largest, each joins those before it unless it differs from them together.
    They are few, as a named segment needs ``SEGMENT_SHARE`` of its branch's URLs or a rule.
    """
    branch = F.regexp_replace("template", _LAST_NAMED, "/*$1")
    templates = templates.withColumn("branch", branch).withColumn("share", F.try_divide("bad", "labelled"))
    equal = templates.filter("labelled > 0").groupBy("host", "branch", "share").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    sisters = equal.groupBy("host", "branch").agg(
        F.sort_array(F.collect_list(F.struct("share", "labelled", "bad"))).alias("sisters"))

    def join(groups: Column, sister: Column) -> Column:
        last = F.element_at(groups, -1)
        both = F.struct(sister["share"].alias("share"), (last["labelled"] + sister["labelled"]).alias("labelled"),
                        (last["bad"] + sister["bad"]).alias("bad"))
        return F.when(_alike(last, sister), F.concat(F.slice(groups, 1, F.size(groups) - 1), F.array(both))) \
            .otherwise(F.concat(groups, F.array(sister)))

    groups = sisters.select("host", "branch", F.aggregate(
        F.slice("sisters", 2, F.size("sisters")), F.slice("sisters", 1, 1), join).alias("groups"))
    # a group's share is that of its last sister, so the first one not below a template's has it
    own = F.get(F.filter("groups", lambda g: g["share"] >= F.col("share")), F.lit(0))
    return templates.join(groups, ["host", "branch"], "left").withColumn("group", own).select(
        "host", "template", F.coalesce(F.col("group.bad") / (F.col("group.labelled") + SMOOTHING), F.lit(0.0)).alias("bad_share"))


def judge_urls(pages: DataFrame, rules: list[Rule], bad: Column | None = None) -> DataFrame:
    """Whether to keep each URL.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. ``bad`` labels URLs (true,
    false, or null where unknown); by default those that a rule blocks are bad and all others
    good. Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host and path
    of the longest rule that fits, or null), ``verdict`` (the rule's, else the template's: allow
    or block), ``template`` and ``bad_share`` (the smoothed share of bad labels of the template
    and the sisters that count as one with it). A URL that is null or has no ``://`` has an empty
    host and path, which form a template like any other.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                          *([] if bad is None else [bad.alias("bad")])).withColumn("match", matching_rule(rules))
    label = F.coalesce(F.col("match.verdict") == "block", F.lit(False)) if bad is None else F.col("bad")
    urls = stored(judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count(label).alias("labelled"), F.count_if(label).alias("bad")), "urls")
    paths = _templates(urls, rules)
    shares = _merged_shares(paths.groupBy("host", "template").agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")))
    verdicts = paths.select("host", "path", "template").join(shares, ["host", "template"])
    return judged.drop("bad").join(verdicts, ["host", "path"]).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("bad_share") >= REJECT, "block").otherwise("allow")).alias("verdict"),
        "template", "bad_share")
