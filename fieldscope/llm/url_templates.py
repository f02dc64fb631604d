"""URL filter that learns which path templates of a host lead to unwanted pages.

Each host's paths form a tree. A segment that few of the host's paths share, such
as an article number, becomes a wildcard; the others stay, which gives the host's
templates. Branches of one parent whose labelled pages look alike are merged.
A template is rejected when the unwanted share of its labelled pages is high, after
smoothing by the same template on all hosts and by an even chance, so that a few
labels alone decide nothing. Other hosts only smooth: a template without labelled
pages on its own host is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WILDCARD = "*"
#: A segment stays when at least this share, and number, of a host's paths of that length have it.
_SEGMENT_SHARE = 0.05
_SEGMENT_PATHS = 5
_PRIOR_PAGES = 10.0
_REJECT_SHARE = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, both empty when it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written as host and path, that covers a page, or NULL.

    A rule covers its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(pages: DataFrame) -> DataFrame:
    """Add each page's ``template``: its path's segments, with wildcards for the variable ones."""
    shape = ["host", "depth"]
    seen = pages.select(*shape, F.posexplode("segments").alias("at", "segment")).groupBy(*shape, "at", "segment").count()
    totals = pages.groupBy(*shape).agg(F.count(F.lit(1)).alias("paths"))
    common = seen.join(totals, shape).where(
        (F.col("count") >= _SEGMENT_PATHS) & (F.col("count") >= _SEGMENT_SHARE * F.col("paths"))
    )
    # At most 20 segments for each place of a path, as each has a twentieth of the paths.
    fixed = common.groupBy(*shape).agg(F.collect_set(F.struct("at", "segment")).alias("fixed"))
    kept = F.transform(
        "segments",
        lambda segment, at: F.when(
            F.array_contains("fixed", F.struct(at.alias("at"), segment.alias("segment"))), segment
        ).otherwise(F.lit(WILDCARD)),
    )
    variable = F.transform("segments", lambda _: F.lit(WILDCARD))
    return pages.join(fixed, shape, "left").withColumn("template", F.when(F.col("fixed").isNull(), variable).otherwise(kept)).drop("fixed")


def _judged(pages: DataFrame) -> DataFrame:
    """One row per host and template with its verdict."""
    counts = pages.groupBy("host", "template").agg(
        F.count("unwanted").alias("labelled"), F.coalesce(F.sum(F.col("unwanted").cast("double")), F.lit(0.0)).alias("bad")
    )
    last = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: s != WILDCARD)), True)
    parent = F.transform("template", lambda s, i: F.when(i == F.col("last"), F.lit(WILDCARD)).otherwise(s))
    branches = counts.withColumn("last", last).withColumn("parent", parent)
    family = Window.partitionBy("host", "parent", "last")
    labelled, bad = F.sum("labelled").over(family), F.sum("bad").over(family)
    spread = F.sum(F.when(F.col("labelled") > 0, F.col("bad") * F.col("bad") / F.col("labelled"))).over(family)
    groups = F.sum((F.col("labelled") > 0).cast("int")).over(family)
    tested = branches.select(
        "*", labelled.alias("all_labelled"), bad.alias("all_bad"), spread.alias("spread"), groups.alias("groups")
    )
    # Chi-square test of equal unwanted shares, at about two standard deviations.
    share = F.try_divide("all_bad", "all_labelled")
    chi_square = F.try_divide(F.col("spread") - F.col("all_bad") * share, share * (1 - share))
    freedom = F.col("groups") - 1
    alike = (
        (F.col("all_labelled") > 0)
        & (F.col("groups") == F.count(F.lit(1)).over(family))
        & ((share == 0) | (share == 1) | (chi_square <= freedom + 2 * F.sqrt(2 * freedom)))
    )
    merged = tested.withColumn("alike", alike).select(
        "host",
        "template",
        F.when(F.col("alike"), F.col("all_labelled")).otherwise(F.col("labelled")).alias("labelled"),
        F.when(F.col("alike"), F.col("all_bad")).otherwise(F.col("bad")).alias("bad"),
    )
    everywhere = counts.groupBy("template").agg(F.sum("labelled").alias("t_labelled"), F.sum("bad").alias("t_bad"))
    prior = (F.col("t_bad") + _PRIOR_PAGES * 0.5) / (F.col("t_labelled") + _PRIOR_PAGES)
    purity = (F.col("bad") + _PRIOR_PAGES * prior) / (F.col("labelled") + _PRIOR_PAGES)
    return merged.join(everywhere, "template").select(
        "host", "template", purity.alias("unwanted_share"), ((F.col("labelled") > 0) & (purity >= _REJECT_SHARE)).alias("rejected")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Give every page a verdict: by the longest rule that covers it, else by its path template.

    Needs ``page_id`` and ``url``; other columns are ignored. ``rules`` maps a
    host and path to ``block`` or ``allow`` and also labels the pages that the
    templates learn from. Returns ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``template`` and ``unwanted_share``, one row per input row.

    A NULL or malformed URL has an empty host and path and is judged like any
    other. Without any labelled page everything is allowed.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.lit(None).cast("map<string,string>")
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdicts[F.col("rule")])
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/")
    shaped = ruled.withColumn("segments", segments).withColumn("depth", F.size("segments"))
    placed = _templates(shaped.withColumn("unwanted", F.col("ruled") == "block"))
    learned = F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow"))
    return placed.join(_judged(placed), ["host", "template"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "unwanted_share",
    )
