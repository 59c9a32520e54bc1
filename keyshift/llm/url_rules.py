"""Allow or block pages by URL: stated rules first, path templates for the rest.

A rule names a host and the start of a path; it holds for the host's
subdomains too, and the longest rule that fits decides.  Pages without a rule
are judged by the templates of their host.  Each host's paths form a tree of
segments in which segments with digits are wildcards.  Branches below one
parent whose blocked share does not differ from that of all its branches
merge into a wildcard as well.  A template is then rejected when nearly all
its rule-labelled pages are blocked, after smoothing with the host's share,
itself smoothed with that of all hosts.  Templates without a blocked page stay.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyshift.llm.common import ascii_lower, join_small, settled
from keyshift.sources.store import read_table


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]
# Path segments a template tells apart at least; those below the last belong to it.
MIN_LEVELS = 3
# Standard errors by which a branch may differ from its parent and still merge.
MERGE_ERRORS = 2.0
# Labelled pages that the share above a node counts for, and the share that rejects.
PRIOR_PAGES = 5.0
REJECT_SHARE = 0.9


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _levels(rules: list[Rule]) -> list[str]:
    """A column per path segment that templates tell apart: one more than the deepest rule has."""
    deepest = max((len([s for s in rule.path.split("/") if s]) for rule in rules), default=0)
    return [f"_s{i + 1}" for i in range(max(MIN_LEVELS, deepest + 1))]


def _fitting(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """``field`` of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


def _templates(pages: DataFrame, levels: list[str]) -> DataFrame:
    """Pages counted by host and segments, digits as wildcards: labelled and blocked pages."""
    return pages.groupBy("_host", *levels).agg(
        F.count("_verdict").cast("double").alias("labelled"),
        F.sum((F.coalesce("_verdict", F.lit("")) == "block").cast("double")).alias("blocked"))


def _merged(tree: DataFrame, levels: list[str]) -> DataFrame:
    """The templates with similar branches as wildcards (columns m_<level>), top level first."""
    above = ["_host"]
    for level in levels:
        merged = f"m{level}"
        branches = settled(tree.groupBy(*above, level).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k")))
        parents = branches.groupBy(*above).agg(((F.sum("k") + 1) / (F.sum("n") + 2)).alias("share"))
        spread = F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share")))
        # Branches without labelled pages are like no other: nothing is known about them.
        alike = (F.col("n") > 0) & (F.abs(F.col("k") - F.col("n") * F.col("share")) <= MERGE_ERRORS * spread)
        named = join_small(branches, parents, above, "inner").select(
            *above, level, F.when(alike & (F.col(level) != ""), "*").otherwise(F.col(level)).alias(merged))
        tree = tree.join(named, [*above, level])
        above.append(merged)
    return tree


def _rejected(pages: DataFrame, levels: list[str]) -> DataFrame:
    """Host and segments of the paths whose template is rejected."""
    tree = settled(_merged(settled(_templates(pages, levels)), levels))
    total = tree.agg(F.sum("blocked"), F.sum("labelled")).first()  # two numbers
    overall = (total[0] or 0.0) / max(total[1] or 0.0, 1.0)

    def share(above: Column) -> Column:
        return (F.sum("blocked") + PRIOR_PAGES * above) / (F.sum("labelled") + PRIOR_PAGES)

    merged = ["_host", *[f"m{level}" for level in levels]]
    hosts = tree.groupBy("_host").agg(share(F.lit(overall)).alias("host_share"))
    templates = tree.groupBy(*merged).agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    purity = (F.col("blocked") + PRIOR_PAGES * F.col("host_share")) / (F.col("labelled") + PRIOR_PAGES)
    pure = join_small(templates, hosts, ["_host"], "inner").filter((F.col("blocked") > 0) & (purity >= REJECT_SHARE))
    return tree.join(pure.select(*merged), merged).select("_host", *levels).distinct()


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, rule (its text, or null) and verdict.

    Needs page_id and url; other columns are ignored.  A null url, or one without
    ``://``, has an empty host and path, which no rule fits, and is allowed unless
    its template is rejected.
    """
    levels = _levels(rules)
    parts = pages.select("page_id", host_of(F.col("url")).alias("_host"), path_of(F.col("url")).alias("path"))
    segments = F.transform(F.array_remove(F.split("path", "/"), ""),
                           lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    judged = parts.select(
        "page_id", "_host", "path", _fitting(F.col("_host"), F.col("path"), rules, "text").alias("rule"),
        _fitting(F.col("_host"), F.col("path"), rules, "verdict").alias("_verdict"), segments.alias("_segments"),
    ).select("*", *[F.coalesce(F.get("_segments", F.lit(i)), F.lit("")).alias(level) for i, level in enumerate(levels)])
    rejected = _rejected(judged, levels).withColumn("_rejected", F.lit(True))
    return join_small(judged, rejected, ["_host", *levels]).select(
        "page_id", F.col("_host").alias("host"), "path", "rule",
        F.coalesce("_verdict", F.when(F.col("_rejected"), "block"), F.lit("allow")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return judge_urls(read_table(spark, root, "pages"), RULES)
