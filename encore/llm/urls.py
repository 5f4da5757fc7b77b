"""URL filtering by rules and, where none fits, by a tree of path templates.

Each host has a tree of its paths. Segments that vary, such as numbers, become
wildcards, and so do branches whose labelled pages are blocked no more or less
often than those of the whole level, which merges them. A branch's share of
blocked pages is smoothed with that of the level above, up to the share among all
labelled pages. The labels are the verdicts of the rules that fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import materialize
from encore.sources.tables import read_table

#: Host and path prefix, and the verdict on the urls below it.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: A level with more branches than this, and fewer pages for each, is one of names and numbers.
BRANCHES, PAGES_PER_BRANCH = 20, 5
#: Labelled pages that the level above counts for in a branch's share.
PRIOR_PAGES = 5.0
#: Standard deviations by which a branch must differ from the level above to stay a branch of its own.
DEVIATIONS = 2.0


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a url; both empty for a null or where ``://`` is missing."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, else null. A rule fits its host and all subdomains, and paths that start with its own."""

    def fits(rule: str) -> Column:
        of_host, slash, start = rule.partition("/")
        return ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + start)

    ordered = sorted({rule for rule, _ in rules}, key=lambda x: (-len(x), x))
    return F.coalesce(*(F.when(fits(x), F.lit(x)) for x in ordered), F.lit(None).cast("string"))


def path_templates(paths: DataFrame) -> DataFrame:
    """Template and smoothed share of blocked pages for each ``host`` and ``shape`` of path.

    ``paths`` has one row for each of them, with its ``pages`` and how many of
    these are ``labelled`` and ``blocked``. The tree grows by one segment at a
    time, down to the deepest path. Totals are aggregated for each branch and
    joined back, so a host with very many paths is spread over all tasks.
    """
    everything = paths.agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share")).scalar()
    tree = materialize(paths.withColumns({"node": F.lit(""), "share": F.coalesce(everything, F.lit(0.0)), "segments": F.split("shape", "/")}))
    deepest = tree.agg(F.max(F.size("segments"))).first()[0] or 0
    for depth in range(deepest):
        # the root stands for the whole host; a path that has ended stays where it is
        tree = tree.withColumn("segment", F.when(F.lit(depth > 0), F.coalesce(F.try_element_at("segments", F.lit(depth + 1)), F.lit("/"))).otherwise(F.lit("")))
        branches = tree.groupBy("host", "node", "segment").agg(*(F.sum(x).alias(x) for x in ("pages", "labelled", "blocked")))
        named = F.col("segment") != "/"
        levels = branches.groupBy("host", "node").agg(F.count_if(named).alias("names"), F.sum(F.when(named, F.col("pages"))).alias("named_pages"), F.count("*").alias("branches"))
        varies = (F.col("names") > BRANCHES) & (F.col("named_pages") < PAGES_PER_BRANCH * F.col("names"))
        branches = branches.join(levels, ["host", "node"]).withColumn("branch", F.when(varies & named, "*").otherwise(F.col("segment")))
        totals = branches.groupBy("host", "node", "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("k"))
        known = branches.select("host", "node", "segment", "branch", "branches").join(totals, ["host", "node", "branch"])
        tree = tree.join(known, ["host", "node", "segment"])
        # the only branch of a node has the very pages that were counted there
        differs = F.abs(F.col("k") - F.col("n") * F.col("share")) > DEVIATIONS * F.sqrt(F.col("n") * F.col("share") * (1 - F.col("share")))
        apart = differs & ((F.col("branches") > 1) | F.lit(depth == 0))
        own = (F.col("k") + PRIOR_PAGES * F.col("share")) / (F.col("n") + PRIOR_PAGES)
        ended = F.col("segment").isin("", "/")
        node = F.when(ended, F.col("node")).otherwise(F.concat("node", F.lit("/"), F.when(apart | (F.col("branches") == 1), F.col("branch")).otherwise("*")))
        tree = tree.select("host", "shape", "pages", "labelled", "blocked", "segments", node.alias("node"), F.when(apart & (F.col("segment") != "/"), own).otherwise(F.col("share")).alias("share"))
        tree = materialize(tree)
    return tree.select("host", "shape", F.col("node").alias("template"), "share")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_blocked: float = 0.5) -> DataFrame:
    """Every page's host, path, the rule that fits best, and the verdict ``allow`` or ``block``.

    Where no rule fits, the page's ``template`` decides: it is blocked if its
    smoothed share of blocked pages (``blocked_share``) is above
    ``most_blocked``. Without any labelled page everything else is allowed.
    Repeated rows give repeated rows; null urls have an empty host and path. An
    empty table gives an empty one.
    """
    verdicts = reduce(lambda column, x: column.when(F.col("rule") == x[0], x[1]), rules, F.when(F.lit(False), ""))
    host, path = host_and_path("url")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("ruled", verdicts)
    # a segment with a digit is a number, date or id
    shape = F.array_join(F.transform(F.split("path", "/"), lambda x: F.when(x.rlike("[0-9]"), "*").otherwise(x)), "/")
    urls = urls.withColumn("shape", shape)
    paths = urls.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    judged = urls.join(path_templates(paths), ["host", "shape"], "left")
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("share") > most_blocked, "block").otherwise("allow")).alias("verdict"),
        "template", F.col("share").alias("blocked_share"),
    )


def run_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judged_urls(read_table(spark, root, "pages"))
