"""URL filter: hand-written rules first, then path templates learned per host.

The paths of a host form a tree. Branch by branch, numbers become wildcards, as does any
value where most paths bring a new one; branches whose share of blocked pages does not
differ from their siblings' by more than chance are merged. Branches that differ stay
apart, and so do lasting words without labelled pages. Every page then has a template, and
a template is rejected when its labelled pages, smoothed, are hardly ever good ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, sqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.texts import stored

#: (verdict, host and path prefix); a host also stands for all its subdomains.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

#: Chance at which two equal shares would be told apart.
CONFIDENCE = 0.05
#: Least smoothed share of allowed pages: (allowed + 1) / (labelled + 2).
LEAST_PURITY = 0.2


def url_host(url: str) -> Column:
    """Text after the first :// up to /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """Text after the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null.

    For rules kept by hand: they are tried one by one inside the expression.
    """
    found = []
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(f"/{start}")
        found.append(F.when(fits, F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


WIDTH = sqrt(0.5 * log(2 / CONFIDENCE))
#: Where more than this share of paths bring a value of their own, any value is a wildcard.
NEW_VALUES = 0.5
#: What tells the nodes of the trees apart.
NODE = ["host", "template"]


def _chance(count: Column, other: Column) -> Column:
    """Largest difference by chance between two shares, taken of so many pages each."""
    return F.try_divide(F.lit(WIDTH), F.sqrt(count)) + F.try_divide(F.lit(WIDTH), F.sqrt(other))


def _generalised(segment: Column, labelled: Column, varied: Column | bool = False) -> Column:
    """What stands for a segment that does not differ from those beside it."""
    return F.when(segment.rlike("[0-9]") | F.lit(varied), "*").when(labelled > 0, "~").otherwise(segment)


def _follow(tree: DataFrame) -> DataFrame:
    """Extend each template by all segments that its paths have in common: where nothing
    branches, nothing can differ. The number of rounds so depends on branches, not depth."""
    ends = tree.groupBy(*NODE).agg(
        F.min("rest").alias("least"), F.max("rest").alias("most"), F.sum(F.col("allowed") + F.col("blocked")).alias("labelled"))
    # All others lie between the least and the greatest, and so share what these share.
    differs = F.array_position(F.zip_with("least", "most", lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    common = F.when(differs == 0, F.size("least")).otherwise(differs - 1)
    shared = F.transform(F.slice("least", F.lit(1), common), lambda s: _generalised(s, F.col("labelled")))
    steps = ends.select(*NODE, common.alias("common"), F.array_join(shared, "/").alias("shared"))
    return tree.join(steps, NODE).select(
        "host", "path", "allowed", "blocked",
        F.when(F.col("common") > 0, F.concat_ws("/", "template", "shared")).otherwise(F.col("template")).alias("template"),
        F.slice("rest", F.col("common") + 1, F.size("rest")).alias("rest"))


def _branch(tree: DataFrame) -> DataFrame:
    """Extend the template of each path that goes on by one generalised segment."""
    tree = tree.withColumn("next", F.get("rest", F.lit(0)))
    branches = tree.groupBy(*NODE, "next").agg(
        F.sum("allowed").alias("good"), F.sum("blocked").alias("bad"),
        F.count("*").alias("paths"), F.count_if(F.col("allowed") + F.col("blocked") > 0).alias("known"))
    siblings = branches.groupBy(*NODE).agg(
        F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"), F.sum("paths").alias("all_paths"),
        F.sum("known").alias("all_known"), F.count_if(F.col("paths") == 1).alias("single"))
    labelled, all_labelled = F.col("good") + F.col("bad"), F.col("all_good") + F.col("all_bad")
    difference = F.abs(F.try_divide("bad", labelled) - F.try_divide("all_bad", all_labelled))
    differs = difference > _chance(labelled, all_labelled)
    # Without labels, although too many of the paths beside it have some.
    others = F.col("all_paths") - F.col("paths")
    left_out = F.try_divide("all_known", others) > _chance(F.col("paths"), others)
    # The share of values seen once is the chance that the next path brings a new one. It
    # is judged like the others only where most of these have labels.
    varied = F.least("single", "all_known") / F.col("all_paths") - WIDTH / F.sqrt("all_paths") > NEW_VALUES
    steps = branches.join(siblings, NODE).select(
        *NODE, "next",
        F.when(F.when(labelled > 0, differs).otherwise(left_out), F.col("next"))
        .otherwise(_generalised(F.col("next"), labelled, varied)).alias("step"))
    return tree.join(steps, [*NODE, "next"]).select(
        "host", "path", "allowed", "blocked", F.concat_ws("/", "template", "step").alias("template"),
        F.slice("rest", F.lit(2), F.size("rest")).alias("rest"))


def path_templates(labelled: DataFrame) -> DataFrame:
    """(host, path, template, purity) of every distinct path.

    ``labelled`` has (host, path, verdict) rows in which ``verdict`` is allow, block
    or, for unlabelled pages, null. ``purity`` is the smoothed share of allowed pages
    under the template; without labels it is one half.
    """

    def count(verdict: str) -> Column:
        return F.count_if(F.col("verdict") == verdict)

    tree = stored(
        labelled.groupBy("host", "path").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
        .withColumn("template", F.lit(""))
        .withColumn("rest", F.filter(F.split("path", "/"), lambda s: s != "")),
        "paths",
    )
    more = F.size("rest") > 0
    grown = tree.where(~more)
    while not (growing := tree.where(more)).isEmpty():
        tree = stored(_follow(growing), "paths")
        grown, growing = grown.unionByName(tree.where(~more)), tree.where(more)
        tree = stored(_branch(growing), "paths")
        grown = grown.unionByName(tree.where(~more))
    tree = grown
    purity = tree.groupBy("host", "template").agg(
        ((F.sum("allowed") + 1) / (F.sum("allowed") + F.sum("blocked") + 2)).alias("purity"))
    return tree.join(purity, ["host", "template"]).select("host", "path", "template", "purity")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every page.

    The longest rule that fits decides; pages decided by rules are the labels from
    which the templates of all other pages are judged. Templates without labels are
    allowed. Urls that are null or have no :// have an empty host and path. Repeated
    rows each return; only ``page_id`` and ``url`` are read.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = parts.withColumn("found", matching_rule(rules))
    templates = path_templates(ruled.select("host", "path", "found.verdict"))
    learned = F.when(F.col("purity") <= LEAST_PURITY, "block").otherwise("allow")
    return ruled.join(templates, ["host", "path"]).select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"),
        "template", "purity")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every url of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
