"""Page filtering by url: explicit rules, and path templates learned from the pages they decide.

Urls of one host form a tree of path segments. Segments that vary from page to page become
wildcards, and branches whose labelled pages are blocked about as often as their neighbours' are
merged, so that few labels speak for many pages. A template is rejected when almost all of its
labelled pages are blocked; smoothing keeps templates with few or no labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
Rule = tuple[str, str, str]  # host, path, verdict


def parse_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url column; both empty for NULL or without ``://``."""
    column = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(F.locate("://", column) > 0, column.substr(F.locate("://", column) + 3, F.length(column))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    depth: int = 3,
    literal_share: float = 0.02,
    smoothing: float = 4.0,
    purity: float = 0.8,
) -> DataFrame:
    """``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every page.

    Pages that a rule decides are the labelled examples for the rest. ``depth`` path segments and
    whether more follow make up a template; a segment stays literal if it has no digit and at
    least ``literal_share`` of the pages beside it. A template's purity is the share of its labelled
    pages that are blocked, with ``smoothing`` pages added, half of them blocked. NULL urls and urls
    without a host share the empty template; repeated rows are judged each; an empty table gives
    no rows.
    """
    host, path = parse_url(url_col)
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = [F.coalesce(F.when(F.get(segments, F.lit(k)).rlike("[0-9]"), "*").otherwise(F.get(segments, F.lit(k))), F.lit("")).alias(f"s{k}") for k in range(depth)]
    parsed = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)).select(
        "*", *shape, F.when(F.size(segments) > depth, "/**").otherwise("").alias("more")
    )
    keys = ["host", *(f"s{k}" for k in range(depth)), "more"]
    # From here on one row stands for all pages of a host that differ in numbers only.
    shapes = parsed.groupBy(*keys).agg(
        F.count("*").alias("pages"),
        F.count("found").alias("labelled"),
        F.count_if(F.col("found.verdict") == "block").alias("blocked"),
    )
    checkpoint_dir(pages.sparkSession)
    tree = shapes.withColumn("template", F.col("host")).checkpoint()
    for k in range(depth):
        tree = _grow(tree, f"s{k}", literal_share).checkpoint()
    tree = tree.withColumn("template", F.concat("template", "more"))
    totals = tree.groupBy("template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    rejected = (F.col("b") + smoothing / 2) / (F.col("n") + smoothing) >= purity
    verdicts = tree.select(*keys, "template").join(totals.select("template", rejected.alias("rejected")), "template")
    return parsed.join(verdicts, keys).select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template",
    )


def _grow(tree: DataFrame, segment: str, literal_share: float) -> DataFrame:
    """Adds one level to every row's template: the segment, or a wildcard.

    Rare segments become wildcards. So do branches with labelled pages whose blocked share lies
    within two standard errors of that of all labelled pages under the same parent.
    """
    branches = tree.groupBy("template", segment).agg(*(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
    parents = tree.groupBy("template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")))
    rate = F.col("all_blocked") / F.nullif(F.col("all_labelled"), F.lit(0))
    error = F.sqrt(rate * (1 - rate) / F.nullif(F.col("labelled"), F.lit(0)))
    similar = F.coalesce(F.abs(F.col("blocked") / F.nullif(F.col("labelled"), F.lit(0)) - rate) <= 2 * error, F.lit(False))
    rare = F.col("pages") < literal_share * F.col("all_pages")
    name = F.when(F.col(segment) == "", "").when(rare | similar, "/*").otherwise(F.concat(F.lit("/"), F.col(segment)))
    named = branches.join(parents, "template").select("template", segment, F.concat("template", name).alias("grown"))
    return tree.join(named, ["template", segment]).drop("template").withColumnRenamed("grown", "template")
