"""Removal of boilerplate lines by a fixed-depth tree of line templates.

As in log parsing, a line's template comes from its token count, its leading tokens and the rest,
with variable fields generalised: numbers beside words, and in longer lines any one third of the tokens
after the leading ones. Lines of numbers alone, such as rows of a table, keep them. A template that recurs across unrelated documents is boilerplate (headers, footers,
notices), and its lines are dropped. Lines of copied documents recur as well, but together with most
other lines of the text: such documents count once, and stay for the removal of near duplicates.

Everything is made of built-in expressions: each line becomes a few 64-bit keys, so no text is
shuffled to find the templates, and lines that very many documents share are summed up first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

LEAD = 2  # leading tokens that never vary within a template
WILDCARD_TOKENS = 8  # lines from this length on may also vary in words


def find_boilerplate_lines(
    docs: DataFrame, text_col: str = "text", min_docs: int = 5, min_tokens: int = 3, min_short_docs: int = 20
) -> DataFrame:
    """The numbers (from 0) of each text's boilerplate lines, for texts that have any.

    A template counts as boilerplate if it stands in at least ``min_docs`` unrelated documents. Equal
    texts are one document, and so are texts that have most of their lines in common with others and
    the same smallest shared template. Lines with fewer than ``min_tokens`` tokens recur by chance more
    easily and need ``min_short_docs``; blank lines stay. The result has the columns ``body`` (a hash of the text) and ``drop``.
    """
    checkpoint_dir(docs.sparkSession)
    lines = F.split(text_col, "\n")
    filled = F.size(F.filter(lines, lambda line: F.trim(line) != ""))
    general = F.when(F.col("line").rlike("[0-9]") & F.col("line").rlike("\\p{L}"), F.regexp_replace("line", "[0-9]+", "*")).otherwise(F.col("line"))
    keyed = (
        docs.select(F.xxhash64(text_col).alias("body"), filled.alias("lines"), F.posexplode(lines).alias("number", "line"))
        .select("body", "lines", "number", F.split(F.trim(general), " ").alias("tokens"))
        .where(F.col("tokens")[0] != "")
        .select("body", "lines", "number", (F.size("tokens") < min_tokens).alias("short"), _template_keys(F.col("tokens")).alias("templates"))
        .checkpoint()
        .select("body", "lines", "number", "short", F.explode("templates").alias("template"))
    )
    shared = (
        keyed.groupBy("template", "body").agg(F.lit(1))
        .groupBy("template").count().where("count > 1").select("template")
        .checkpoint()  # with its size known, Spark broadcasts it if small and splits frequent templates if not
    )
    marked = (
        keyed.join(shared, "template").groupBy("body", "lines")
        .agg(F.collect_set(F.struct("number", "template", "short")).alias("marks"))
        .checkpoint()
    )
    copied = 2 * F.size(F.array_distinct("marks.number")) > F.col("lines")
    origin = F.when(copied, F.array_min("marks.template")).otherwise(F.col("body"))
    marks = marked.select("body", origin.alias("origin"), F.inline("marks"))
    recurring = (
        marks.groupBy("template", "short", "origin").agg(F.lit(1))
        .groupBy("template", "short").count()
        .where(F.col("count") >= F.when(F.col("short"), min_short_docs).otherwise(min_docs)).select("template")
        .checkpoint()
    )
    return marks.join(recurring, "template").groupBy("body").agg(F.collect_set("number").alias("drop")).checkpoint()  # lets Spark split a text with very many copies


def drop_boilerplate_lines(
    docs: DataFrame, text_col: str = "text", count_col: str | None = None, **options: int
) -> DataFrame:
    """``docs`` with the boilerplate lines taken out of the text; every row and column stays.

    ``count_col`` adds the number of lines taken out. NULL and empty texts stay as they are,
    repeated rows are treated alike, and an empty table stays empty.
    """
    found = find_boilerplate_lines(docs, text_col, **options)
    drop = F.coalesce(F.col("found.drop"), F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.split(F.col(f"docs.{text_col}"), "\n"), lambda _, i: ~F.array_contains(drop, i)), "\n")
    text = F.when(F.col("found.drop").isNull(), F.col(f"docs.{text_col}")).otherwise(kept)
    joined = docs.alias("docs").join(
        found.alias("found"),
        F.xxhash64(f"docs.{text_col}") == F.col("found.body"),
        "left",
    )
    columns = [text.alias(c) if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns]
    return joined.select(*columns, *([F.size(drop).alias(count_col)] if count_col else []))


def _template_keys(tokens: Column) -> Column:
    """Keys of the templates that a line can belong to: itself, and itself with one part left open."""
    count = F.size(tokens)
    part = F.floor((count - LEAD) / 3).cast("int")
    lead = F.slice(tokens, 1, LEAD)
    first = F.slice(tokens, LEAD + 1, part)
    second = F.slice(tokens, F.lit(LEAD + 1) + part, part)
    third = F.slice(tokens, F.lit(LEAD + 1) + 2 * part, count)
    whole = F.xxhash64(F.lit(0), count, tokens)
    return F.when(
        count >= WILDCARD_TOKENS,
        F.array(
            whole,
            F.xxhash64(F.lit(1), count, lead, second, third),
            F.xxhash64(F.lit(2), count, lead, first, third),
            F.xxhash64(F.lit(3), count, lead, first, second),
        ),
    ).otherwise(F.array(whole))
