"""Rebuild discussion threads from the lines that posts quote.

A post answers the earlier post that holds most of its quoted lines, at least
half of them. Such a post must hold one of the rarest quotes, more than half of
them in number, so only those are looked up: a phrase that thousands of posts
quote seldom takes part. The candidates are then compared on all quotes.

Threads are followed by pointer jumping: each round, every post takes over its
ancestor's ancestor, so a chain of a thousand replies needs ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.session import stored

_WHITE = " \t\n\x0b\f\r"
#: Quotes with fewer words are ignored.
QUOTE_WORDS = 5
_LONG_ENOUGH = rf"^([^{_WHITE}]+[{_WHITE}]+){{{QUOTE_WORDS - 1}}}[^{_WHITE}]"


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_WHITE))


def post_lines(posts: DataFrame) -> DataFrame:
    """``path``, ``modified_at``, and hashes of each post's distinct ``lines`` and ``quotes`` of five words or more."""
    lines = F.transform(F.split("content", "\n", -1), _trimmed)
    marked = F.filter("_lines", lambda x: x.startswith(">"))
    quotes = F.transform(marked, lambda x: _trimmed(F.substring(x, 2, 1 << 30)))
    hashed = lambda found: F.array_distinct(F.transform(F.filter(found, lambda x: x.rlike(_LONG_ENOUGH)), lambda x: F.xxhash64(x)))
    split = posts.select("path", "modified_at", lines.alias("_lines"))
    return split.select("path", "modified_at", hashed(F.col("_lines")).alias("lines"), hashed(quotes).alias("quotes"))


def parents(posts: DataFrame) -> DataFrame:
    """``path`` and ``parent`` of every post that answers another one.

    ``posts`` comes from ``post_lines``. Of several candidates, the one with
    most quotes wins, then the earliest, then the least path.
    """
    held = posts.select(F.col("path").alias("a"), F.col("modified_at").alias("at_a"), F.explode("lines").alias("line"))
    asked = posts.select("path", "modified_at", F.size("quotes").alias("n"), F.explode("quotes").alias("line"))
    holders = held.join(asked.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.count(F.lit(1)).alias("holders"))
    rarest = (
        asked.join(holders, "line", "left")
        .groupBy("path", "modified_at", "n")
        .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "line"))).alias("q"))
        .select("path", "modified_at", F.explode(F.slice("q.line", F.lit(1), F.floor(F.col("n") / 2).cast("int") + 1)).alias("line"))
    )
    pairs = rarest.join(held, "line").where(F.col("at_a") < F.col("modified_at")).select("path", "a", "at_a").distinct()
    shared = F.size(F.array_intersect("quotes", "lines"))
    compared = (
        pairs.join(posts.select("path", "quotes"), "path")
        .join(posts.select(F.col("path").alias("a"), "lines"), "a")
        .select("path", "a", "at_a", shared.alias("n"), F.size("quotes").alias("of"))
        .where(2 * F.col("n") >= F.col("of"))
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), "at_a", "a"))
    return compared.groupBy("path").agg(best.alias("best")).select("path", F.col("best.a").alias("parent"))


def thread_roots(links: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to (``path``, ``parent``); a post without a parent is a root of depth 0.

    ``parent`` must name a ``path`` of the table or be NULL, without cycles.
    """
    step = F.when(F.col("parent").isNull(), 0).otherwise(1)
    found = stored(links.select("path", "parent", F.coalesce("parent", "path").alias("root"), step.alias("depth")), "thread-links")
    while True:
        above = found.select(F.col("path").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        found = stored(
            found.join(above, "root").select("path", "parent", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "more"),
            "thread-links",
        )
        if found.where("more > 0").isEmpty():
            return found.drop("more")
        found = found.drop("more")
