"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

Every line is judged by three rules. *Punctuation*: marks that prose rarely
uses (``# * $ % & | < >`` and runs of ``!`` or ``?``) make up a large share of
it, or a long line never ends a sentence. *Navigation*: several menu
separators, or a short line of links without a sentence end. *Boilerplate*: a
site phrase such as a cookie notice in a short line. Failing lines are
removed, and a document that keeps too small a share of its characters is
rejected, as are documents with too few words or mostly repeated phrases.

Everything is a built-in column expression over the row's own text: no
shuffle, no Python, and memory bounded by one text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.tables import WHITE, WORD

SYMBOLS = "#*$%&|<>"
#: Phrases of site furniture, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "read more",
    "skip to content",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line rules and of the document verdict."""

    max_mark_share: float = 0.05
    long_line_chars: int = 400
    menu_separators: int = 3
    boilerplate_chars: int = 200
    max_removed_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def line_fails(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule; blank lines never do."""
    length = F.length(line)
    marks = length - F.length(F.regexp_replace(line, r"[#*$%&|<>]|[!?]{2,}", ""))
    ends = line.rlike(f"[.!?…:;。！？][\"'”’»)\\]]*[{WHITE}]*$")
    has_stop = line.rlike("[.!?…;:,。！？，]")
    punctuation = (marks > length * rules.max_mark_share) | (
        (length > rules.long_line_chars) & ~has_stop
    )
    navigation = ~ends & line.rlike(f"([|»›·•>][^|»›·•>]*){{{rules.menu_separators}}}")
    phrases = "|".join(BOILERPLATE)
    boilerplate = (length <= rules.boilerplate_chars) & line.rlike(f"(?i)(?:{phrases})")
    return line.rlike(f"[^{WHITE}]") & (punctuation | navigation | boilerplate)


def _repeat_words(pairs: str, words: str) -> Column:
    """Words covered by a three-word window that occurs twice or more.

    ``pairs`` names a column of (window hash, position) structs. Documents
    without a repeated window, the usual case, skip the sort.
    """
    hashes = F.col(f"{pairs}.h")
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
        F.size(_covered(F.sort_array(F.col(pairs))))
    )


def _covered(ordered: Column) -> Column:
    """Distinct word positions of equal neighbours in a sorted window array."""
    twins = F.zip_with(
        ordered,
        F.concat(F.slice(ordered, 2, 2_000_000_000), F.array(F.lit(None).cast("struct<h:bigint,i:int>"))),
        lambda a, b: F.when(
            a["h"] == b["h"],
            F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2),
        ).otherwise(F.array().cast("array<int>")),
    )
    return F.array_distinct(F.flatten(twins))


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Judge every document; return its row with the cleaned text and the measures.

    Added columns: ``clean_text`` (the lines that pass, null for a null
    text), ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words inside three-word windows found at least twice),
    ``removed_share``, ``base_failed`` and ``kept``. All measures describe the
    text as given. Null and empty texts have no words and are not kept; input
    columns of these names are replaced; repeated rows are judged alike.
    """
    added = (
        "clean_text n_words word_chars n_symbols n_dup_lines n_repeat_words "
        "removed_share base_failed kept"
    ).split()
    own = [c for c in docs.columns if c.lower() not in added]
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row"),
        F.col(text).alias("_text"),
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.split(body, "\n", -1).alias("_lines"),
    )
    n = F.size("_words")
    windows = F.when(
        n >= 4,
        F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.struct(
                F.xxhash64(
                    F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)
                ).alias("h"),
                i.alias("i"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))
    worded = F.filter("_lines", lambda x: x.rlike(f"[^{WHITE}]"))
    measured = split.select(
        "_row",
        "_text",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(F.coalesce("_text", F.lit("")), f"[^{SYMBOLS}]+", ""))
        .cast("long")
        .alias("n_symbols"),
        worded.alias("_worded"),
        F.filter("_lines", lambda x: ~line_fails(x, rules)).alias("_good"),
        windows.alias("_windows"),
    )
    counted = measured.select(
        "_row",
        "_text",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long").alias("n_dup_lines"),
        _repeat_words("_windows", "_words").cast("long").alias("n_repeat_words"),
        F.array_join("_good", "\n").alias("_clean"),
    )
    removed = F.when(
        F.length("_text") > 0, 1 - F.length("_clean") / F.length("_text")
    ).otherwise(F.lit(0.0))
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    judged = counted.withColumn("removed_share", removed).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("removed_share") <= rules.max_removed_share)
    # A generator of one row: a filter on the verdict stays above it, instead
    # of being pushed down as a copy of all the expressions that lead to it.
    verdict = F.struct(
        F.when(F.col("_text").isNotNull(), F.col("_clean")).alias("clean_text"),
        *added[1:-1],
        kept.alias("kept"),
    )
    return judged.select("_row", F.inline(F.array(verdict))).select("_row.*", *added)
