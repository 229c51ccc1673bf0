"""Column expressions for tokens, hash buckets, class codes and splits.

These reproduce the behaviour the classifiers rely on exactly, with built-in
expressions only:

* tokens: lower-case, drop trailing white space, split at every white-space
  character, keeping the empty tokens that leading or repeated white space
  yields (the default tokenizer of Spark ML does the same);
* buckets: Spark's SQL ``hash`` (32-bit Murmur3, seed 42, over UTF-8 bytes,
  each trailing byte mixed as its own sign-extended block) taken modulo the
  hash width, as the RDD-based hashing term-frequency transformer of Spark MLlib does;
* class codes: the Java string hash of a label;
* split: an MD5 threshold on ``seed:id``, independent of partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]"



def tokens(text: Column) -> Column:
    """Lower-case whitespace tokens of a text.

    'a  b' gives ['a', '', 'b'], ' a' gives ['', 'a'], 'a\\r\\nb' gives
    ['a', '', 'b']; '' gives [''], white space only gives [] and NULL gives [].
    Punctuation and no-break spaces stay inside tokens.
    """
    stripped = F.regexp_replace(F.lower(text), TOKEN_SEPARATOR + r"+\z", "")
    none = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), none)
        .when((stripped == "") & (text != ""), none)
        .otherwise(F.split(stripped, TOKEN_SEPARATOR, -1))
    )


def bucket(term: Column, num_features: int) -> Column:
    """Hash bucket of a term: non-negative remainder of Murmur3 by the width."""
    return F.pmod(F.hash(term), F.lit(int(num_features))).cast("int")


def sorted_buckets(words: Column, num_features: int) -> Column:
    """Buckets of all tokens of a document, in ascending order."""
    return F.sort_array(F.transform(words, lambda t: bucket(t, num_features)))


def run_ends(sorted_b: Column) -> Column:
    """1-based positions where a run of equal values ends in a sorted array."""
    n = F.size(sorted_b)
    ends = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == n) | (F.element_at(sorted_b, i) != F.element_at(sorted_b, i + 1)),
    )
    return F.when(n > 0, ends).otherwise(F.array().cast("array<int>"))


def run_counts(sorted_b: Column, ends: Column, value: str = "bucket", count: str = "tf") -> Column:
    """``struct(value, count)`` per run, given a sorted array and its run ends.

    Both arguments must be plain column references: they are read inside
    lambdas, and a column is evaluated once per row, not once per element.
    """
    return F.transform(
        ends,
        lambda e, j: F.struct(
            F.element_at(sorted_b, e).alias(value),
            (e - F.when(j == 0, F.lit(0)).otherwise(F.element_at(ends, j))).cast("long").alias(count),
        ),
    )


def java_string_hash(s: Column) -> Column:
    """Java's ``String.hashCode``: h = 31*h + unit over UTF-16 code units, as int.

    'food' is 3148894, 'Büro' 2212023, '' 0; 'Aa' and 'BB' are both 2112.
    """
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("(.{4})"), 1)
    return _fold31(units)


def java_bytes_hash(s: Column) -> Column:
    """The same fold over the UTF-8 bytes (0-255), as a Unix path hashes."""
    units = F.regexp_extract_all(F.hex(F.encode(s, "UTF-8")), F.lit("(..)"), 1)
    return _fold31(units)


def _fold31(hex_units: Column) -> Column:
    modulus = F.lit(1 << 32)
    folded = F.aggregate(
        hex_units,
        F.lit(0).cast("long"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("long"), modulus),
    )
    return F.when(folded >= F.lit(1 << 31), folded - modulus).otherwise(folded).cast("int")


def split_threshold(share: float) -> str:
    """Eight lower-case hex digits of ceil(share * 2^32); '9999999a' for 0.6."""
    value = min(math.ceil(share * (1 << 32)), (1 << 32))
    return "100000000" if value >= (1 << 32) else f"{value:08x}"


def split_of(id_col: Column, seed: int = 11, share: float = 0.6) -> Column:
    """'train' when the MD5 of 'seed:id' starts below the share's threshold, else 'test'."""
    if share >= 1.0:
        return F.lit("train")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string"))), 1, 8)
    return F.when(digest < F.lit(split_threshold(share)), "train").otherwise("test")
