"""Corpus operators: directory labels, term statistics and file checks.

A corpus is laid out as ``<root>/<class>/<file>``; class directory names are
percent-encoded in file URIs, with '+' kept literally. Files lying directly
in the root are stray files without a class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.text import TOKEN_SEPARATOR, run_counts, run_ends, tokens
from kontoflow.operators.ranking import top_k_per_group


def decode_name(encoded: Column) -> Column:
    """Percent-decode a path segment as UTF-8, keeping '+' as '+'."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def with_directory_labels(df: DataFrame, root: str, path_col: str = "path") -> DataFrame:
    """Add ``class`` (decoded class directory, NULL for stray files) and ``name``."""
    prefix = root.rstrip("/") + "/"
    path = F.col(path_col)
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))
    parts = F.split(rel, "/", -1)
    is_doc = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    return df.withColumn("class", F.when(is_doc, decode_name(F.get(parts, 0)))).withColumn(
        "name", F.when(rel.isNotNull(), F.element_at(parts, -1))
    )


def term_counts_per_document(df: DataFrame, id_col: str, text_col: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``(id, *keep, term, n)``: each distinct token of a document and its count.

    Tokens are sorted and run-length counted inside the row, so this needs
    no shuffle.
    """
    staged = df.select(id_col, *keep, F.sort_array(tokens(F.col(text_col))).alias("_t"))
    staged = staged.withColumn("_e", run_ends(F.col("_t")))
    return staged.select(id_col, *keep, F.inline(run_counts(F.col("_t"), F.col("_e"), "term", "n")))


def term_document_frequencies(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(term, doc_freq, term_count)`` over all documents."""
    per_doc = term_counts_per_document(df, id_col, text_col)
    return per_doc.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("n").cast("long").alias("term_count")
    )


def top_terms_per_class(labelled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` terms in the most documents of each class (empty token excluded)."""
    per_doc = term_counts_per_document(labelled.where(F.col("class").isNotNull()), "path", "content", ["class"])
    per_class = per_doc.where(F.col("term") != "").groupBy("class", "term").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("long").alias("term_count")
    )
    order = [F.col("n_docs").desc(), F.col("term_count").desc(), F.col("term").asc()]
    return top_k_per_group(per_class, ["class"], order, k).select("class", "rank", "term", "n_docs", "term_count")


def document_length_stats(labelled: DataFrame) -> DataFrame:
    """Documents, empty files and token and byte lengths per class."""
    docs = labelled.where(F.col("class").isNotNull()).select(
        "class", "content", "size_bytes", F.size(tokens(F.col("content"))).alias("n")
    )
    return docs.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("content") == "").alias("n_empty"),
        F.sum("n").cast("long").alias("total_tokens"),
        F.min("n").cast("int").alias("min_tokens"),
        F.max("n").cast("int").alias("max_tokens"),
        (F.sum("n") / F.count(F.lit(1))).alias("avg_tokens"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    )


def class_counts(labelled: DataFrame) -> DataFrame:
    """Files, empty files, bytes and share per class; stray files form the NULL group."""
    n_all = labelled.select(F.count(F.lit(1))).scalar()
    return labelled.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("content") == "").alias("n_empty"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    ).withColumn("share", F.col("n_files") / n_all)


def cross_posted(labelled: DataFrame) -> DataFrame:
    """Contents held by two or more files, told apart by SHA-256 digest and length.

    One aggregation that moves paths, classes and digests, never contents.
    """
    digests = labelled.where(F.col("content") != "").select(
        "path", "class", F.sha2("content", 256).alias("_h"), F.octet_length("content").cast("long").alias("n_bytes")
    )
    grouped = digests.groupBy("_h", "n_bytes").agg(
        F.min("path").alias("first_path"),
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_set("class")).alias("classes"),
    )
    return grouped.where(F.col("n_files") > 1).select("first_path", "n_files", "classes", "n_bytes")


def shingle_sets(df: DataFrame, words: int) -> DataFrame:
    """One row per different content: ``id``, its least path, and ``elements``, its runs of ``words`` tokens, hashed.

    Empty tokens are dropped first, so case and the amount of white space do
    not matter. Contents with fewer tokens are left out.
    """
    found = F.filter(tokens(F.col("content")), lambda t: t != "")
    named = df.select("path", F.sha2("content", 256).alias("_h"), F.octet_length("content").alias("_n"), found.alias("_t"))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("_t") - words), lambda i: F.xxhash64(*[F.get("_t", i + k) for k in range(words)])
    )
    sets = named.where(F.size("_t") >= words).select("path", "_h", "_n", F.array_distinct(runs).alias("elements"))
    same = sets.groupBy("_h", "_n").agg(F.min_by("elements", "path").alias("elements"), F.min("path").alias("id"))
    return same.select("id", "elements")


_ONLY_SPACE = "^" + TOKEN_SEPARATOR + r"+\z"


def file_issues(df: DataFrame, root: str) -> DataFrame:
    """``(path, issue)`` for every corpus file with a problem, the first that applies."""
    prefix = root.rstrip("/") + "/"
    path = F.col("path")
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))
    parts = F.split(rel, "/", -1)
    stray = rel.isNotNull() & (F.size(parts) == 1) & (rel != "")
    good_path = rel.isNotNull() & (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    issue = (
        F.when(stray, F.lit("stray"))
        .when(~good_path, F.lit("bad_path"))
        .when(F.col("content") == "", F.lit("empty"))
        .when(F.col("size_bytes") != F.octet_length("content"), F.lit("size_mismatch"))
        .when(F.col("content").rlike(_ONLY_SPACE), F.lit("no_tokens"))
    )
    return df.select("path", issue.alias("issue")).where(F.col("issue").isNotNull())
