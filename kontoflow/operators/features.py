"""Hashed TF-IDF features in long form: one row per document and bucket.

Term frequencies are counted inside each document's row (sorted buckets,
run-length counted), so turning text into ``(id, bucket, tf)`` rows is a
narrow step with no shuffle. Document frequencies are one ``groupBy`` on the
bucket with partial aggregation. The IDF table meets the term frequencies in
an equi-join on the bucket; with adaptive execution Spark measures the IDF
side at run time and broadcasts it only when it is below the broadcast
threshold, otherwise it shuffles both sides and splits skewed buckets.

Documents without tokens (NULL text, or white space only) produce one row
with a NULL bucket when ``keep_empty`` is set, so they still count as
documents for priors and for ``N``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.text import bucket, run_counts, run_ends, sorted_buckets, tokens
from kontoflow.session import stored


def tokenized(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, the token list ``words`` and ``n_tokens`` of every row."""
    words = tokens(F.col(text_col))
    return df.select(F.col(id_col), words.alias("words")).withColumn(
        "n_tokens", F.size("words").cast("int")
    )


def term_lists(
    df: DataFrame, text_col: str, num_features: int, keep: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """``keep`` columns and ``terms``, the (bucket, tf) list of each row's tokens in order of bucket."""
    staged = df.select(*keep, sorted_buckets(tokens(F.col(text_col)), num_features).alias("_b"))
    staged = staged.withColumn("_e", run_ends(F.col("_b")))
    return staged.withColumn("terms", run_counts(F.col("_b"), F.col("_e"))).drop("_b", "_e")


def unfold_terms(lists: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per entry of ``terms``, as ``bucket`` and ``tf``.

    With ``keep_empty`` a row without tokens yields one row whose bucket and
    tf are NULL; otherwise it yields none.

    Those rows are dropped after unfolding. Plain ``inline`` makes Spark test
    first whether the list is empty, by an expression that derives the whole
    list again for each of its tokens.
    """
    rows = lists.select(*[c for c in lists.columns if c != "terms"], F.inline_outer("terms"))
    return rows if keep_empty else rows.where(F.col("bucket").isNotNull())


def term_frequencies(
    df: DataFrame,
    text_col: str,
    num_features: int,
    keep: list[str] | tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """``keep`` columns plus ``bucket`` and ``tf`` for every bucket a row's tokens hit."""
    return unfold_terms(term_lists(df, text_col, num_features, keep), keep_empty)


def document_frequencies(tf: DataFrame) -> DataFrame:
    """``(bucket, doc_freq)``: documents with at least one token in the bucket."""
    return tf.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq")
    )


def idf_value(n_docs: Column, doc_freq: Column) -> Column:
    """Smoothed inverse document frequency ln((N + 1) / (doc_freq + 1))."""
    return F.log((n_docs + F.lit(1)).cast("double") / (doc_freq + F.lit(1)).cast("double"))


def fit_idf(tf: DataFrame, docs: DataFrame) -> DataFrame:
    """``(bucket, doc_freq, idf, n_docs)`` with ``N`` counted on ``docs``.

    ``N`` counts every document, including those without tokens; it is a
    scalar subquery over ``docs``, so no row of it passes through the driver.
    """
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return document_frequencies(tf).select(
        "bucket",
        "doc_freq",
        idf_value(n_docs, F.col("doc_freq")).alias("idf"),
        n_docs.alias("n_docs"),
    )


def apply_idf(tf: DataFrame, idf: DataFrame, unseen_idf: Column | None = None) -> DataFrame:
    """Add ``weight = tf * idf``; buckets missing from ``idf`` use ``unseen_idf``.

    Rows with a NULL bucket (documents without tokens) keep a NULL weight.
    No normalisation by document length is applied.
    """
    joined = tf.join(idf.select("bucket", F.col("idf").alias("_idf")), "bucket", "left")
    idf_col = F.col("_idf") if unseen_idf is None else F.coalesce(F.col("_idf"), unseen_idf)
    weight = F.when(F.col("bucket").isNotNull(), F.col("tf") * idf_col)
    return joined.withColumn("weight", weight).drop("_idf")


def unseen_bucket_idf(idf: DataFrame) -> Column:
    """ln(N + 1), the IDF of a bucket no fitted document contains."""
    n_docs = idf.select(F.max("n_docs")).scalar()
    return F.log((n_docs + F.lit(1)).cast("double"))


def featurize(
    df: DataFrame,
    id_col: str,
    text_col: str,
    num_features: int,
    keep: list[str] | tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """TF-IDF rows ``(id, *keep, bucket, tf, weight)`` with IDF fitted on all of ``df``."""
    rows, _ = fit_and_apply_idf(df, text_col, num_features, [id_col, *keep], keep_empty)
    return rows.select(id_col, *keep, "bucket", "tf", "weight")


def fit_and_apply_idf(
    df: DataFrame, text_col: str, num_features: int, keep: list[str] | tuple[str, ...], keep_empty: bool = False
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF rows of ``df`` with the IDF table fitted on them.

    Both need the term counts, so texts are tokenised once and their term
    lists stored, one row per text.
    """
    lists = stored(term_lists(df, text_col, num_features, keep), "term-lists")
    tf = unfold_terms(lists, keep_empty)
    idf = stored(fit_idf(tf, lists), "idf")
    return apply_idf(tf, idf), idf


def term_bucket(term: Column, num_features: int) -> Column:
    """Bucket of a single term at the given width."""
    return bucket(term, num_features)
