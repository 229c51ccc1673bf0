"""Full-text search: an inverted index with term positions, ranked by BM25."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.functions.text import tokens
from kontoflow.operators.ranking import top_k_per_group

#: BM25: how fast repeats of a term saturate, and how much long documents are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def _words(text: str) -> F.Column:
    return F.filter(tokens(F.col(text)), lambda t: t != "")


def build_index(docs: DataFrame, index: str) -> None:
    """Write the search index of ``docs`` (``path``, unique, and ``content``) to the folder ``index``.

    ``documents`` holds each document's length in tokens. ``postings`` has one
    row per token and document with the token's positions. It is sorted by
    token, so a search reads only the row groups that can hold its own; a very
    common token spreads over several files, as documents are part of the order.
    """
    worded = docs.select("path", _words("content").alias("words"))
    worded.select("path", F.size("words").alias("length")).write.parquet(os.path.join(index, "documents"))
    postings = (
        worded.select("path", F.size("words").alias("length"), F.posexplode("words").alias("at", "token"))
        .groupBy("token", "path", "length")
        .agg(F.collect_list("at").alias("positions"))
    )
    postings.repartitionByRange("token", "path").sortWithinPartitions("token", "path").write.parquet(os.path.join(index, "postings"))


def search(spark: SparkSession, index: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best documents of the index for each of ``searches``, from the index alone.

    Documents hold at least one token of the search. ``phrase`` tells whether
    they hold all of them side by side in the same order. Scores are compared
    rounded to six decimals; ties go to the least path. A search without tokens
    finds nothing.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").withColumn("words", _words("search"))
    terms = asked.select("search", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "token"))
    wanted = sorted({r["token"] for r in terms.select("token").collect()})  # only what the caller typed
    found = spark.read.parquet(os.path.join(index, "postings")).where(F.col("token").isin(wanted))
    holders = found.groupBy("token").agg(F.count(F.lit(1)).alias("n_holding"))
    size = spark.read.parquet(os.path.join(index, "documents")).agg(F.count(F.lit(1)).alias("n_docs"), F.avg("length").alias("mean_length"))
    rarity = terms.join(holders, "token").join(F.broadcast(size)).withColumn(  # one row per searched token
        "rarity", F.log(1 + (F.col("n_docs") - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    )
    times = F.size("positions")
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    hits = found.join(F.broadcast(rarity), "token").select(
        "search", "path", "n_words",
        (F.col("rarity") * (SATURATION + 1) * times / (times + held_back)).alias("part"),
        F.transform("positions", lambda at: at - F.col("place")).alias("starts"),
    )
    starts = F.col("all_starts")
    common = F.aggregate(starts, F.get(starts, F.lit(0)), lambda a, b: F.array_intersect(a, b))
    scored = hits.groupBy("search", "path", "n_words").agg(F.sum("part").alias("score"), F.collect_list("starts").alias("all_starts"))
    phrase = (F.size(starts) == F.col("n_words")) & (F.size(common) > 0)
    order = [F.round("score", 6).desc(), F.col("path").asc()]
    return top_k_per_group(scored.select("search", "path", "score", phrase.alias("phrase")), ["search"], order, k, "position")
