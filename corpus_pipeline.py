"""Prepare a document corpus for training: clean, de-duplicate, mix and pack it.

Each stage takes the documents its predecessor kept, in the same columns; the
last one returns where every piece of a document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.llm.line_dedup import dedup_lines
from kontoflow.llm.line_quality import clean_lines
from kontoflow.llm.near_duplicates import near_duplicate_rows, row_identity
from kontoflow.llm.sequence_packing import pack_sequences
from kontoflow.llm.source_mixing import mix_sources
from kontoflow.llm.token_counts import count_tokens, default_tokenizer
from kontoflow.session import read_table, stored


def _with_text(docs: DataFrame, changed: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with the text replaced, and its length in ``n_chars`` if there is one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return changed.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail the rules, and documents that fail as a whole."""
    return _with_text(docs, clean_lines(docs).where("kept"), "clean_text")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that three or more documents share in one of them only."""
    return _with_text(docs, dedup_lines(docs), "kept_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    groups = near_duplicate_rows(docs, shingle_words=5, min_percent=80)
    surplus = stored(groups.where("not kept or rows > 1").select("row", "kept"), "surplus-rows")
    rows = docs.withColumn("row", row_identity())
    single = rows.join(surplus, "row", "left_anti")
    repeated = rows.join(surplus.where("kept"), "row", "left_semi").dropDuplicates(["row"])
    return single.union(repeated).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source zero to three times, so that the sources meet their weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens; copies of a document never share one."""
    return pack_sequences(count_tokens(docs, default_tokenizer()), F.col("n_tokens"), cluster=F.col("doc_id"), capacity=2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_shared_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("mixing sources", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``, storing each stage's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
