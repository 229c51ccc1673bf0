"""The training-data jobs over the tables of a folder, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.llm.embedding_links import embedding_links
from kontoflow.llm.line_dedup import dedup_lines
from kontoflow.llm.line_quality import clean_lines
from kontoflow.llm.near_duplicates import near_duplicates
from kontoflow.llm.phrases import mine_phrases
from kontoflow.llm.sequence_packing import pack_texts
from kontoflow.llm.site_quality import score_quality
from kontoflow.llm.source_mixing import mixing_plan
from kontoflow.llm.token_alignment import align_tokens, score_links
from kontoflow.llm.token_counts import count_tokens, default_tokenizer
from kontoflow.llm.web_archive import read_records, write_archive
from kontoflow.session import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document so that sources meet weights 1, 2, 3, repeating."""
    plan = mixing_plan(read_table(spark, folder, "documents"))
    return plan.select(
        F.col("_doc").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("_row"),
    ).drop("_row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, from its text and its source's and language section's record."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the line-first cleaning for every document."""
    return clean_lines(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_share",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2, min_percent=80)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label whose cosine reaches 0.93."""
    return embedding_links(read_table(spark, folder, "embeddings"), min_cosine=0.93)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, then read every record back through the index."""
    index = write_archive(read_table(spark, folder, "pages"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Exact token count of every document, by default with the 50k byte-level BPE in ``TOKENIZER_DIR``."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens; near copies never share one."""
    return pack_texts(read_table(spark, folder, "documents"), tokenizer_file or default_tokenizer(), capacity=2048)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines shared by three or more documents stay in one of them."""
    return dedup_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language, out of those found at least 100 times."""
    return mine_phrases(read_table(spark, folder, "documents"), min_count=100, top=2000)


def document_token_alignment(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None, piece_file: str | None = None
) -> DataFrame:
    """How the tokens of the 50k byte-level BPE and the 32k sentence-piece BPE correspond in every document."""
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_tokens(read_table(spark, folder, "documents"), tokenizer_file or default_tokenizer(), piece_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    # The groups are hashed before rows are shuffled, since they are as long as the texts.
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
