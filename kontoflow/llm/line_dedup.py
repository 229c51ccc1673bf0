"""Remove lines that many documents share, keeping them in one document.

Lines are reduced to 128-bit hashes of their keys. The hashes are
range-partitioned with document and line number as secondary order, so a line
that a third of all documents hold is spread over several sorted ranges
instead of landing in one task. Each range then streams past a partial
aggregate that leaves one row per key: how many documents hold it, and which
one keeps it. What comes back per document is a sparse bitmap of the lines to
drop, never text; the text is filtered in one final join.

All steps are built-in functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.tables import WHITE_CHARS, ascii_lower
from kontoflow.session import stored

#: Lines per word of a bitmap.
BITS = 64


def line_key(line: Column) -> Column:
    """What two lines must share to count as equal: no outer white space, A-Z folded."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_CHARS)))


def _row_key(doc_id: str, text: str) -> list[Column]:
    """Identity of a document row; a repeated row has the same one."""
    return [F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_content")]


def line_occurrences(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One narrow row per line whose key is long enough: document, line number, key hash."""
    trimmed = F.btrim("_line", F.lit(WHITE_CHARS))
    lines = docs.select(*_row_key(doc_id, text), F.posexplode(F.split(text, "\n", -1)).alias("_no", "_line"))
    long_lines = lines.where(F.length(trimmed) >= min_chars)
    key = line_key(F.col("_line"))
    return long_lines.select("_doc", "_content", "_no", key.alias("_key")).select(
        "_doc",
        "_content",
        "_no",
        F.xxhash64("_key").alias("_h1"),
        F.xxhash64(F.lit("second"), "_key").alias("_h2"),
    )


def dropped_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Sparse bitmaps of the lines to drop, one row per document that loses a line.

    A key of at least ``min_chars`` code points found in at least ``min_docs``
    documents stays only in the largest document id that holds it, there with
    all its lines. Columns: ``_doc``, ``_content`` (identity of the document
    row) and ``dropped``, an array of (word, bits): bit b of word w stands for
    line ``64 * w + b``. Words without a dropped line are left out. Rows that
    repeat a document id count as one document; a null id as the smallest.
    """
    found = stored(line_occurrences(docs, doc_id, text, min_chars), "line-hashes")
    by_key = ["_h1", "_h2", "_doc"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = found.repartitionByRange(parts, *by_key).sortWithinPartitions(*by_key, "_no")
    # The ranges already hold each key and document together, so the first
    # occurrences stream out of the sorted rows without another shuffle.
    first = ranged.groupBy(*by_key).agg(F.first("_no").alias("_first"))
    keepers = stored(
        first.groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_docs"), F.max("_doc").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .drop("_docs"),
        "shared-lines",
    )
    drop = found.join(keepers, ["_h1", "_h2"]).where(~F.col("_doc").eqNullSafe(F.col("_keeper")))
    word = F.floor(F.col("_no") / BITS).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_no") % BITS)
    return (
        drop.groupBy("_doc", "_content", word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("_doc", "_content")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def _positions(bitmap: Column) -> Column:
    """Line numbers that a sparse bitmap marks."""
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    return F.flatten(
        F.transform(
            bitmap,
            lambda w: F.transform(
                F.filter(bits, lambda b: F.getbit(w["bits"], b) == 1),
                lambda b: w["word"] * BITS + b,
            ),
        )
    )


def dedup_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Every row of ``docs`` with its text after line de-duplication.

    Added columns (replacing input columns of these names): ``kept_text``
    (remaining lines joined by a line feed; '' for a null or empty text, which
    is one empty line), ``n_lines`` before and ``n_dropped``. An empty table
    stays empty.
    """
    added = ("kept_text", "n_lines", "n_dropped")
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    masks = dropped_lines(docs, doc_id, text, min_chars, min_docs)
    rows = docs.select(F.struct(*own).alias("_row"), *_row_key(doc_id, text), F.col(text).alias("_text"))
    same = F.col("r._doc").eqNullSafe(F.col("m._doc")) & (F.col("r._content") == F.col("m._content"))
    joined = rows.alias("r").join(masks.alias("m"), same, "left").select("_row", "_text", "dropped")
    body = F.coalesce("_text", F.lit(""))
    split = joined.select(
        "_row", body.alias("_body"), F.split(body, "\n", -1).alias("_lines"), _positions(F.col("dropped")).alias("_out")
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_out")
    kept = F.when(F.col("_out").isNull(), F.col("_body")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("_lines", i)), "\n")
    )
    result = F.struct(
        kept.alias("kept_text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_out"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    # One generated row keeps later filters from copying these expressions.
    return split.select("_row", F.inline(F.array(result))).select("_row.*", *added)
