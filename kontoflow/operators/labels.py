"""Class labels: cleaning hand-typed labels, grouping repeated annotations,
and the numeric class codes of directory-labelled corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.functions.text import java_bytes_hash, java_string_hash

#: The classes an annotator may type, in their canonical spelling.
KNOWN_CLASSES = (
    "food", "car", "home", "health", "leisure", "travel",
    "insurance", "rent", "salary", "cash", "Büro", "other",
)

#: Columns that identify one booking among repeated exports of a spreadsheet.
BOOKING_FIELDS = (
    "account_id", "booking_date", "text", "value_date", "amount",
    "counterparty", "counterparty_iban", "purpose",
)

_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def clean_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``class`` (canonical known class or NULL) and ``status``.

    The label is trimmed of white space and compared without regard to case.
    status is 'missing' for NULL or blank, 'ok' for an exact match, 'fixed'
    for a match after trimming or case folding, else 'unknown'.
    """
    lookup = F.create_map(*[x for c in KNOWN_CLASSES for x in (F.lit(c.lower()), F.lit(c))])
    label = F.col(label_col)
    trimmed = F.regexp_replace(label, _EDGE_SPACE, "")
    matched = F.try_element_at(lookup, F.lower(trimmed))
    status = (
        F.when(label.isNull() | (trimmed == ""), F.lit("missing"))
        .when(matched.isNull(), F.lit("unknown"))
        .when(matched == label, F.lit("ok"))
        .otherwise(F.lit("fixed"))
    )
    return df.withColumn("class", F.when(label.isNotNull() & (trimmed != ""), matched)).withColumn("status", status)


def same_booking_groups(df: DataFrame, id_col: str = "booking_id") -> DataFrame:
    """One row per distinct booking (all identifying fields equal, NULL equal to NULL).

    Columns: ``first_id`` (least id), ``n_rows``, ``labels`` (distinct non-NULL
    labels in code-point order) and ``first`` (the whole row of ``first_id``).
    Groups are formed by one aggregation with partial combining, so even a
    booking repeated many times never gathers its rows in one place.
    """
    cols = df.columns
    return df.groupBy(*BOOKING_FIELDS).agg(
        F.min(id_col).alias("first_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.min_by(F.struct(*cols), F.col(id_col)).alias("first"),
    )


def directory_codes(dirs: DataFrame) -> DataFrame:
    """Numeric class codes of corpus directories by the directory-code formula.

    ``k`` counts every root entry, stray files included. A directory's
    residue is its Java string hash modulo ``k`` with the sign kept; the floor
    ``m`` is the least residue of the entries' byte-wise (path) hashes. The
    code is ``residue - m``; different names can share a code, and
    ``n_sharing`` counts the directories holding each code.
    """
    k = dirs.select(F.count(F.lit(1)).cast("long")).scalar()
    floor = dirs.select(F.min(java_bytes_hash(F.col("entry")).cast("long") % k)).scalar()
    residue = java_string_hash(F.col("entry")).cast("long") % k
    coded = dirs.where(F.col("is_dir")).select(
        F.col("entry").alias("class"), residue.alias("residue")
    ).withColumn("label_code", F.col("residue") - floor)
    sharing = Window.partitionBy("label_code")
    return coded.withColumn("n_sharing", F.count(F.lit(1)).over(sharing).cast("int"))


def hash_code(label: Column) -> Column:
    """The Java string hash of a label, its class code in hash-coded models."""
    return java_string_hash(label)
