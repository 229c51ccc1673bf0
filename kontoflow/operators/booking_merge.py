"""A bookings table that export files are merged into as they arrive.

The table is a folder of append-only parts. Each merge writes its new
bookings and its rejected lines under its own name and, last of all, the list
of files it applied. What a merge wrote counts only once that list exists, so
a merge that stopped half-way leaves nothing behind that is ever read, and
running it again neither loses nor repeats a booking.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.operators.bookings import quarantined_lines, valid_bookings
from kontoflow.operators.ledger_reports import BOOKING_IDENTITY, delivered_once
from kontoflow.session import tasks_for

IDENTITY = (*BOOKING_IDENTITY, "occurrence")
_DELIVERED = ("account_id", "export_name", "line_no", "exported_at", "booked", "text", "cents")


def _part(table: str, name: str, merge: str) -> str:
    return os.path.join(table, name, f"merge={merge}")


def applied_files(spark: SparkSession, table: str) -> DataFrame | None:
    """``export_name`` and ``merge`` of every file in the table; None if there is no table yet."""
    try:
        return spark.read.parquet(os.path.join(table, "applied"))
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _finished(spark: SparkSession, table: str, name: str) -> DataFrame:
    merges = applied_files(spark, table).select("merge").distinct()
    return spark.read.parquet(os.path.join(table, name)).join(merges, "merge", "left_semi").drop("merge")


def merged_bookings(spark: SparkSession, table: str) -> DataFrame:
    """The table's bookings, each from its first delivery by export time, then file name."""
    rows = _finished(spark, table, "bookings")
    rows = rows.repartition(tasks_for(rows), *IDENTITY)
    own = [c for c in rows.columns if c not in IDENTITY]
    first = F.min_by(F.struct(*own), F.struct("exported_at", "export_name", "line_id"))
    return rows.groupBy(*IDENTITY).agg(first.alias("_first")).select(*IDENTITY, "_first.*")


def rejected_lines(spark: SparkSession, table: str) -> DataFrame:
    """Lines of all merged files that are not bookings, with the rule they break."""
    return _finished(spark, table, "quarantine")


def merge_exports(lines: DataFrame, table: str) -> DataFrame:
    """Merge the export files of ``lines`` that ``table`` has not applied; return its bookings.

    A file is delivered whole. Files may be merged in any order and any number
    at a time, with the same result as all at once: a booking already held
    from an earlier delivery is not inserted again, and one delivered by an
    older file that arrives late is shown from that file.
    """
    spark, merge = lines.sparkSession, f"m-{uuid.uuid4().hex}"
    applied = applied_files(spark, table)
    if applied is not None:
        lines = lines.join(applied.select("export_name"), "export_name", "left_anti")
    if applied is None or not lines.isEmpty():
        new = delivered_once(valid_bookings(lines, _DELIVERED, cluster_by=BOOKING_IDENTITY)).drop("n_copies")
        if applied is not None:
            held = merged_bookings(spark, table).select(*IDENTITY, F.struct("exported_at", "export_name").alias("_held"))
            earlier = F.col("_held") <= F.struct("exported_at", "export_name")
            same = [F.col(f"n.{c}") == F.col(f"h.{c}") for c in IDENTITY]
            new = new.alias("n").join(held.alias("h"), [*same, earlier], "left_anti")
        new.write.parquet(_part(table, "bookings", merge))
        quarantined_lines(lines).write.parquet(_part(table, "quarantine", merge))
        lines.select("export_name").distinct().write.parquet(_part(table, "applied", merge))
    return merged_bookings(spark, table)
