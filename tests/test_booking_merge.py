"""Merging export files into a bookings table in parts equals merging them at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from kontoflow import session
from kontoflow.operators.booking_merge import merge_exports, merged_bookings, rejected_lines
from kontoflow.session import read_table

COLUMNS = ["line_id", "account_id", "booked", "text", "cents", "export_name", "exported_at", "occurrence"]


def _sorted(df):
    return sorted(map(tuple, df.select(*COLUMNS).collect()))


def test_parts_in_any_order_equal_all_at_once(spark, odd_tables, tmp_path):
    lines = read_table(spark, odd_tables, "ledger_lines")
    whole = _sorted(merge_exports(lines, str(tmp_path / "whole")))
    half = F.crc32("export_name") % 2 == 0
    table = str(tmp_path / "parts")
    merge_exports(lines.where(half), table)
    merge_exports(lines.where(half), table)  # nothing new
    # What a stopped merge leaves: bookings without a list of applied files.
    leftover = spark.read.parquet(f"{table}/bookings").drop("merge").withColumn("cents", F.lit(0).cast("long"))
    leftover.write.parquet(f"{table}/bookings/merge=m-stopped")
    assert _sorted(merge_exports(lines, table)) == whole == _sorted(merged_bookings(spark, table))
    reasons = {r["reason"] for r in rejected_lines(spark, table).select("reason").distinct().collect()}
    assert reasons and reasons <= {"blank", "short", "date", "amount"}


def test_a_larger_table_is_read_by_more_tasks(spark, odd_tables, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    held = merge_exports(read_table(spark, odd_tables, "ledger_lines"), table).count()
    monkeypatch.setattr(session, "ROWS_PER_TASK", held // 20)
    assert merged_bookings(spark, table).rdd.getNumPartitions() >= 20
