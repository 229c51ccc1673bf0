"""Booking de-duplication gives the same rows however it is partitioned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kontoflow import session
from kontoflow.operators import bookings as bk
from kontoflow.operators import ledger_reports as rep
from kontoflow.session import read_table

_COLUMNS = ("account_id", "export_name", "line_no", "exported_at", "booked", "text", "cents")


def test_clustered_bookings_equal_plain_bookings(spark, odd_tables):
    lines = read_table(spark, odd_tables, "ledger_lines")
    plain = bk.valid_bookings(lines, _COLUMNS)
    clustered = bk.valid_bookings(lines, _COLUMNS, cluster_by=rep.BOOKING_IDENTITY)
    assert clustered.count() == plain.count()
    assert clustered.exceptAll(plain).count() == 0
    assert plain.exceptAll(clustered).count() == 0


def test_each_line_id_once(spark, odd_tables):
    lines = read_table(spark, odd_tables, "ledger_lines")
    clustered = bk.valid_bookings(lines, _COLUMNS, cluster_by=rep.BOOKING_IDENTITY)
    assert clustered.count() == clustered.select("line_id").distinct().count()


def test_delivered_once_keeps_one_row_per_identity_and_occurrence(spark, odd_tables):
    lines = read_table(spark, odd_tables, "ledger_lines")
    kept = rep.delivered_once(bk.valid_bookings(lines, _COLUMNS, cluster_by=rep.BOOKING_IDENTITY))
    total_copies = kept.groupBy().sum("n_copies").first()[0]
    n_bookings = bk.valid_bookings(lines, _COLUMNS).count()
    assert total_copies == n_bookings


def test_more_lines_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    rows = [(k, 1, "f", k, dt.datetime(2016, 1, 5), f"01.01.2016;Laden {k};;-0,01") for k in range(98)]  # made-up bookings
    lines = spark.createDataFrame(rows, "line_id long, account_id long, export_name string, line_no int, exported_at timestamp, line string")
    kept = rep.delivered_once(bk.valid_bookings(lines, _COLUMNS, cluster_by=rep.BOOKING_IDENTITY))
    assert kept.rdd.getNumPartitions() == 20
    assert kept.count() == 98


def test_each_rule_of_a_booking_line(spark):
    lines = {  # made-up lines
        "31.02.2016;\u00a0Laden x;;-1,5;EUR;": (dt.date(2016, 2, 29), -15, None),
        "01.12.2016;;;,+,0,7,": (dt.date(2016, 12, 1), 7, None),
        "01.12.2016;a\nb;c;9223372036854775807": (dt.date(2016, 12, 1), 2**63 - 1, None),
        "01.12.2016;a;b;9223372036854775808": (None, None, "amount"),
        "01.12.2016;a;b;": (None, None, "amount"),
        "01.12.2016;a;b;1\n": (None, None, "amount"),
        "01.12.2016;a;b;+-1": (None, None, "amount"),
        "01.12.2016;a;-1": (None, None, "short"),
        "01.13.2016;a;b;-1": (None, None, "date"),
        " 01.12.2016;a;b;-1": (None, None, "date"),
        "x\n01.12.2016;a;b;-1": (None, None, "date"),
        "": (None, None, "blank"),
        "\u00a0 ": (None, None, "blank"),
        None: (None, None, "date"),
    }
    parsed = bk.parse_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r["line"]: (r["booked"], r["cents"], r["reason"]) for r in parsed} == lines
    assert all(r["is_booking"] == (r["reason"] is None) for r in parsed)


def test_bookings_are_found_before_lines_are_split(spark):
    lines = spark.createDataFrame([("01.01.2016;Laden;;-0,01",)], "line string")
    spent = bk.parse_lines(lines).where("is_booking").where(F.col("cents") < 0).select("text", "cents")
    plan = spent._jdf.queryExecution().optimizedPlan().toString()
    found = next(x for x in plan.splitlines() if "Filter" in x)
    assert "split(" in plan and "split(" not in found
