"""Standing payments, export gaps and files from disk, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from kontoflow import session
from kontoflow.operators import ledger_reports as rep
from kontoflow.plans import ledger_jobs


def test_recurring_payments_end_at_a_gap(spark):
    day = dt.date
    dates = [day(2020, 11, 3), day(2020, 12, 31), day(2021, 1, 1), day(2021, 1, 9), day(2021, 3, 1), day(2021, 4, 1)]
    rows = [(1, d, "Rent flat", -50000) for d in dates]
    rows += [(1, day(2021, 5, 2), " RENT", -50000), (1, day(2021, 2, 1), "rent", -50001), (2, day(2021, 2, 1), "rent", -50000)]
    rows += [(1, day(2021, m, 1), "wages", 90000) for m in range(1, 6)]
    bookings = spark.createDataFrame(rows, "account_id long, booked date, text string, cents long")
    assert sorted(map(tuple, rep.recurring_payments(bookings).collect())) == [
        (1, "RENT", -50000, day(2020, 11, 1), day(2021, 1, 1), 3, 4),
        (1, "RENT", -50000, day(2021, 3, 1), day(2021, 5, 1), 3, 3),
    ]


def test_missing_exports_lists_each_gap(spark):
    names = ["u_1_201511.csv", "u_1_201511.csv", "u_1_201602.csv", "u_1_201603.csv", "u_1_201605.csv", "u_1_201613.csv", "notes.txt"]
    lines = spark.createDataFrame([(1, n) for n in names] + [(2, names[0])], "account_id long, export_name string")
    assert sorted(map(tuple, rep.missing_exports(lines).collect())) == [
        (1, dt.date(2015, 12, 1), dt.date(2016, 1, 1), 2),
        (1, dt.date(2016, 4, 1), dt.date(2016, 4, 1), 1),
    ]


def test_report_reads_files_with_any_line_end(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"date;text;value;amount\r\n01.02.2020;Shop A;01.02.2020;-1,50\r\n\r\n")
    (tmp_path / "b.csv").write_bytes(b"01.02.2020;Shop A;01.02.2020;-1,50\r31.02.2020;Bank;;2,00")
    report = ledger_jobs.ledger_report_from_files(spark, str(tmp_path)).select("section", "position", "key", "total_cents")
    assert sorted(map(tuple, report.collect())) == [
        ("category", 1, "Shop", -300), ("category", 2, "Bank", 200), ("month", 1, "2020-02-01", -100),
    ]


@pytest.mark.parametrize("job", [ledger_jobs.recurring_payments, ledger_jobs.account_category_month_budget, ledger_jobs.legacy_booking_matches])
def test_bookings_of_a_larger_ledger_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    schema = "line_id long, account_id long, export_name string, line_no int, exported_at timestamp, line string"
    rows = [(k, 1, "f", k, dt.datetime(2016, 1, 5), f"01.01.2016;Laden {k};;-0,01") for k in range(98)]
    for name in ("ledger_lines", "legacy_ledger_lines", "moved_ledger_lines"):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = job(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[.*\], 20\b", plan)
