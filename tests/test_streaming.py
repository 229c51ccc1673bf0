"""Ledger totals kept by a stream: late files, repeated lines and restarts lose and double nothing."""

from __future__ import annotations

import datetime as dt
import os
import time

from kontoflow.streaming.incremental import maintain_booking_totals, maintain_document_frequencies

SCHEMA = "line_id long, account_id long, export_name string, line_no int, exported_at timestamp, line string"


def _rows(first_id: int, month: int, count: int) -> list[tuple]:
    """Made-up bookings of one cent per line, exported in the given month of 2016."""
    at = dt.datetime(2016, month, 5, 12)
    return [(first_id + k, 1, f"f{month}", k, at, "01.01.2016;Laden;01.01.2016;-0,01") for k in range(count)]


def test_late_files_count_repeats_do_not_and_restarts_go_on(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))

    def deliver(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        totals = maintain_booking_totals(
            spark, landing, spark.createDataFrame([], SCHEMA).schema, out, checkpoint, ["account_id"], files_per_batch=1
        )
        return [tuple(r) for r in totals.collect()]

    assert deliver(_rows(0, 5, 2)) == [(1, -2, 2)]
    assert deliver(_rows(10, 6, 1)) == [(1, -3, 3)]
    assert deliver(_rows(20, 2, 3)) == [(1, -6, 6)], "a file exported months earlier arrives last"
    assert deliver(_rows(0, 5, 2) + _rows(30, 5, 1) * 2) == [(1, -7, 7)], "lines delivered again"
    assert len(os.listdir(os.path.join(out, "totals"))) == 4


def test_long_files_are_counted_as_they_land(spark, tmp_path):
    # Made-up files of 20,000 different words; deriving a file's word list once per word would take many minutes.
    at, text = dt.datetime(2016, 1, 1), " ".join(f"w{i}" for i in range(20_000))
    schema = "path string, content string, size_bytes long, modified_at timestamp"
    landing, out, checkpoint = (str(tmp_path / d) for d in ("landing", "out", "checkpoint"))
    files = spark.createDataFrame([("a", text, 1, at), ("b", text, 1, at), ("c", " ", 1, at)], schema)
    files.write.parquet(landing)
    start = time.monotonic()
    found = maintain_document_frequencies(spark, landing, files.schema, out, checkpoint, 1 << 30).collect()
    assert time.monotonic() - start < 120
    assert len(found) > 19_900 and {(r.doc_freq, r.n_docs) for r in found} == {(2, 3)}
