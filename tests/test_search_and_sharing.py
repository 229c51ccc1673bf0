"""Full-text search and shareable bookings, on rows made up for the tests and against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kontoflow.operators.search import build_index, search
from kontoflow.operators.sharing import shareable
from kontoflow.plans import expense_jobs
from kontoflow.plans.reference_sql import SHAREABLE_BOOKINGS_SQL
from tests.oracle import assert_same


def test_an_index_answers_several_searches(spark, tmp_path):
    docs = [("b", "red  Fox red fox"), ("a", "fox red"), ("c", ""), ("d", "red a fox"), ("e", "blue sky"), ("f", "Blue SKY")]
    build_index(spark.createDataFrame(docs, "path string, content string"), str(tmp_path / "index"))
    found = search(spark, str(tmp_path / "index"), ["red fox", "sky", "none", " ", "red red"], k=2)
    rows = {(r["search"], r["position"]): (r["path"], r["phrase"]) for r in found.collect()}
    assert rows == {
        ("red fox", 1): ("b", True), ("red fox", 2): ("a", False), ("sky", 1): ("e", True), ("sky", 2): ("f", True),
        ("red red", 1): ("b", False), ("red red", 2): ("a", False),
    }


@pytest.mark.parametrize("folder", ["sf001", "odd_tables"])
def test_shared_texts_match_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(expense_jobs.shareable_bookings(spark, tables), tables, SHAREABLE_BOOKINGS_SQL)


def test_account_codes_need_the_secret(spark):
    rows = [(i, i // 2, None, "31.02.2020", "Shop  Kim" if i else None, "-1") for i in range(12)]
    bookings = spark.createDataFrame(rows, "booking_id long, account_id long, label string, booking_date string, text string, amount string")
    once, again = (shareable(bookings).orderBy("booking_id").collect() for _ in range(2))
    codes = [r["account_code"] for r in once]
    assert len(set(codes)) == 6 and codes[0] == codes[1]
    assert not set(codes) & {r["account_code"] for r in again}
    plain = {r[0] for r in bookings.select(F.sha2(F.col("account_id").cast("string"), 256)).collect()}
    assert not set(codes) & plain
    assert [r["text"] for r in once[:2]] == [None, "Shop Kim"]
    assert shareable(bookings, "key").orderBy("booking_id").collect() == shareable(bookings, "key").orderBy("booking_id").collect()
