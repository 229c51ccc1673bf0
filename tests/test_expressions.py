"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import (
    comma_cents,
    first_word,
    german_amount,
    normalized_word,
    parse_ddmmyyyy,
)
from kontoflow.operators.ledger_reports import console_amount
from kontoflow.functions.text import bucket, java_bytes_hash, java_string_hash, split_of, split_threshold, tokens


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_comma_cents(spark):
    values = ["-12,34", "12,3", "12", ",5", "-0,00", "+5,00", "1.234,56", "1.5", "12,50 EUR",
              "12,50-", " 5,00", "abc", "", None, "21474836,48", "12,34\n"]
    expected = [-1234, 123, 12, 5, 0, 500, None, None, None, None, None, None, None, None, 2147483648, None]
    assert _one(spark, comma_cents, values) == expected


def test_german_amount(spark):
    values = ["-12,34", "12,3", "12", ",5", "-0,00", "+5,00", "1.234,56", "1.5", "12,50 EUR",
              "12,50-", " 5,00", "abc", "", None, "21474836,48", "12E2", "-1.234,56", "5,", "-,5"]
    got = _one(spark, german_amount, values)
    expected = [-12.34, 12.3, 12.0, 0.5, -0.0, None, 1234.56, 15.0, 12.5,
                12.5, None, None, None, None, 21474836.48, None, -1234.56, 5.0, -0.5]
    assert got == expected
    assert str(got[4]) == "-0.0"


def test_booking_dates_clamp_to_month_end(spark):
    values = ["05.11.2016", "31.02.2016", "31.04.2016", "31.02.2015", "5.11.2016", "32.01.2016",
              "00.01.2016", "05.13.2016", "2016-11-05", None, "05.11.2016 "]
    expected = [dt.date(2016, 11, 5), dt.date(2016, 2, 29), dt.date(2016, 4, 30), dt.date(2015, 2, 28),
                None, None, None, None, None, None, None]
    assert _one(spark, parse_ddmmyyyy, values) == expected


def test_first_word_splits_on_space_only(spark):
    values = ["MERKUR Wien", " x", "a\tb c", "KORNMARKT", "a b c", "", None]
    assert _one(spark, first_word, values) == ["MERKUR", "", "a\tb", "KORNMARKT", "a b", "", None]


def test_normalized_word_ignores_case_and_edge_space(spark):
    values = ["  Kornmarkt Linz", " kornmarkt\tx", "KORNMARKT", "   ", "a"]
    assert _one(spark, normalized_word, values) == ["KORNMARKT", "KORNMARKT", "KORNMARKT", "", "A"]


def test_tokens(spark):
    values = ["A  b", " a", "a  ", "", " \t ", "a\tb\r\nc\n", "Öl, Straße!", "a b", None]
    expected = [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a", "b", "", "c"], ["öl,", "straße!"], ["a b"], []]
    assert _one(spark, tokens, values) == expected


def test_java_string_hash(spark):
    values = ["food", "car", "Büro", "\U0001F600", "", "Aa", "BB", None]
    assert _one(spark, java_string_hash, values) == [3148894, 98260, 2212023, 1772899, 0, 2112, 2112, None]


def test_java_bytes_hash_matches_string_hash_for_ascii(spark):
    values = ["sci.space", "alt.atheism", "de"]
    assert _one(spark, java_bytes_hash, values) == _one(spark, java_string_hash, values)


def test_bucket_of_known_term(spark):
    assert _one(spark, lambda c: bucket(c, 100), ["merkur", "omv", "wien", "abc", "tankstelle", "vapiano", "markt"]) == [
        6, 44, 49, 56, 63, 86, 98
    ]


def test_split_threshold():
    assert split_threshold(0.6) == "9999999a"
    assert split_threshold(0.5) == "80000000"


def test_split_is_reproducible_and_about_sixty_percent(spark):
    df = spark.range(0, 20000).repartition(7)
    counts = {r[0]: r[1] for r in df.groupBy(split_of(F.col("id")).alias("s")).count().collect()}
    assert set(counts) == {"train", "test"}
    assert 0.58 < counts["train"] / 20000 < 0.62
    again = {r[0]: r[1] for r in df.repartition(3).groupBy(split_of(F.col("id")).alias("s")).count().collect()}
    assert again == counts


@pytest.mark.parametrize("share", [0.0, 1.0])
def test_split_extremes(spark, share):
    rows = spark.range(0, 1000).select(split_of(F.col("id"), 11, share).alias("s")).distinct().collect()
    assert [r[0] for r in rows] == (["test"] if share == 0.0 else ["train"])


def test_console_amount_wraps_and_prints_java_floats(spark):
    values = [-1042327, -930070, 2147483647, 2147483648, -2147483649, 100, 0, 123456789, -5]
    got = _one(spark, console_amount, values, "long")
    assert got == ["-10423.27", "-9300.7", "2.1474836E7", "-2.1474836E7", "2.1474836E7", "1.0", "0.0", "1234567.9", "-0.05"]
