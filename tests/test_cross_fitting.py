"""Cross-fitted predictions against separately trained models, and rows worked out by hand."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from kontoflow.operators import naive_bayes as nb
from kontoflow.operators.cross_fitting import cross_predict, fold_of
from kontoflow.plans import expense_jobs

BOOKING = (
    "booking_id long, account_id long, label string, booking_date string, value_date string, text string, "
    "amount string, counterparty string, counterparty_iban string, purpose string"
)


def test_folds_follow_md5(spark):
    found = spark.range(50).select("id", fold_of(F.col("id"), 5)).collect()
    assert all(fold == int(hashlib.md5(f"11:{i}".encode()).hexdigest()[:8], 16) % 5 for i, fold in found)


@pytest.mark.parametrize("tables", ["sf0001", "odd_tables"])
def test_subtracted_folds_equal_separate_models(spark, request, tables):
    df = expense_jobs._annotated(spark, request.getfixturevalue(tables))
    examples = expense_jobs._clean_examples(df).withColumn("fold", fold_of(F.col("id"), 5)).cache()
    found = {r.id: r for r in cross_predict(examples, 100_000).collect()}
    assert found.keys() == {r.id for r in examples.select("id").collect()}
    for fold in range(5):
        train, test = examples.where(F.col("fold") != fold).drop("fold"), examples.where(F.col("fold") == fold).drop("fold")
        model = nb.train(train, 100_000)
        for r in nb.predict(*model, test.drop("label")).collect():
            assert r.prediction == found[r.id].prediction and math.isclose(r.score, found[r.id].score, rel_tol=1e-9)
    for r in found.values():
        if r.prediction == r.label:
            assert math.isclose(r.own_score, r.score, rel_tol=1e-9)


def _bookings(spark, tmp_path, rows):
    made = [(i, 1, label, "01.02.2015", "01.02.2015", text, amount, None, None, str(i)) for i, (label, text, amount) in enumerate(rows)]
    spark.createDataFrame(made, BOOKING).write.parquet(str(tmp_path / "annotated_bookings.parquet"))
    return str(tmp_path)


def test_a_misfiled_booking_is_suspect(spark, tmp_path):
    # Made-up bookings: one rent payment is filed under food, and one class has a single booking.
    rows = [("food", "bakery bread", "-3,00")] * 20 + [("rent", "flat rent", "-900,00")] * 20
    folder = _bookings(spark, tmp_path, [*rows, ("food", "flat rent", "-900,00"), ("travel", "flat rent", "-900,00")])
    found = {r.booking_id: r for r in expense_jobs.suspect_annotations(spark, folder).collect()}
    assert found.keys() == {40, 41}
    assert found[40]["class"] == "food" and found[40].prediction == "rent" and found[40].margin > 0
    assert found[41].prediction == "rent" and found[41].margin is None


def test_the_amount_tells_classes_apart_that_share_their_words(spark, tmp_path):
    # Made-up bookings whose text says nothing: both classes have the same words.
    rows = [("food", "card payment", "-2,00"), ("rent", "card payment card payment", "-90.000,00"), ("food", None, "-2,00")] * 30
    folder = _bookings(spark, tmp_path, [*rows, ("food", "salary", "5,00"), ("food", "unreadable", "x"), (None, "card", "-1,00")])
    row = expense_jobs.classify_expenses_with_amount(spark, folder).first()
    text = expense_jobs.classify_expenses(spark, folder).first()
    assert (row.n_examples, row.n_train, row.n_test, row.text_accuracy) == (90, text.n_train, text.n_test, text.accuracy)

    # The same model by hand: one weight sum per class and feature.
    split = lambda i: hashlib.md5(f"11:{i}".encode()).hexdigest()[:8] < "9999999a"
    words = [(t or "").split() for _, t, _ in [*rows, (0, "salary", 0), (0, "unreadable", 0), (0, "card", 0)]]
    idf = {w: math.log((len(words) + 1) / (sum(w in t for t in words) + 1)) for t in words for w in t}
    value = {"-2,00": math.log(3), "-90.000,00": math.log(90_001)}
    features = [{w: words[i].count(w) * idf[w] for w in words[i]} | {"amount": value[a]} for i, (_, _, a) in enumerate(rows)]
    train = [i for i in range(90) if split(i)]
    sums = {c: {w: sum(features[i].get(w, 0) for i in train if rows[i][0] == c) for w in [*idf, "amount"]} for c in ("food", "rent")}

    def score(i: int, c: str) -> float:
        prior = math.log(sum(rows[k][0] == c for k in train) + 1) - math.log(len(train) + 2)
        total = math.log(sum(sums[c].values()) + 100_001)
        return prior + sum(x * (math.log(sums[c][w] + 1) - total) for w, x in features[i].items())

    test = [i for i in range(90) if not split(i)]
    right = sum(max(("food", "rent"), key=lambda c: score(i, c)) == rows[i][0] for i in test)
    assert row.accuracy == right / len(test)
