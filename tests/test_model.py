"""Features and naive Bayes on small rows built here, against direct formulas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kontoflow.operators import classifier as clf
from kontoflow.operators import features as fx
from kontoflow.operators import naive_bayes as nb
from kontoflow.operators.ranking import add_position, top_k_per_group
from kontoflow.session import stored

WIDTH = 10_000
# Made-up purchases; their terms fall into different buckets at this width.
SENTENCES = [
    (1, "home", "Lampe Regal Lampe"),
    (2, "leisure", "Kino Karte"),
    (3, "home", "Regal Brett"),
    (4, "home", "Farbe"),
    (5, "leisure", "Kino Farbe regal"),
]
DOC_FREQ = {"lampe": 1, "regal": 3, "kino": 2, "karte": 1, "brett": 1, "farbe": 2}
IDF = {t: math.log(6 / (n + 1)) for t, n in DOC_FREQ.items()}


def _sentences(spark):
    return spark.createDataFrame(SENTENCES, "id long, label string, text string")


def _buckets(spark):
    terms = spark.createDataFrame([(t,) for t in DOC_FREQ], "term string")
    found = {r.term: r.b for r in terms.select("term", fx.term_bucket(F.col("term"), WIDTH).alias("b")).collect()}
    assert len(set(found.values())) == len(found)
    return found


def test_idf_of_small_sentences(spark):
    df, bucket = _sentences(spark), _buckets(spark)
    tf = fx.term_frequencies(df, "text", WIDTH, ["id"])
    idf = {r.bucket: (r.doc_freq, round(r.idf, 9)) for r in fx.fit_idf(tf, df).collect()}
    assert idf == {bucket[t]: (n, round(IDF[t], 9)) for t, n in DOC_FREQ.items()}
    assert {r.bucket: r.tf for r in tf.where("id = 1").collect()} == {bucket["lampe"]: 2, bucket["regal"]: 1}


def test_long_texts_are_counted_in_time_that_grows_with_their_length(spark, tmp_path):
    # A made-up text of 30,000 different words; deriving its word list once per word would take hours.
    words = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30_000)), lambda i: F.concat(F.lit("w"), i)), " ")
    texts = spark.range(2).select("id", F.when(F.col("id") == 0, words).alias("text"))
    texts.write.parquet(str(tmp_path / "texts"))
    tf = fx.term_frequencies(spark.read.parquet(str(tmp_path / "texts")), "text", WIDTH, ["id"])
    plan = tf._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 1
    assert tf.agg(F.sum("tf"), F.max("id")).first() == (30_000, 0)


def test_naive_bayes_score_by_hand(spark):
    rows, _ = clf.featurized_rows(_sentences(spark), "id", "text", WIDTH, ["label"])
    examples = clf.examples_long(rows, "id", F.col("label"), F.lit(True))
    classes, likelihoods = nb.train(examples.where("id < 5"), WIDTH, 1.0)
    home = {"lampe": 2 * IDF["lampe"], "regal": 2 * IDF["regal"], "brett": IDF["brett"], "farbe": IDF["farbe"]}
    leisure = {"kino": IDF["kino"], "karte": IDF["karte"]}
    prior = {"home": math.log(4 / 6), "leisure": math.log(2 / 6)}
    score = {}
    for label, weights in (("home", home), ("leisure", leisure)):
        denominator = math.log(sum(weights.values()) + WIDTH)
        terms = [IDF[t] * (math.log(weights.get(t, 0) + 1) - denominator) for t in ("kino", "farbe", "regal")]
        score[label] = prior[label] + sum(terms)
    assert {r.label: round(r.log_prior, 9) for r in classes.collect()} == {k: round(v, 9) for k, v in prior.items()}
    found = nb.predict(classes, likelihoods, examples.where("id = 5").select("id", "bucket", "weight")).collect()
    best = max(score, key=score.get)
    assert [(p.prediction, round(p.score, 6)) for p in found] == [(best, round(score[best], 6))]


def _brute_force(classes, likelihoods, targets, lam):
    """Score every target against every class directly (small inputs only)."""
    docs = targets.select("id").distinct()
    pairs = docs.crossJoin(classes.select("label", "log_prior", "log_denom"))
    feats = targets.where("bucket is not null").select("id", "bucket", "weight")
    per = feats.crossJoin(classes.select("label", "log_denom")).join(likelihoods, ["label", "bucket"], "left")
    unseen = F.lit(math.log(lam)) - F.col("log_denom")
    per = per.select("id", "label", (F.col("weight") * F.coalesce("theta", unseen)).alias("c"))
    sums = per.groupBy("id", "label").agg(F.sum("c").alias("s"))
    score = pairs.join(sums, ["id", "label"], "left").select(
        "id", "label", (F.col("log_prior") + F.coalesce("s", F.lit(0.0))).alias("score")
    )
    w = Window.partitionBy("id").orderBy(F.round("score", 9).desc(), "label")
    return score.withColumn("r", F.row_number().over(w)).where("r = 1").select(
        "id", F.col("label").alias("prediction"), "score"
    )


def test_predict_equals_brute_force_with_odd_rows(spark):
    # Made-up bookings: NULL text, empty text, white space only, repeats and ties.
    rows = [
        (1, "a", "x y z"), (2, "a", "x x"), (3, "b", "y"), (4, "b", None), (5, "c", ""),
        (6, "c", "   "), (7, "a", "z q"), (8, "b", "q q q"), (9, "c", "x"), (10, "a", "new words"),
        (11, "b", None), (12, "c", "y y"), (13, "a", ""), (14, "b", "z"),
    ]
    df = spark.createDataFrame(rows, "id long, label string, text string")
    feats, _ = clf.featurized_rows(df, "id", "text", 7, ["label"])
    examples = clf.examples_long(feats, "id", F.col("label"), F.lit(True))
    for lam in (1.0, 0.1, 2.0):
        train = examples.where("id <= 9")
        targets = examples.where("id > 9").select("id", "bucket", "weight")
        classes, likelihoods = nb.train(train, 7, lam)
        fast = {r.id: (r.prediction, round(r.score, 6)) for r in nb.predict(classes, likelihoods, targets, lam).collect()}
        slow = {r.id: (r.prediction, round(r.score, 6)) for r in _brute_force(classes, likelihoods, targets, lam).collect()}
        assert fast == slow


@pytest.mark.parametrize("columns", [48, 4])
@pytest.mark.parametrize("broadcast", [1 << 20, 0])
def test_many_classes_are_scored_side_by_side(spark, monkeypatch, columns, broadcast):
    # Made-up texts of eleven classes; every seventh text has no words, some words are new.
    monkeypatch.setattr(nb, "CLASS_COLUMNS", columns)
    monkeypatch.setattr(nb, "BROADCAST_BYTES", broadcast)
    rows = [(i, f"c{i * i % 29 % 11}", None if i % 7 == 0 else f"w{i % 5} w{i % 13} w{i % 3} n{i}") for i in range(120)]
    feats, _ = clf.featurized_rows(spark.createDataFrame(rows, "id long, label string, text string"), "id", "text", WIDTH, ["label"])
    examples = clf.examples_long(feats, "id", F.col("label"), F.lit(True))
    targets = examples.where("id >= 80")
    model = nb.train(examples.where("id < 80"), WIDTH, 0.5)
    scored = nb.predict(*model, targets, 0.5, keep=["label"], own_score=True)
    found = {r.id: r for r in scored.collect()}
    assert {i: (r.prediction, round(r.score, 6)) for i, r in found.items()} == {
        r.id: (r.prediction, round(r.score, 6)) for r in _brute_force(*model, targets, 0.5).collect()
    }
    known = {r.label for r in model[0].collect()}
    for r in found.values():
        own = _brute_force(model[0].where(F.col("label") == r.label), model[1], targets.where(F.col("id") == r.id), 0.5) if r.id % 10 == 0 else None
        assert (r.own_score is not None) == (r.label in known)
        if own is not None and r.label in known:
            assert round(own.first().score, 6) == round(r.own_score, 6)


def test_scoring_moves_words_once_and_not_once_per_class(spark):
    feats, _ = clf.featurized_rows(_sentences(spark), "id", "text", WIDTH, ["label"])
    examples = clf.examples_long(feats, "id", F.col("label"), F.lit(True))
    model = nb.train(examples, WIDTH)
    targets = stored(examples, "sentences")
    plan = nb.predict(*model, targets.select("id", "bucket", "weight"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(id") == 1
    assert "Exchange hashpartitioning(bucket" not in plan


def test_model_rows_keep_classes_without_buckets(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", None)], "id long, label string, text string")
    feats, _ = clf.featurized_rows(df, "id", "text", 10, ["label"])
    examples = clf.examples_long(feats, "id", F.col("label"), F.lit(True))
    model = nb.model_rows(*nb.train(examples, 10, 1.0))
    got = sorted((r.label, r.bucket is None, r.n_docs) for r in model.collect())
    assert got == [("a", False, 1), ("b", True, 1)]


def test_add_position_is_a_total_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("t"))
    ranked = add_position(df, [F.col("k").asc(), F.col("t").desc()], partitions=5)
    got = [r.position for r in ranked.orderBy("k", F.col("t").desc()).collect()]
    assert got == list(range(1, 5001))


def test_top_k_per_group_keeps_k(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.rank, r.v) for r in top) == [(0, 1, 999), (0, 2, 996), (1, 1, 997), (1, 2, 994), (2, 1, 998), (2, 2, 995)]
