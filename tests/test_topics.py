"""Topics found in texts made up for the tests, and in the corpus."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from kontoflow.operators.topics import merge_clusters, topics
from kontoflow.plans import corpus_jobs


def test_closest_clusters_are_merged():
    centres = np.array([[0, 0], [9, 9], [0, 1], [9, 8], [30, 0]])
    assert merge_clusters(centres, np.array([5, 1, 5, 0, 2]), 3) == [1, 2, 1, 2, 3]
    assert merge_clusters(centres, np.ones(5), 9) == [1, 2, 3, 4, 5]


def _themed(n_themes: int, n_docs: int) -> list[tuple[str, str]]:
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    word = lambda: "".join(rng.choice(letters) for _ in range(7))
    shared, own = [word() for _ in range(30)], [[word() for _ in range(25)] for _ in range(n_themes)]
    return [
        (f"{i % n_themes}/{i}", " ".join(rng.choices(shared, k=20) + rng.choices(own[i % n_themes], k=20)))
        for i in range(n_docs)
    ]


def test_themes_are_told_apart(spark):
    rows = _themed(12, 600)
    rows += [("copy", rows[0][1]), ("empty", ""), ("blank", " \n "), ("signs", "42 !")]
    found, telling = topics(spark.createDataFrame(rows, "path string, content string"), 12)
    topic = {r["path"]: r["topic"] for r in found.collect()}
    assert len(topic) == len(rows)
    assert topic["copy"] == topic["0/0"] and topic["empty"] is topic["blank"] is None and topic["signs"] is not None
    placed = {(path.split("/")[0], t) for path, t in topic.items() if "/" in path}
    assert len(placed) == 12 == len({t for _, t in placed})
    own = {w for path, text in rows[:600] if path.startswith("3/") for w in text.split()[20:]}
    assert {r["word"] for r in telling.where(F.col("topic") == topic["3/3"]).collect()} <= own


def test_texts_without_telling_words_share_a_topic(spark):
    found, telling = topics(spark.createDataFrame([("a", "same words"), ("b", "same words"), ("c", "")], "path string, content string"))
    assert sorted(map(tuple, found.collect())) == [("a", 1), ("b", 1), ("c", None)]
    assert telling.count() == 0


def test_corpus_topics_follow_its_classes(spark, sf01):
    found = corpus_jobs.corpus_topics(spark, sf01)
    docs = corpus_jobs.label_from_directory(spark, sf01).join(corpus_jobs.tokenize(spark, sf01), "path")
    long = docs.where(F.size(F.filter("words", lambda t: t != "")) >= 50).join(found, "path")
    sizes = long.groupBy("topic", "class").count().groupBy("topic").agg(F.max("count").alias("most"), F.sum("count").alias("all"))
    most, every = sizes.agg(F.sum("most"), F.sum("all")).first()
    assert every > 1000 and most / every > 0.9
