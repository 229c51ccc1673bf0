"""The set-similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from kontoflow.operators.set_similarity import similar_sets
from kontoflow.plans.corpus_jobs import document_near_duplicates


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_pairs_equal_brute_force(spark, share):
    rng = random.Random(1)
    base = [rng.sample(range(400), rng.randrange(1, 40)) for _ in range(40)]
    sets = base + [[x for x in s if rng.random() > 0.1] + rng.sample(range(400, 420), 1) for s in base * 3] + [[], [7], [7], base[3]]
    rows = [(i, sorted(set(s))) for i, s in enumerate(sets)]
    expected = {}
    for (a, x), (b, y) in combinations(rows, 2):
        both = len({*x} & {*y})
        if x and y and both / len({*x} | {*y}) >= share:
            expected[a, b] = both / len({*x} | {*y})
    found = similar_sets(spark.createDataFrame(rows, "id long, elements array<long>"), share).collect()
    assert {(r.a, r.b): r.similarity for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("tables", ["sf001", "odd_tables"])
def test_near_duplicate_documents_equal_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    texts = {}
    for name in ("corpus_files", "corpus_reposts"):
        for path, content in spark.read.parquet(f"{folder}/{name}.parquet").select("path", "content").collect():
            texts[content] = min(path, texts.get(content, path))
    lower = spark.createDataFrame([(p, t) for t, p in texts.items()], "path string, text string").selectExpr("path", "lower(text)")
    sets = {}
    for path, text in lower.collect():
        words = [w for w in re.split(r"[ \t\n\x0B\f\r]", text) if w]
        if len(words) > 2:
            sets[path] = set(zip(words, words[1:], words[2:]))
    expected = {}
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if min(len(x), len(y)) >= 0.79 * max(len(x), len(y)):
            both = len(x & y)
            if 10 * both >= 8 * (len(x) + len(y) - both):
                expected[a, b] = both / (len(x) + len(y) - both)
    found = document_near_duplicates(spark, folder).collect()
    assert {(r.path_a, r.path_b): r.similarity for r in found} == expected and len(found) == len(expected) > 10
