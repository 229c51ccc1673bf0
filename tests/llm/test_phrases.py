"""Phrase mining against plain counting, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from kontoflow.llm import phrases
from kontoflow.llm.phrases import mine_phrases
from kontoflow.llm.quotient_filter import Layout, load, merge, store, tally

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, min_count, top=2000):
    """All phrases of two to five words, scored with whole numbers of any size."""
    found, words = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(run)
            for size in range(1, 6):
                found.update((lang, tuple(run[i : i + size])) for i in range(len(run) - size + 1))
    often = {key: f for key, f in found.items() if len(key[1]) > 1 and f >= min_count}
    hidden = {
        (lang, run[i:k])
        for (lang, run), f in often.items()
        for i in range(len(run))
        for k in range(i + 2, len(run) + 1)
        if k - i < len(run) and f >= found[lang, run[i:k]]
    }
    result = {}
    for (lang, run), a in often.items():
        if (lang, run) in hidden:
            continue
        n = words[lang]
        cuts = [(found[lang, run[:k]], found[lang, run[k:]]) for k in range(1, len(run))]
        score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        result.setdefault(lang, []).append((-score, -a, " ".join(run).encode(), l, r, n))
    return {
        (lang, rank, p.decode(), -a, l, r, n, -score)
        for lang, best in result.items()
        for rank, (score, a, p, l, r, n) in enumerate(sorted(best)[:top], 1)
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["New", "york", "the", "of", "é", "a b", "x\x00y", "ß", "Grüße", *(f"w{i}" for i in range(12))]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice([" "] * 12 + ["\t", "  ", ". ", "\r\n", ";"]) for _ in range(rng.randrange(90)))
        for _ in range(200)
    ]
    texts += ["rare one two three four five"] * 7 + [None, "", " \n", "!?", "new york " * 3000]
    return [(rng.choice(["de", "en", "en", None, "und"]), text) for text in texts]


@pytest.mark.parametrize("dictionary_words", [500_000, 0])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, dictionary_words):
    monkeypatch.setattr(phrases, "DICTIONARY_WORDS", dictionary_words)
    monkeypatch.setattr(phrases, "PART_ENTRIES", 5000)
    # Columns that clash with the names used while mining.
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "language string, body string, word string, n int")
    found = mine_phrases(docs, "body", "language", min_count=7, top=150)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 7, 150)
    assert mine_phrases(docs.limit(0), "body", "language").collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    phrase = spark.createDataFrame([("en", "a b", 2, 3 * 10**14 + 1)], "lang string, phrase string, size int, f long")
    words = spark.createDataFrame([("en", "a", 4 * 10**14 + 7), ("en", "b", 5 * 10**14 + 9)], "lang string, word string, n long")
    total = spark.createDataFrame([("en", 8 * 10**18 + 3)], "lang string, n long")
    exact = 1000 * (3 * 10**14 + 1) * (8 * 10**18 + 3) // ((4 * 10**14 + 7) * (5 * 10**14 + 9))
    assert phrases._scored(phrase, words, total).first()["score"] == exact


@pytest.mark.parametrize("bits, part_bits, words", [(2, 0, 5), (11, 3, 5), (16, 7, 2), (16, 7, 5), (25, 5, 5), (3, 2, 2)])
def test_merged_filters_hold_what_was_counted(bits, part_bits, words):
    rng = np.random.default_rng(bits)
    layout = Layout(bits, part_bits, words)
    shards = [rng.integers(1, min(1 << bits, 9), (4000, words)) + ((1 << bits) - 9 if bits > 3 else 0) for _ in range(3)]
    stored = [row for shard in shards for row in store(*tally(*layout.pack(list(shard.T))), layout)]
    merged = {}
    for part in {row[0] for row in stored}:
        high, low, counts = merge([row for row in stored if row[0] == part], layout)
        merged |= dict(zip(map(tuple, layout.unpack(high, low)), counts))
    assert merged == Counter(map(tuple, np.concatenate(shards)))
    assert all(len(load(row, layout)[0]) == len(row[4]) for row in stored)
