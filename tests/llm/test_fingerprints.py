"""Fingerprints against full shingle sets, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kontoflow.llm import fingerprints as fp


def _text(rng: random.Random, chars: int) -> str:
    return "".join(rng.choice("abcdefghij klmnopqrstuvwxyzäß😀") for _ in range(chars))


def _share(part: str, whole: str) -> float:
    runs = lambda t: {t[i : i + fp.SHINGLE] for i in range(max(len(t) - fp.SHINGLE + 1, 1))}
    return len(runs(part) & runs(whole)) / len(runs(part))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    long = _text(rng, 60_000)
    return [None, "", "a", "short", long, long[:30_000], long[5000:9000], long[70:100], _text(rng, 5000), _text(rng, 5000) + long[:5000]]


def test_containment_of_unequal_texts(spark, texts):
    pairs = [(a, b) for a in texts for b in texts]
    prints = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fp.fingerprint("a").alias("x"), fp.fingerprint("b").alias("y"))
    for a, b, x, y, alike, inside in prints.select("*", fp.likeness("x", "y"), fp.containment("x", "y")).collect():
        assert 0 <= alike <= 1 and (alike == 1 or x != y)
        if not a:
            assert x == "" and inside is None
        elif b and len(a) > 3000:
            assert abs(inside - _share(a, b)) < 0.2
        elif a == b or not b:
            assert inside == (a == b)


def test_merged_sketches_equal_those_of_all_shingles(texts):
    texts = [t for t in texts if t and len(t) >= fp.SHINGLE]
    for group in (texts, texts[:2], texts[2:4], [_text(random.Random(i), 30) for i in range(4)], []):
        codes = [np.array([*map(ord, t)], np.uint64) for t in group]
        hashes = np.concatenate([np.empty(0, np.uint64), *map(fp._shingles, codes)])
        assert (fp.merge_sketches(map(fp.sketch, group)) == fp._kept(hashes)).all()


def test_huge_texts_are_hashed_in_blocks(monkeypatch):
    text = _text(random.Random(1), 20_000)
    whole = fp.sketch(text)
    monkeypatch.setattr(fp, "BLOCK", 997)
    assert (fp.sketch(text) == whole).all() and (fp.read(fp.write(whole)) == whole).all()
