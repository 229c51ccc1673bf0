"""Blocks of made-up texts that are split, counted and sketched together, against one text at a time."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from kontoflow.llm import token_counts, words
from kontoflow.llm.near_duplicates import shingle_set, shingle_sets


@pytest.fixture(scope="module")
def texts() -> pd.Series:
    rng = random.Random(4)
    parts = ["Grüße", "the", "don't", "'s", "x86", "end.", "(so)", "wow!?'", "<|endoftext|>", "<|endoftext|>.", "日本", "\xa0", "\x1c", "\x85", "é", "ª", "\x00"]
    parts += [" ", "  ", "\n", "\r\n", "\t", "\n\n  "]
    made = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(400)]
    return pd.Series([*made, "", " ", "\n\t", " a", "a ", "a\xa0  b", "a\xa0", "one two three four five six", "", "wörter " * 9000, "x" * 40_000 + " y"])


@pytest.mark.parametrize("block_chars", [1, 2000, 8_000_000])
def test_blocks_equal_single_texts(texts, monkeypatch, block_chars):
    monkeypatch.setattr(words, "BLOCK_CHARS", block_chars)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = token_counts.load_tokenizer(f.read())
    count, seen = token_counts.BlockCounts(tokenizer), []
    for block in words.text_blocks(texts):
        split = words.split_words(block)
        seen += block.index.tolist()
        for text, n, found in zip(block, count(block, split), shingle_sets(split, 5), strict=True):
            assert n == len(tokenizer.encode(text, add_special_tokens=False)), text
            assert np.array_equal(found, shingle_set(text, 5)), text
    assert seen == texts.index.tolist()


def test_each_word_is_listed_once():
    split = words.split_words(pd.Series(["a b b\tb", None, " b a "]))
    assert sorted(split.distinct) == [b"\tb", b" ", b" a", b" b", b"a"]
    assert [split.distinct[k] for k in split.ids] == [b"a", b" b", b" b", b"\tb", b" b", b" a", b" "]
    assert split.bounds.tolist() == [0, 4, 4, 7]
