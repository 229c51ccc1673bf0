"""Token alignment against whole-text encoding, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import reduce

import pytest

from kontoflow.llm import token_alignment as ta
from kontoflow.llm.fragments import Fragment, fragment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
needs_tokenizers = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="TOKENIZER_DIR holds no tokenizers")


@pytest.fixture(scope="module")
def aligner():
    with open(FILES[0], encoding="utf-8") as f, open(FILES[1], "rb") as g:
        return ta.PieceAligner(f.read(), g.read())


def _texts() -> list[str | None]:
    rng = random.Random(2)
    parts = ["Grüße", "the", "internationalisation", "x86", "2024", "9a8b", "don't", "😀é", "<|endoftext|>", "</s>", "ﬁ", "中文字", "\x1c", "\x85", "\xa0"]
    parts += [" ", "  ", "\n", "\r\n", "\t", ".", "!?", "\n\n  ", " \n "]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "  ", "\n", "a ", " a", "a\n", "bad ▁ text", "1a2b3c4d5e" * 40, "longword" * 50, "x\x00y"]


def _plain(aligner, text):
    """Groups, links and token counts from encoding the whole text at once."""
    if not text:
        return None
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    data, spans = (" " + text).encode(), []
    for ids, spelling in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        at, side = 0, []
        for i in ids:
            side.append((at, at := at + len(spelling[i]), i))
        if b"".join(spelling[i] for i in ids) != data:
            return None
        spans.append(side)
    common = {e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}
    groups, start = [], 0
    for end in sorted(common):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans))
        start = end
    links = Counter((i, k) for s, e, i in spans[0] for t, f, k in spans[1] if s < f and t < e)
    return len(a), len(b), groups, links


@needs_tokenizers
@pytest.mark.parametrize("range_chars, broadcast_pairs", [(100_000, 1_000_000), (25, 0)])
def test_alignment_equals_whole_text_encoding(spark, aligner, monkeypatch, range_chars, broadcast_pairs):
    monkeypatch.setattr(ta, "RANGE_CHARS", range_chars)
    monkeypatch.setattr(ta, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(ta, "FANOUT", 3)
    texts = _texts()
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, texts[3], 1, "x")]
    docs = spark.createDataFrame(rows, "id long, body string, pairs int, groups string")
    found = ta.score_links(ta.align_tokens(docs, *FILES, "id", "body")).collect()
    expected = {i: _plain(aligner, t) for i, t in enumerate(texts)}
    totals = Counter()
    for i, *_ in rows:
        totals.update(expected[i][3] if expected[i] else {})
    most = Counter()
    for (_, b), n in totals.items():
        most[b] = max(most[b], n)
    assert sorted(r.id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        got = (r.exact and r.groups != "", r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum)
        if expected[r.id] is None:
            assert got == (False, 0, 0, 0, "", 0, 0, 0), texts[r.id]
            continue
        n_a, n_b, groups, links = expected[r.id]
        best = sum(n for (a, b), n in links.items() if totals[a, b] == most[b])
        total = sum(n * totals[pair] for pair, n in links.items())
        assert got == (True, n_a, n_b, len(groups), ";".join(groups), sum(links.values()), best, total), texts[r.id]


@needs_tokenizers
def test_words_of_letters_need_the_model_alone(aligner):
    words = [" the", "Grüße", " internationalisation", "a"]
    others = [" x86", "don't", "\nthe", " 中文", "a b", "<|endoftext|>"]
    assert [w for w in words + others if aligner.lone.fullmatch(w)] == words
    assert aligner.encode_a(words + others + words) == [aligner.a.encode(w, add_special_tokens=False).ids for w in words + others + words]


@needs_tokenizers
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.score_links(ta.align_tokens(docs, *FILES)).collect() == []


def test_fragments_join_in_any_grouping():
    rng = random.Random(6)
    for _ in range(300):
        size = rng.randrange(1, 40)
        sides = [[(e, 100 * side + e) for e in range(1, size) if rng.random() < 0.4] + [(size, 7)] for side in (1, 2)]
        cuts = sorted(rng.randrange(size + 1) for _ in range(4))
        parts = []
        for low, high in zip([-1, *cuts], [*cuts, size]):
            # A token belongs to the stretch it begins in.
            own = [[t for before, t in zip([(0, 0), *side], side) if low < before[0] <= high] for side in sides]
            parts.append(fragment(*own))
        tree = (parts[0] + parts[1]) + ((parts[2] + Fragment()) + (parts[3] + parts[4]))
        whole = fragment(*sides)
        plain = lambda f: (f.head, f.tail, ";".join(f.closed.groups), f.closed.links, f.closed.n_a, f.closed.n_b, f.closed.n_groups)
        assert plain(reduce(Fragment.__add__, parts)) == plain(tree) == plain(whole)
        assert whole.tail == ([], [])
