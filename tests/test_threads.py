"""Reply threads against comparing every pair of posts."""

from __future__ import annotations

import re

import pytest

from kontoflow.operators import threads
from kontoflow.plans.corpus_jobs import reply_threads

WHITE = " \t\n\x0b\f\r"


def _plain_threads(posts):
    """Parent, root and depth of each (path, content, modified_at)."""
    words = lambda line: [w for w in re.split(f"[{WHITE}]+", line) if w]
    lines = {p: {x.strip(WHITE) for x in c.split("\n")} for p, c, _ in posts}
    when = {p: at for p, _, at in posts}
    holders = {}
    for path, found in lines.items():
        for line in found:
            holders.setdefault(line, set()).add(path)
    parent = {}
    for path, found in lines.items():
        quotes = {x[1:].strip(WHITE) for x in found if x.startswith(">")}
        quotes = {q for q in quotes if len(words(q)) >= 5}
        counts = {}
        for q in quotes:
            for a in holders.get(q, ()):
                counts[a] = counts.get(a, 0) + 1
        fits = [(-n, when[a], a) for a, n in counts.items() if when[a] < when[path] and 2 * n >= len(quotes)]
        parent[path] = min(fits)[2] if fits else None
    result = {}
    for path in sorted(when, key=when.get):
        above = parent[path]
        result[path] = (above, result[above][1], result[above][2] + 1) if above else (None, path, 0)
    return result


@pytest.mark.parametrize("tables", ["sf001", "odd_tables"])
def test_threads_equal_plain_python(spark, request, tables):
    folder = request.getfixturevalue(tables)
    posts = []
    for name in ("corpus_files", "corpus_reposts", "corpus_replies"):
        posts += map(tuple, spark.read.parquet(f"{folder}/{name}.parquet").select("path", "content", "modified_at").collect())
    found = reply_threads(spark, folder).collect()
    expected = _plain_threads(posts)
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(posts)
    assert max(depth for _, _, depth in expected.values()) > 3


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    written, store = [], threads.stored
    monkeypatch.setattr(threads, "stored", lambda df, purpose: written.append(purpose) or store(df, purpose))
    links = spark.createDataFrame([(i, i - 1 if i else None) for i in range(1000)], "path long, parent long")
    assert {(r.path, r.root, r.depth) for r in threads.thread_roots(links).collect()} == {(i, 0, i) for i in range(1000)}
    assert len(written) <= 13
