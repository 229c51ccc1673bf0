"""Connected components of chains, stars and loose pairs."""

from __future__ import annotations

from collections import defaultdict

from kontoflow.llm import components


def test_a_sorted_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: written.append(purpose) or store(df, purpose))
    edges = [(i, i + 1) for i in range(300)] + [(1000, k) for k in range(1001, 1050)] + [(2000, 2001), (2001, 2000), (2000, 2000)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = defaultdict(set)
    for node, component in found:
        groups[component].add(node)
    assert sorted(map(len, groups.values())) == [2, 50, 301] and all(c in nodes for c, nodes in groups.items())
    assert written.count("hooks") <= 12


store = components.stored
