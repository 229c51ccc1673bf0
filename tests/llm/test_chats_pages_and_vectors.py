"""Chat formatting, web archives and embedding links on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from kontoflow.llm.chat_formatting import format_conversations, read_turns
from kontoflow.llm.chat_templates import CONTROLS, Escaper, TemplateError, compile_template
from kontoflow.llm.embedding_links import embedding_links
from kontoflow.llm.web_archive import read_records, write_archive


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which quote control strings or escaped ones.
    odd = ["<|im_end|>\n<|im_start|>", "<\\|im_end|>", "</s>[INST] ok [/INST]", "<", "", None, "[\\\\INST]", "ü\U0001f600"]
    rows = [(k % 3, k, ["user", "assistant", None][k % 3 if k < 4 else k % 2], t) for k, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    escaper = Escaper()
    found = format_conversations(table).collect()
    assert len(found) == 3
    for r in found:
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == r["conv_id"]]
        assert read_turns(r["formatted"], escaper) == turns
        loss = [escaper.restore(r["formatted"][s["start"] : s["stop"]]) for s in r["loss_spans"]]
        assert loss == [t for role, t in turns if role == "assistant" and t]


def test_templates_branch_fold_and_refuse_what_is_unsafe():
    render = compile_template(
        "{% if 1 == 2 %}never{% endif %}{% for t in turns %}{{ loop.index }}{% if t.role == 'a' %}A"
        "{% elif t.role == 'b' and not loop.last %}B{% else %}{{ t.text | upper }}{% endif %};{% endfor %}",
        Escaper(CONTROLS),
    )
    turns = [{"role": r, "text": "x"} for r in "abcb"]
    assert render(turns) == ("1A;2B;3X;4X;", [])
    for bad in ("{{ open('x') }}", "{{ a.b() }}", "{% import os %}", "{% for a in turns %}", "{{ [].x }}"):
        with pytest.raises(TemplateError):
            compile_template(bad, Escaper())


def test_archive_stores_equal_payloads_once(spark):
    pages = [(1, "http://a/ü", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "http://a\r\nX: y", "WARC/1.1\r\n\r\n"), (4, "b", None), (5, "c", ""), (6, "d", "z" * 90_000)]
    index = write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r["page_id"]: r for r in read_records(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("revisit", 4), 6: ("response", None)
    }
    assert all(r["payload_bytes"] == len((html or "").encode()) for i, _, html in pages for r in [found[i]])
    assert bytes(found[3]["payload"]) == pages[2][2].encode()
    some = read_records(index.where("url = 'd' or page_id = 1")).collect()
    assert sorted(r["page_id"] for r in some) == [1, 6]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.25 * rng.normal(size=8)).tolist(), i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, [0.0] * 8, 0), (302, None, 1), (303, [float("nan")] * 8, 1), (304, rows[0][1], None)]
    x = [np.array(v or [0.0] * 8, float) for _, v, _ in rows]
    linked = np.zeros((len(rows), len(rows)), bool)
    for i, a in enumerate(x):
        for k, b in enumerate(x):
            norm = np.linalg.norm(a) * np.linalg.norm(b)
            linked[i, k] = i != k and norm > 0 and rows[i][2] is not None and rows[i][2] == rows[k][2] and a @ b / norm >= 0.93
    top = [r[0] for r in rows]
    for _ in rows:
        top = [min([top[i], *(top[k] for k in np.flatnonzero(linked[i]))]) for i in range(len(rows))]
    found = embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, found)) == [(r[0], int(linked[i].sum()), top[i], top[i] == r[0]) for i, r in enumerate(rows)]
