"""Document operators on small made-up rows, against brute force in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kontoflow.llm.corpus_jobs import document_sequences
from kontoflow.llm.line_dedup import dedup_lines
from kontoflow.llm.line_quality import clean_lines
from kontoflow.llm.near_duplicates import near_duplicates
from kontoflow.llm.sequence_packing import best_fit, pack_sequences
from kontoflow.llm.site_quality import score_quality
from kontoflow.llm.source_mixing import mix_sources, mixing_plan
from kontoflow.llm.tables import word_count
from kontoflow.llm.token_counts import WordCounts, count_long, count_tokens, load_tokenizer

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED = "this made-up line stands in many documents"


def _prose(rng: random.Random, words: int) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(words)) + "."


@pytest.fixture(scope="module")
def rows():
    """Prose, copies, edited copies, shared lines, junk and odd texts; two columns clash with results."""
    rng = random.Random(5)
    texts = [_prose(rng, rng.randrange(60, 200)) for _ in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[2].replace(" ", "\t"), texts[3].upper()]
    texts += [f"{_prose(rng, 60)}\n {SHARED} \n{_prose(rng, 9)}" for _ in range(5)]
    texts += [None, "", " \n\t", "one", "one", "word " * 300, "### $$$ " * 80, _prose(rng, 20_000)]
    found = [(i, t, [None, "a", "b", "c"][i % 4] if i % 3 else "a", "x", "y") for i, t in enumerate(texts)]
    return [*found, found[5], found[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = [w.lower() for w in WORD.findall(text or "")]
    return frozenset(zip(*[words[k:] for k in range(2)])) or frozenset([tuple(words)] if words else [])


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = Counter(map(tuple, near_duplicates(docs, shingle_words=2).collect()))
    assert found == Counter((i, len(sets[i]), component[i], component[i] == i) for i, *_ in rows)


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    # Made-up texts: an equal row twice, and an id whose second text is a copy of another document.
    rng = random.Random(4)
    a, b, c = (_prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (3, b + " more"), (3, c), (None, c + " more"), (4, None), (4, None), (5, "")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, found.collect())) == Counter([(1, a), (2, b), (3, c), (4, None), (5, "")])


def test_shared_lines_stay_in_the_last_document(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != i
    want = Counter((i, "\n".join(x for x in (t or "").split("\n") if not gone(i, x))) for i, t, *_ in rows)
    assert Counter(map(tuple, dedup_lines(docs).select("doc_id", "kept_text").collect())) == want


def test_line_rules_keep_prose_and_drop_junk(docs, rows):
    found = {r["doc_id"]: r for r in clean_lines(docs).collect()}
    assert all(found[i]["kept"] for i in range(40))
    assert not any(found[i]["kept"] for i, t, *_ in rows if not t or t.startswith(("word ", "###", "one", " ")))
    assert found[5]["clean_text"] == rows[5][1] and found[5]["n_words"] == len(rows[5][1].split())


def test_mix_meets_targets_and_repeats_itself(docs, rows):
    plan = mixing_plan(docs).withColumn("taken", F.col("size") * F.col("copies") * F.col("rows"))
    first = sorted(map(tuple, plan.collect()), key=str)
    assert first == sorted(map(tuple, mixing_plan(docs).withColumn("taken", F.col("size") * F.col("copies") * F.col("rows")).collect()), key=str)
    totals = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert sum(r["target"] for r in totals) == pytest.approx(sum(len(WORD.findall(t or "")) for _, t, *_ in rows))
    # The huge document may or may not be in; all others are small.
    assert all(abs(r["taken"] - r["target"]) <= 10_500 for r in totals)
    assert plan.where("copies > 3").isEmpty()
    assert mix_sources(docs).count() == plan.agg(F.sum(F.col("copies") * F.col("rows"))).first()[0]


def test_packing_is_whole_and_free_of_conflicts(docs, rows):
    text = F.col("text")
    packed = pack_sequences(docs, word_count(text), cluster=F.xxhash64("text"), capacity=500, per_source=2).toPandas()
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {
        i: n * sum(r[0] == i for r in rows) for i, n in ((r[0], len(WORD.findall(r[1] or ""))) for r in rows)
    }
    assert packed.groupby("sequence")["length"].sum().max() <= 500
    text_of, source_of = {r[0]: r[1] for r in rows}, {r[0]: r[2] or "" for r in rows}
    inside = packed.dropna(subset=["sequence"])
    assert not inside.assign(text=inside["doc_id"].map(text_of)).duplicated(["sequence", "text"]).any()
    assert inside.assign(source=inside["doc_id"].map(source_of)).groupby(["sequence", "source"]).size().max() <= 2


def test_edited_copies_never_share_a_sequence(spark, tmp_path):
    # Made-up texts: copies with one word added at the end, and two unrelated texts under one id.
    rng = random.Random(9)
    first, second = _prose(rng, 100), _prose(rng, 100)
    rows = [(i, f"{first} extra{i}", f"s{i}") for i in range(8)] + [(20, first, "x"), (20, second, "y"), (None, second + " more", "z")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = document_sequences(spark, str(tmp_path)).collect()
    assert len(packed) == len(rows)
    of_first = [r["sequence"] for r in packed if r["doc_id"] is not None and r["doc_id"] < 20]
    assert len(set(of_first)) == 8
    # Nine copies of the first text need nine sequences; the second text and its copy fit into two of them.
    assert len({r["sequence"] for r in packed}) == 9


def test_sequences_are_limited_by_tokens(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = {r[0]: r[1] for r in count_tokens(docs, path).groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
    for packed in (document_sequences(spark, str(tmp_path)), corpus_pipeline.pack(spark, docs, str(tmp_path))):
        found = packed.toPandas()
        assert found.groupby("doc_id")["length"].sum().to_dict() == want
        assert found.groupby("sequence")["length"].sum().max() <= 2048


def test_best_fit_takes_the_tightest_sequence_without_conflict():
    # Rooms left after three items: 4, 3, 2. The fourth fits the tightest; the fifth must pass its own cluster.
    assert best_fit([6, 7, 8, 2, 3], [0, 1, 2, 3, 4], [-1, 0, -1, -1, 0], 10, 1) == [0, 1, 2, 2, 0]


def test_quality_learns_from_labels(spark, docs):
    rng = random.Random(8)
    junk = [(100 + i, "$$ ## " * rng.randrange(20, 90), "b", "x", "y") for i in range(40)]
    both = docs.where("doc_id < 40").union(spark.createDataFrame(junk, SCHEMA))
    labels = spark.createDataFrame([(i, int(i < 100)) for i in [*range(20), *range(100, 120)]] + [(3, None)], "doc_id long, quality int")
    found = score_quality(both, labels, path="kept").collect()
    assert len(found) == both.count() and all(r["kept"] == (r["doc_id"] < 100) for r in found)


def test_token_counts_equal_the_library(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = load_tokenizer(f.read())
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, path).collect()}
    assert found == {i: count(t) for i, t, *_ in rows}
    rng = random.Random(3)
    for _ in range(60):
        parts = ["a" * 40, " " * 30, "\n\n", "é1 ", "don't", "<|endoftext|>", "日本", " x", "!?"]
        text = "".join(rng.choice(parts) for _ in range(60))
        assert count_long(tokenizer, text, chunk=50, overlap=7) == count(text), text


@pytest.mark.parametrize("operator", [near_duplicates, dedup_lines, clean_lines, mixing_plan, mix_sources])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_word_counts_stay_right_when_words_are_forgotten():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = load_tokenizer(f.read())
    count = WordCounts(tokenizer, size=3)
    texts = ["", "  ", "a\t b", "a \t", "one two three four", "one five six seven", "two\r\n\n eight one", "\tone\x85 two "]
    for text in texts + texts[::-1]:
        assert count(text) == len(tokenizer.encode(text, add_special_tokens=False)), text
