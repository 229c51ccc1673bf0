"""Align the tokens of two tokenizers over whole texts, and find which ids go together.

Both tokenizers always end a token before a space or line feed that follows a
visible character, and between a letter and a punctuation mark. The text
between two such places is a *piece* whose tokens do not depend on its
surroundings, so each worker encodes and aligns a distinct piece once and looks
it up afterwards.

A very long text is cut into byte ranges that different tasks align. Each
tokenizer may begin a range at the first place that is safe for it alone, so a
token of one side can reach into the next range. That is what the open ends of
``fragments.Fragment`` are for. The fragments are joined as a tree of Spark
jobs, sixteen at a time.
"""

from __future__ import annotations

import gc
import pickle
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import accumulate, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.fragments import Closed, Fragment, Tokens, match
from kontoflow.llm.token_counts import byte_alphabet, byte_spelling, load_tokenizer, lone_words
from kontoflow.session import stored

#: Characters of a range, and texts longer than this are cut into ranges.
RANGE_CHARS = 100_000
#: Results that a worker holds before it passes them on.
RESULT_ROWS = 500
#: Fragments joined by one task.
FANOUT = 16
#: Pieces a worker remembers before it forgets those it no longer meets.
CACHE_PIECES = 150_000
#: Different linked id pairs up to which their counts are broadcast.
BROADCAST_PAIRS = 1_000_000

LETTER, MARK = "[A-Za-zÀ-ÖØ-öø-ÿ]", "[.,;:!?]"
PIECE = re.compile(rf"\s*\S*?{LETTER}(?={MARK})|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
#: Where a byte-level tokenizer surely ends a token, and where both do.
BYTE_EDGE = re.compile(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=\S)(?=[ \n])")
COMMON_EDGE = re.compile(r"(?<=\S)(?=[ \n])")

RESULT = "exact boolean, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
SPACE = "▁"


class PieceAligner:
    """Encodes text with a byte-level and a sentence-piece tokenizer and aligns the tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a = load_tokenizer(definition)
        self.a.encode_special_tokens = True
        self.model_a, self.lone = self.a.model, lone_words(self.a)
        self.b = SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        self.bytes_a = {i: bytes(alphabet.get(c, 0) for c in t) for t, i in self.a.get_vocab().items()}
        spelled = [(i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n|{LETTER}{MARK}", p) for i, p in spelled if not self.b.is_control(i)):
            raise ValueError("the sentence-piece model joins words, so pieces cannot be encoded apart")
        self.bytes_b = {
            i: bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in spelled
        }
        self.space = self.b.piece_to_id(SPACE)
        self.recent: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def encode_a(self, texts: list[str]) -> list[list[int]]:
        found = {t: [k.id for k in self.model_a.tokenize(byte_spelling(t))] for t in filter(self.lone.fullmatch, texts)}
        others = [t for t in texts if t not in found]
        found.update(zip(others, (e.ids for e in self.a.encode_batch_fast(others, add_special_tokens=False))))
        return [found[t] for t in texts]

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        """Tokens of pieces as inside a text.

        The model puts a space in front, which is the piece's own or stays
        apart from it, behind a line feed that never joins other characters.
        """
        found = self.b.encode([t[1:] if t[0] == " " else "\n" + t for t in texts], num_threads=1)
        return [(x or [self.space]) if t[0] == " " else x[2:] for t, x in zip(texts, found)]

    def tokens(self, ids: list[int], spelling: dict[int, bytes], start: int, text: str) -> tuple[bool, Tokens]:
        """Ids with their end bytes, and whether they spell the text."""
        parts = [spelling[i] for i in ids]
        ends = islice(accumulate(map(len, parts), initial=start), 1, None)
        return b"".join(parts) == text.encode(), list(zip(ends, ids))

    def _align(self, piece: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes] | None:
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(parts_a) == b"".join(parts_b) == piece.encode():
            return None
        return match(a, list(accumulate(map(len, parts_a))), b, list(accumulate(map(len, parts_b))))

    def align(self, text: str) -> Closed | None:
        """All pieces of a text together; None if the tokens of either side do not spell it."""
        pieces = PIECE.findall(text)
        if not pieces:
            return Closed()
        if len(self.recent) > CACHE_PIECES:
            self.recent, self.older = {}, self.recent
        missing = set(pieces).difference(self.recent)
        new = [p for p in missing if p not in self.older]
        self.recent.update((p, self.older[p]) for p in missing if p in self.older)
        self.recent.update(zip(new, map(self._align, new, self.encode_a(new), self.encode_b(new))))
        found = [*map(self.recent.__getitem__, pieces)]
        if None in found:
            return None
        n_a, n_b, n_groups, groups, links = zip(*found)
        return Closed(sum(n_a), sum(n_b), sum(n_groups), [";".join(groups)], b"".join(links))


@lru_cache(maxsize=2)
def load_aligner(definition: str, model: bytes) -> PieceAligner:
    return PieceAligner(definition, model)


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which is slow among many small objects.

    For work that makes no cycles: its objects are freed as usual.
    """
    active = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if active:
            gc.enable()


def _result(found: Closed | None) -> tuple:
    if found is None or not found.n_a:
        return found is not None, 0, 0, 0, "", [], []
    pairs, times = np.unique(np.frombuffer(found.links, np.int64), return_counts=True)
    return True, found.n_a, found.n_b, found.n_groups, ";".join(found.groups), pairs, times


def _frame(rows: list[tuple], index: pd.Index) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")], index=index)


def cut_ranges(text: str, size: int) -> Iterator[tuple[int, bool, str, str, str, str]]:
    """Ranges of a text, of about ``size`` characters each.

    A range is its first byte, whether a common end lies in it, then the text
    up to there (tokenizer A only), the text that both close in it, and what A
    and B begin behind that. Over all ranges, each tokenizer gets the whole
    text once.
    """
    a = b = at = 0
    while a < len(text):
        goal = a + size
        next_a, next_b = (
            found.start() if goal < len(text) and (found := edge.search(text, goal)) else len(text)
            for edge in (BYTE_EDGE, COMMON_EDGE)
        )
        if b >= next_a:
            yield at, False, text[a:next_a], "", "", ""
        else:
            inner = COMMON_EDGE.finditer(text, b + 1, next_a + 1) if next_a < next_b else ()
            last = max((m.start() for m in inner), default=b if next_a < next_b else next_a)
            yield at, True, text[a:b], text[b:last], text[last:next_a], text[last:next_b]
        at += len(text[a:next_a].encode())
        a, b = next_a, max(b, next_b)


def align_range(aligner: PieceAligner, at: int, common: bool, lead: str, both: str, end_a: str, end_b: str) -> tuple[bool, Fragment]:
    """The fragment of one range, and whether its tokens spell its text."""

    def side(encode, spelling, text: str, start: int) -> tuple[bool, Tokens]:
        return aligner.tokens(encode([text])[0], spelling, start, text) if text else (True, [])

    exact, first = side(aligner.encode_a, aligner.bytes_a, lead, at)
    found = Fragment(tail=(first, []))
    if common:
        closed = aligner.align(both)
        stop = at + len((lead + both).encode())
        same_a, last_a = side(aligner.encode_a, aligner.bytes_a, end_a, stop)
        same_b, last_b = side(aligner.encode_b, aligner.bytes_b, end_b, stop)
        exact = exact and closed is not None and same_a and same_b
        found += Fragment(([], []), closed or Closed(), (last_a, last_b))
    return exact, found


def _align_long(docs: DataFrame, aligner) -> DataFrame:
    """Alignment of very long texts, whose ranges are spread over the tasks of the cluster."""
    kind = docs.schema["doc"].dataType.simpleString()

    def ranges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["text", "doc", "k", "at", "common", "lead", "both", "end_a", "end_b"]
        for part in parts:
            for row, doc, text in part.itertuples(index=False, name=None):
                found = [(row, doc, k, *r) for k, r in enumerate(cut_ranges(" " + text, RANGE_CHARS))]
                yield pd.DataFrame(found, columns=names).astype({"doc": object})

    def fragments(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            own = part[["text", "doc", "k"]]
            found = [pickle.dumps(align_range(aligner(), *r)) for r in part.iloc[:, 3:].itertuples(index=False, name=None)]
            yield own.assign(fragment=found)

    def join(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("k")
        exact, found = zip(*map(pickle.loads, part["fragment"]))
        joined = pickle.dumps((all(exact), reduce(Fragment.__add__, found)))
        return part.iloc[:1].assign(k=part["k"].iloc[0] // FANOUT, fragment=[joined])

    def results(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [_result(f.whole() if exact else None) for exact, f in map(pickle.loads, part["fragment"])]
            yield pd.concat([part[["doc"]], _frame(found, part.index)], axis=1)

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc", "text")
    cut = texts.mapInPandas(
        ranges, f"text long, doc {kind}, k long, at long, common boolean, lead string, both string, end_a string, end_b string"
    )
    schema = f"text long, doc {kind}, k long, fragment binary"
    found = stored(cut.repartition("text", "k").mapInPandas(fragments, schema), "fragments")
    most = found.agg(F.max("k")).first()[0] or 0
    while most > 0:
        found = stored(found.groupBy("text", F.floor(F.col("k") / FANOUT)).applyInPandas(join, schema), "fragments")
        most //= FANOUT
    return found.mapInPandas(results, f"doc {kind}, {RESULT}")


def align_tokens(docs: DataFrame, tokenizer_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a space and each text under two tokenizers, A and B.

    ``tokenizer_file`` is a byte-level tokenizer (``.json``, A), ``piece_file``
    a sentence-piece model (B); both are read where the job starts. Special
    strings in texts are plain text. One row per row of ``docs``:

    * the document id and ``row``, a number of its own;
    * ``exact``: both token sequences spell the text. If not, or if the text is
      null or empty, there are no tokens: the numbers are 0, ``groups`` is '';
    * ``n_a``, ``n_b`` tokens; ``n_groups`` and ``groups`` between common token
      ends, as ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``: ids whose tokens share bytes, as ``a << 32 | b``, and
      ``times``, how often they do.

    The table is stored. Repeated rows are aligned alike; an empty table stays
    empty.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        files = context.broadcast((f.read(), g.read()))
    aligner = lambda: load_aligner(*files.value)

    def align(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in parts:
            for k in range(0, len(batch), RESULT_ROWS):
                part = batch.iloc[k : k + RESULT_ROWS]
                with no_cycle_search():
                    found = [_result(aligner().align(" " + t if t else "")) for t in part["text"]]
                yield pd.concat([part[["doc"]], _frame(found, part.index)], axis=1)

    rows = docs.select(F.col(doc_id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    is_long = F.length("text") > RANGE_CHARS
    kind = docs.schema[doc_id].dataType.simpleString()
    short = rows.where(~is_long).mapInPandas(align, f"doc {kind}, {RESULT}")
    aligned = short.union(_align_long(rows.where(is_long), aligner))
    return stored(aligned.withColumnRenamed("doc", doc_id).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all texts: ``pair``, ``count``, and whether it is its B id's ``best``."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    best = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.join(best, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add to each aligned text how its links rank among those of all texts.

    ``n_links`` counts them, ``n_best`` those whose id pair is the most
    frequent one of its B id (ties included), and ``count_sum`` adds up the
    counts of their pairs. A text without tokens gets zeros.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    scores = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.join(scores, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
