"""Mine phrases whose words stand together more often than chance explains.

1. Words are counted per language. A phrase is no more frequent than its
   words, so only frequent words get a number.
2. Every task turns its documents into word numbers and counts the pairs of
   frequent words in counting quotient filters.
3. The filters are cut into parts by quotient, shuffled, and merged part by
   part. The number of parts follows the number of words, so a part stays
   small however large the corpus is, and a phrase that stands everywhere is
   one entry per filter.
4. Longer phrases are counted in the same way where all their pairs are
   frequent. Tasks look pairs up in a bit table of fixed size; a pair that only
   seems frequent there costs an entry, never a wrong count.
5. Frequent phrases are scored against their parts by joins.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.llm.quotient_filter import SCHEMA, SLOTS, Layout, merge, store, tally
from kontoflow.llm.tables import UPPER, ascii_lower
from kontoflow.operators.ranking import add_position
from kontoflow.session import stored

#: Frequent words up to which workers get them as a dictionary; more are joined.
DICTIONARY_WORDS = 500_000
#: Most n-gram entries of a part, and words a task counts before it writes its filters.
PART_ENTRIES, FILTER_WORDS = 2_000_000, 1_000_000
#: Bits of the table of frequent pairs: 16 MB.
PAIR_BITS = 27
#: Distinct words a task counts before it passes them on.
COUNTED_WORDS = 500_000

#: Shares in which a language's candidates are ranked first.
SHARES = 64

PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans((UPPER + "\t" + PIECE_ENDS).encode(), (UPPER.lower() + " " + "\n" * len(PIECE_ENDS)).encode())


def words_and_ends(text: str | None) -> list[bytes]:
    """Words of a text, A-Z folded, with a line feed wherever a piece ends."""
    return [w for w in (text or "").encode().translate(_FOLD).replace(b"\n", b" \n ").split(b" ") if w]


def _count_words(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> pd.DataFrame:
        found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != b"\n"]
        counts.clear()
        return pd.DataFrame(found, columns=["lang", "word", "n"])

    for part in parts:
        for lang, text in zip(part["lang"], part["text"]):
            counts[lang].update(words_and_ends(text))
            if len(counts[lang]) > COUNTED_WORDS:
                yield rows()
    yield rows()


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every ``word`` per ``lang``."""
    counted = docs.select("lang", "text").mapInPandas(_count_words, "lang string, word binary, n long")
    return counted.groupBy("lang", F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Position of word pairs in the bit table."""
    key = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


@dataclass(frozen=True)
class NgramCounter:
    """Counts n-grams of ``low`` to ``high`` words; ``pairs`` is a broadcast bit table of those worth counting."""

    low: int
    high: int
    layout: Layout
    pairs: Broadcast | None = None

    def filters(self, numbers: np.ndarray) -> Iterator[pd.DataFrame]:
        """Filters of all n-grams in a row of word numbers, where zero ends a piece."""
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        slots = self.layout.words
        for start in range(0, len(numbers), FILTER_WORDS):
            block = np.r_[numbers[start : start + FILTER_WORDS + SLOTS - 1], np.zeros(SLOTS, np.int64)]
            pair = (block[:-1] > 0) & (block[1:] > 0)
            if self.pairs is not None:
                slot = pair_slots(block[:-1], block[1:])
                pair &= (self.pairs.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(pair[:FILTER_WORDS])
            keys = []
            for n in range(2, self.high + 1):
                at = at[pair[at + n - 2]]
                if n >= self.low:
                    words = [block[at + k] if k < n else np.zeros(len(at), np.int64) for k in range(slots)]
                    keys.append(self.layout.pack(words))
            high, low = (np.concatenate(half) for half in zip(*keys))
            if len(high):
                yield pd.DataFrame(store(*tally(high, low), self.layout), columns=columns)


def _filters_by_dictionary(docs: DataFrame, words: DataFrame, counter: NgramCounter) -> DataFrame:
    """Filters of the documents, with a short word list sent to every worker."""
    lists: dict[str, dict[bytes, int]] = defaultdict(dict)
    for lang, word, number in words.select("lang", "word", "number").toLocalIterator():
        lists[lang][word.encode()] = number
    shared = docs.sparkSession.sparkContext.broadcast(dict(lists))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for part in parts:
            for lang, text in zip(part["lang"], part["text"]):
                known = shared.value.get(lang)
                if known:
                    waiting.append(np.array([*[known.get(w, 0) for w in words_and_ends(text)], 0], np.int64))
                    size += len(waiting[-1])
                if size >= FILTER_WORDS:
                    yield from counter.filters(np.concatenate(waiting))
                    waiting, size = [], 0
        if waiting:
            yield from counter.filters(np.concatenate(waiting))

    return docs.select("lang", "text").mapInPandas(count, SCHEMA)


def _filters_by_join(docs: DataFrame, words: DataFrame, counter: NgramCounter) -> DataFrame:
    """The same filters for a word list of any length, which meets the texts in a join."""
    marked = F.regexp_replace(ascii_lower(F.col("text")), f"[{PIECE_ENDS}]", " \n ")
    lines = docs.select(F.monotonically_increasing_id().alias("doc"), "lang", marked.alias("text"))
    tokens = F.regexp_extract_all("text", F.lit(r"[^\x20\x09]+"), F.lit(0))
    found = lines.select("doc", "lang", F.posexplode(tokens).alias("at", "word"))
    numbered = found.join(words.select("lang", "word", "number"), ["lang", "word"])
    rows = numbered.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "number"))).alias("found"))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            lines = []
            for at, number in zip(part["at"], part["number"]):
                line = np.zeros(at[-1] + 2, np.int64)
                line[at] = number
                lines.append(line)
            yield from counter.filters(np.concatenate(lines))

    return rows.select("found.at", "found.number").mapInPandas(count, SCHEMA)


def _frequent_numbers(docs: DataFrame, words: DataFrame, counter: NgramCounter, min_count: int) -> DataFrame:
    """``numbers`` and ``f`` of every n-gram found ``min_count`` times or more, stored."""
    by_dictionary = words.count() <= DICTIONARY_WORDS
    filters = (_filters_by_dictionary if by_dictionary else _filters_by_join)(docs, words, counter)
    layout = counter.layout

    def merged(part: pd.DataFrame) -> pd.DataFrame:
        high, low, counts = merge(list(part.itertuples(index=False, name=None)), layout)
        often = counts >= min_count
        return pd.DataFrame({"numbers": pd.Series(list(layout.unpack(high[often], low[often])), dtype=object), "f": counts[often]})

    return stored(filters.groupBy("part").applyInPandas(merged, "numbers array<long>, f long"), "frequent-ngrams")


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """Bit table of the slots that frequent pairs fall into, at most 2^``PAIR_BITS`` bits."""

    @F.pandas_udf("long")
    def slot(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(pair_slots(first.to_numpy(), second.to_numpy()))

    at = pairs.select(slot(F.col("numbers")[0], F.col("numbers")[1]).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1), (F.col("slot") % 8).cast("int"))
    filled = at.groupBy(F.floor(F.col("slot") / 8).alias("byte")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (PAIR_BITS - 3), np.uint8)
    for byte, bits in filled.toLocalIterator():
        table[byte] = bits
    return table


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (words) and ``f`` of every phrase found ``min_count`` times or more.

    ``words`` has the frequent words: ``lang``, ``word``, ``n`` and a
    ``number`` from 1. There may be 33 million of them; with more, mine the
    languages one at a time or raise ``min_count``.
    """
    size = words.agg(F.count(F.lit(1)).alias("words"), F.coalesce(F.sum("n"), F.lit(0)).alias("found")).first()
    bits = max(size["words"].bit_length(), 2)
    if Layout(bits, 0).half > 64:
        raise ValueError(f"{size['words']} frequent words are too many for one run")
    part_bits = lambda entries: (entries // PART_ENTRIES).bit_length()
    found = _frequent_numbers(docs, words, NgramCounter(2, 2, Layout(bits, part_bits(size["found"]), 2)), min_count)
    if max_words > 2:
        often = found.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
        table = docs.sparkSession.sparkContext.broadcast(_pair_table(found))
        layout = Layout(bits, part_bits(often * (max_words - 2)))
        found = found.union(_frequent_numbers(docs, words, NgramCounter(3, max_words, layout, table), min_count))
    # Numbered in a table of its own, so that the key is the same wherever it is read.
    found = stored(found.select(F.monotonically_increasing_id().alias("key"), "numbers", "f"), "frequent-ngrams")
    spelled = (
        found.select("key", "f", F.posexplode("numbers").alias("at", "number"))
        .join(words.select("lang", "word", "number"), "number")
        .groupBy("key", "f", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    )
    return spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), F.size("words").alias("size"), "f")


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase at the cut where its two parts explain it best."""
    parts = phrases.select("lang", "phrase", "f").unionByName(words.select("lang", F.col("word").alias("phrase"), F.col("n").alias("f")))
    part = lambda name, count: parts.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    tokens = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumn("first", _joined(tokens, F.lit(1), F.col("k"))).withColumn(
        "rest", _joined(tokens, F.col("k") + 1, F.col("size") - F.col("k"))
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    exact = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = exact.select("*", (wide("a") * 1000).cast("decimal(19,0)").alias("_a"), wide("n").alias("_n"), (wide("l") * wide("r")).alias("_lr"))
    exact = exact.withColumn("score", F.expr("(_a * _n) div _lr"))
    return exact.groupBy("lang", "phrase", "size", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    ).select("lang", "phrase", "size", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_count: int = 100,
    max_words: int = SLOTS,
    top: int = 2000,
    absorb_percent: int = 100,
) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split into pieces at punctuation and line ends, and pieces into
    words at spaces and tabs; A-Z are folded. A phrase of two to ``max_words``
    words (five at most) that occurs ``a`` >= ``min_count`` times scores
    ``floor(1000 * a * n / (l * r))``, where ``n`` counts the language's words
    and ``l`` and ``r`` the occurrences of its two parts, at the cut that
    scores lowest. A phrase inside a longer one with at least
    ``absorb_percent`` of its occurrences is left out. Ties go to the more
    frequent phrase, then to byte order. A null language is ``und``; null and
    empty texts have no words; repeated rows count as often as they occur; an
    empty table gives no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stored(count_words(rows), "word-counts")
    totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    frequent = add_position(counts.where(F.col("n") >= min_count), ["lang", "word"], "number")
    words = stored(frequent, "frequent-words")
    phrases = stored(frequent_phrases(rows, words, min_count, max_words), "phrases")

    tokens = F.split("phrase", " ")
    spans = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> struct(i, m))))")
    inner = (
        phrases.where("size > 2")
        .select("lang", "f", tokens.alias("tokens"), F.inline(spans).alias("i", "m"))
        .groupBy("lang", _joined(F.col("tokens"), F.col("i"), F.col("m")).alias("phrase"))
        .agg(F.max("f").alias("longer"))
    )
    scored = _scored(phrases, words, totals).join(inner, ["lang", "phrase"], "left")
    candidates = scored.where(F.coalesce(100 * F.col("longer") < absorb_percent * F.col("a"), F.lit(True)))
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each share of a language first, so that its last window sees few rows.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = candidates.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
