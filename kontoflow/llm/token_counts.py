"""Exact token counts of texts of any length, by overlapping chunks.

Short texts go to the tokenizer whole. A huge text is encoded in chunks that
overlap, so memory stays bounded by a chunk. Two neighbouring chunks are
spliced where both start a pre-token at the same character: splitting into
pre-tokens runs left to right and forgets what came before, so from such a
boundary on both chunks see the same pieces, up to the piece that touches the
left chunk's end. If the overlap holds no such boundary (one unbroken run of
letters or spaces), it is widened until one appears or the text ends.

Short texts repeat most of their words, so for byte-level tokenizers each
distinct word is encoded once per worker and its count looked up afterwards.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.words import Words

CHUNK_CHARS = 30_000
OVERLAP_CHARS = 500
#: Pieces a worker process learns before it forgets those it no longer meets.
CACHE_PIECES = 500_000
#: What ``words`` cuts texts at, and letters that surely end a pre-token before a punctuation mark.
WHITE = frozenset(" \t\n\v\f\r")
LETTERS = frozenset(c for c in map(chr, range(256)) if c.isalpha())


def byte_alphabet() -> dict[str, int]:
    """Byte of each character in which byte-level vocabularies spell their tokens.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


_SPELLED = {b: c for c, b in byte_alphabet().items()}


def byte_spelling(text: str) -> str:
    """Text as byte-level vocabularies spell it."""
    return text.encode().decode("latin-1").translate(_SPELLED)


def _starts(encoding, offset: int) -> dict[int, int]:
    """Position in the text of each pre-token start, with the index of its first token.

    ``offset`` is where the encoded chunk begins in the text.
    """
    starts: dict[int, int] = {}
    last = object()
    for k, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word is None or word != last:
            starts.setdefault(begin + offset, k)
        last = word
    return starts


def count_long(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoded in overlapping chunks of about ``chunk`` characters."""
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    total, start, end = 0, 0, min(len(text), chunk)
    left = encode(start, end)
    ours = _starts(left, start)
    skip = 0
    while end < len(text):
        width = overlap
        while True:
            begin, stop = max(start, end - width), min(len(text), end + chunk)
            right = encode(begin, stop)
            theirs = _starts(right, begin)
            # The last two pieces of the left chunk may change with what follows,
            # and so may whatever a special string cut off by its end turns into.
            safe = [p for p in sorted(ours)[:-2] if p <= end - special]
            common = [p for p in safe if p in theirs and p > begin and ours[p] >= skip]
            if common:
                cut = common[-1]
                total += ours[cut] - skip
                start, end, left, ours, skip = begin, stop, right, theirs, theirs[cut]
                break
            if begin == start:
                # Nothing to align on: read the left chunk again, longer.
                end = min(len(text), end + chunk)
                left = encode(start, end)
                ours = _starts(left, start)
                if end == len(text):
                    break
                continue
            width *= 4
    return total + len(left.ids) - skip


class WordCounts:
    """Token counts of words with the white space before them, filled as words appear.

    A byte-level tokenizer always ends a pre-token before a space or line feed
    that follows a visible character, so a text's count is the sum over the
    pieces between such places. When the known pieces grow too many, those not
    met since the last time are forgotten, so common words are encoded once.
    A word of letters is a single pre-token, so it goes straight to the model.
    """

    pieces = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")

    def __init__(self, tokenizer, size: int = CACHE_PIECES) -> None:
        self.tokenizer = tokenizer
        self.model, self.lone = tokenizer.model, lone_words(tokenizer)
        self.size = size
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        return sum(self.each(self.pieces.findall(text)))

    def each(self, parts: list[str]) -> Iterator[int]:
        """The count of each piece."""
        if len(self.recent) > self.size:
            self.recent, self.older = {}, self.recent
        missing = set(parts).difference(self.recent)
        new = list(missing.difference(self.older))
        self.recent.update((p, self.older[p]) for p in missing.difference(new))
        lone = list(filter(self.lone.fullmatch, new))
        others = list(set(new).difference(lone))
        self.recent.update(zip(lone, map(len, map(self.model.tokenize, map(byte_spelling, lone)))))
        self.recent.update(zip(others, map(len, self.tokenizer.encode_batch_fast(others, add_special_tokens=False))))
        return map(self.recent.__getitem__, parts)


class BlockCounts:
    """Token counts of blocks of texts that are split into words already.

    A byte-level tokenizer ends a pre-token between a letter and a punctuation
    mark, so a word is looked up without the marks at its end, and those apart.
    Texts in which words cannot be told apart safely are counted one by one:
    those with other than ASCII white space before ASCII white space, and those
    with a word as long as a chunk.
    """

    def __init__(self, tokenizer) -> None:
        self.one = text_counter(tokenizer)
        self.words = WordCounts(tokenizer) if splits_at_spaces(tokenizer) else None
        special = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values())
        self.marks = "".join(c for c in string.punctuation if c not in special)

    def __call__(self, texts: pd.Series, words: Words) -> np.ndarray:
        if self.words is None:
            return np.fromiter(map(self.one, texts), np.int64, len(texts))
        spelled = [w.decode() for w in words.distinct]
        unsafe = [len(w) > CHUNK_CHARS or w[-1].isspace() and not WHITE.issuperset(w) for w in spelled]
        spelled = ["" if u else w for u, w in zip(unsafe, spelled)]
        stems = [w.rstrip(self.marks) for w in spelled]
        stems = [s if s and s[-1] in LETTERS else w for s, w in zip(stems, spelled)]
        marks = [w[len(s) :] for s, w in zip(stems, spelled)]
        counts = np.fromiter(self.words.each(stems), np.int64, len(stems))
        counts += np.fromiter(self.words.each(marks), np.int64, len(marks))
        total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values[words.ids])))[words.bounds])
        found = total(counts)
        for k in np.flatnonzero(total(np.array(unsafe, np.int64))):
            found[k] = self.one(texts.iloc[k])
        return found


def splits_at_spaces(tokenizer) -> bool:
    """Whether a tokenizer surely ends a pre-token before white space that follows a visible character."""
    parts = json.loads(tokenizer.to_str())
    splitter = parts["pre_tokenizer"] or {}
    return bool(
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex")
        and not splitter.get("add_prefix_space")
        and not parts["normalizer"]
        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    )


def lone_words(tokenizer) -> re.Pattern:
    """What matches a text that is surely one pre-token, so that the tokenizer's model alone can encode it."""
    added = any(t.content.isalpha() for t in tokenizer.get_added_tokens_decoder().values())  # may lie within a word
    return re.compile("(?!)" if added or not splits_at_spaces(tokenizer) else f" ?[{''.join(sorted(LETTERS))}]+")


def text_counter(tokenizer) -> Callable[[str], int]:
    """A function that counts the tokens of one text of any length."""
    short = WordCounts(tokenizer) if splits_at_spaces(tokenizer) else lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    return lambda text: count_long(tokenizer, text) if len(text) > CHUNK_CHARS else short(text)


@lru_cache(maxsize=4)
def load_tokenizer(definition: str):
    """The tokenizer of a JSON definition, without truncation or padding, once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def load_counter(definition: str) -> Callable[[str], int]:
    """The text counter of a JSON definition, with the words it has seen so far."""
    return text_counter(load_tokenizer(definition))


@lru_cache(maxsize=4)
def load_block_counter(definition: str) -> BlockCounts:
    """The block counter of a JSON definition, with the words it has seen so far."""
    return BlockCounts(load_tokenizer(definition))


def default_tokenizer() -> str:
    """Path of the 50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counter(docs: DataFrame, tokenizer_file: str) -> Callable:
    """A column function that counts tokens with the tokenizer of a local JSON file.

    The definition travels to the executors with the job, so the file need
    only exist where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_text = load_counter(definition.value)
        for part in parts:
            yield pd.Series(map(count_text, part), index=part.index, dtype="int64")

    return count


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 1024
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``) to each row.

    Columns of these names are replaced. A null or empty text has no tokens;
    special strings inside texts are tokens of their own, as the library does
    by default. Repeated rows are counted alike; an empty table stays empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    count = token_counter(docs, tokenizer_file)
    return (
        docs.withColumn("n_bytes", F.octet_length(body).cast("long"))
        .withColumn("n_tokens", count(body))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
