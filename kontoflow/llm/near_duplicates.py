"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its word shingles. Each register of its sketch is the
minimum of exponentially distributed hashes, stored on an exponential scale
and truncated to 16 bits; two registers are equal about as often as the sets'
Jaccard similarity. The steps:

1. Equal sets collapse into one node, so exact copies cost one row.
2. Runs of registers form band keys. In each bucket of equal keys, every node
   is paired with one pivot, never with all others. A joint likelihood estimate
   over all registers discards hopeless pairs; the rest is confirmed on the
   full sets.
3. Buckets whose nodes are still in several components are compared exactly
   between those components, in bounded blocks that return only the links
   that join components.

A pair at the threshold of 80% shares none of the 30 bands of 5 registers with
probability 7e-6, and a more similar pair with less.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.components import connected_components
from kontoflow.llm.words import Words, split_words, text_blocks
from kontoflow.session import stored

ROWS, BANDS = 5, 30
#: Base and rate of the registers' exponential scale.
BASE, RATE = 1.001, 20.0
#: Standard errors below the threshold at which an estimate discards a pair.
SLACK = 5.0
#: Members of a bucket that are compared in one task.
BLOCK = 2048
CACHED_WORDS = 1_000_000

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _WordHashes(dict):
    """64-bit hashes of words, computed at first sight."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = h = xxhash.xxh3_64_intdigest(word)
        return h


_WORDS = _WordHashes()


def _runs(ids: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` neighbouring words."""
    h = np.full(len(ids) - size + 1, size, np.uint64)
    for k in range(size):
        h = _mix(h + ids[k : len(ids) - size + 1 + k])
    return h


def _distinct(h: np.ndarray) -> np.ndarray:
    """Sorted distinct values of a non-empty array; on short arrays several times faster than ``np.unique``."""
    h = np.sort(h)
    return h[np.concatenate(([True], h[1:] != h[:-1]))]


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z folded.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    return _distinct(_runs(ids, min(size, len(ids))))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The ``shingle_set`` of each text of a block."""
    bare = [w.strip().lower() for w in words.distinct]
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, bare), np.uint64, len(bare))[words.ids]
    visible = np.fromiter(map(bool, bare), bool, len(bare))[words.ids]
    bounds = np.concatenate(([0], np.cumsum(visible)))[words.bounds].tolist()
    ids = ids[visible]
    runs = _runs(ids, size) if len(ids) >= size else ids
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= size:
            yield _distinct(runs[start : end - size + 1])
        else:
            yield _runs(ids[start:end], end - start) if end > start else np.empty(0, np.uint64)


def least_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each hash function."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        least = np.minimum(least, (_MULTIPLIERS[:, None] * shingles[i : i + 1024]).min(1))
    return least


def registers(least: np.ndarray) -> np.ndarray:
    """SetSketch registers from smallest hashes; those of a union are the element-wise maximum."""
    exponential = -np.log1p(-(least / 2.0**64).clip(2.0**-64, 1 - 2.0**-53)) / RATE
    return np.floor(1 - np.log(exponential) / math.log(BASE)).clip(0, 65535).astype(np.uint16)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers, for each row of registers."""
    key = np.arange(BANDS, dtype=np.uint64)
    for column in np.moveaxis(sketches.reshape(-1, BANDS, ROWS), 2, 0).astype(np.uint64):
        key = _mix(key * np.uint64(65536) + column)
    return key.view(np.int64)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of register rows, given the set sizes.

    The likelihood of how many registers of ``a`` are larger, smaller and equal
    is evaluated on a grid of similarities.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-x.clip(0, 1) * (BASE - 1) / BASE) / math.log(BASE)
    up, down = chance(u - v * j), chance(v - u * j)
    log = lambda p: np.log(p.clip(1e-12, 1))
    best = (larger * log(up) + smaller * log(down) + equal * log(1 - up - down)).argmax(1)
    return j[np.arange(len(j)), best]


def sketch_words(words: Words, shingle_words: int) -> pd.DataFrame:
    """Set size and digest, registers and band keys of each text of a block; nulls where a text has no words."""
    sizes, digests, least = [], [], []
    for shingles in shingle_sets(words, shingle_words):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
        if len(shingles):
            least.append(least_hashes(shingles))
    sketches = registers(np.array(least, np.uint64).reshape(-1, ROWS * BANDS))
    rows = zip(map(bytes, sketches), band_keys(sketches))
    known = [next(rows) if n else (None, None) for n in sizes]
    return pd.DataFrame(
        {"n_shingles": sizes, "digest": digests, "registers": [k[0] for k in known], "bands": [k[1] for k in known]}
    )


#: Spark types of what ``sketch_words`` returns.
SKETCH = "n_shingles long, digest binary, registers binary, bands array<long>"


def sketch_documents(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """One row per document: id, content hash, set size and digest, registers, band keys."""

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for texts in text_blocks(part["_text"]):
                found = sketch_words(split_words(texts), shingle_words).set_index(texts.index)
                yield pd.concat([part.loc[texts.index, ["_doc", "_content"]], found], axis=1)

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(
        F.col(doc_id).alias("_doc"), F.xxhash64(text).alias("_content"), F.col(text).alias("_text")
    ).mapInPandas(sketch, f"_doc {kind}, _content long, {SKETCH}")


def _pivot_pairs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of the buckets of equal band keys, and each member paired with one pivot of its bucket."""
    keys = nodes.select("node", F.explode("bands").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("members"))
    members = stored(keys.join(buckets.where("members > 1"), "key").where("node <> pivot"), "bucket-members")
    return members, members.select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()


def _likely_pairs(candidates: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Those of the ``a``-``b`` candidates whose registers leave the similarity possible."""
    side = lambda end: nodes.select(
        F.col("node").alias(end), F.col("registers").alias(f"{end}_registers"), F.col("n_shingles").alias(f"{end}_size")
    )
    likely = candidates.join(side("a"), "a").join(side("b"), "b").where(_likely(min_percent))
    return stored(likely.select("a", "b"), "likely-pairs")


def likely_groups(sketches: DataFrame, min_percent: int = 80) -> DataFrame:
    """``digest`` and ``group`` of the texts that probably have near copies, from their sketches alone.

    For uses where grouping two unlike texts by mistake does no harm. Nothing
    is confirmed on full texts; texts with equal shingles share a digest.
    """
    first = [F.first(c).alias(c) for c in ("n_shingles", "registers", "bands")]
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(*first)
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    _, pairs = _pivot_pairs(nodes)
    groups = connected_components(_likely_pairs(pairs, nodes, min_percent))
    return nodes.select("digest", "node").join(groups, "node").select("digest", F.col("component").alias("group"))


def _likely(min_percent: int) -> Column:
    """Whether the registers of two nodes leave a similarity of ``min_percent`` possible."""
    share = min_percent / 100
    least = share - SLACK * math.sqrt(share * (1 - share) / (ROWS * BANDS))

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
        rows = lambda x: np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1)
        return pd.Series(estimate_similarity(rows(a), rows(b), size_a.to_numpy(float), size_b.to_numpy(float)) >= least)

    return likely("a_registers", "b_registers", "a_size", "b_size")


def _similar(min_percent: int) -> Column:
    """Exact test of two full shingle sets."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= min_percent * (len(x) + len(y) - common)

        return pd.Series(map(test, a, b), dtype=bool)

    return similar("a_set", "b_set")


def _cross_links(min_percent: int):
    """Links between different components among the members of a bucket block."""

    def links(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates("node")
        component = part["component"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in part["set"]]
        sizes = np.array([len(s) for s in sets])
        minor = np.flatnonzero(component != part["component"].mode()[0])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(minor), len(sets)), np.float32)
        for low in range(0, len(values), 1024):
            a, b = np.searchsorted(column, [low, low + 1024])
            held = np.zeros((len(sets), 1024), np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            common += held[minor] @ held.T
        found = []
        for low in range(0, len(minor), 256):  # a few rows at a time, to keep the matrices small
            some, shared = minor[low : low + 256], common[low : low + 256]
            union = sizes[some][:, None] + sizes[None, :] - shared
            linked = (100 * shared >= min_percent * union) & (component[some][:, None] != component[None, :])
            i, k = np.nonzero(linked)
            found.append(pd.DataFrame({"a": component[some][i], "b": component[k]}).drop_duplicates())
        return pd.concat(found or [pd.DataFrame({"a": [], "b": []}, dtype="int64")])

    return links


def _sets_of(docs: DataFrame, nodes: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """Full shingle sets of some nodes, taken from one document each."""

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t, shingle_words).tobytes())

    texts = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("_content"))
    found = texts.join(nodes, same).select("node", full_set("_text").alias("set"))
    return stored(found, "shingle-sets")


def _exact_links(candidates: DataFrame, nodes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of the ``a``-``b`` candidates that are similar enough."""
    side = lambda end: sets.select(F.col("node").alias(end), F.col("set").alias(f"{end}_set"))
    pairs = _likely_pairs(candidates, nodes, min_percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_similar(min_percent)).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets share at least ``min_percent``
    of their union. ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks the document that carries it. Null, empty and blank
    texts have no shingles and are linked with nothing. Repeated rows share a
    component. A null id counts only where its whole component has none.
    """
    sketches = stored(sketch_documents(docs, doc_id, text, shingle_words), "sketches")
    nodes = stored(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min_by(F.struct("_doc", "_content"), F.struct(F.col("_doc").isNull(), "_doc", "_content")).alias("_first"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
            F.first("bands").alias("bands"),
        )
        .select("digest", "_first.*", "n_shingles", "registers", "bands", F.monotonically_increasing_id().alias("node")),
        "distinct-sets",
    )
    members, pairs = _pivot_pairs(nodes)
    involved = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets_of(docs, nodes.join(involved, "node", "left_semi"), doc_id, text, shingle_words)
    links = stored(_exact_links(pairs, nodes, sets, min_percent), "pivot-links")
    first = connected_components(links)

    placed = stored(
        members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node")), "placed-members"
    )
    split = (
        placed.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low <> high")
        .select("key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = placed.join(split, "key").select("key", "node", "component", block.alias("own"), other.alias("other"))
    bridges = (
        blocks.join(sets, "node")
        .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("k"), "node", "component", "set")
        .groupBy("key", "i", "k")
        .applyInPandas(_cross_links(min_percent), "a long, b long")
    )
    second = connected_components(bridges)
    joined = second.select(F.col("node").alias("component"), F.col("component").alias("final"))
    of_node = first.join(joined, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    lone = joined.join(first, "component", "left_anti").select(F.col("component").alias("node"), F.col("final").alias("component"))
    named = nodes.select("digest", "node", "_doc").join(of_node.union(lone), "node", "left")
    named = stored(named.select("digest", "_doc", F.coalesce("component", "node").alias("component")), "node-components")
    smallest = named.groupBy("component").agg(F.min("_doc").alias("smallest"))
    label = stored(named.join(smallest, "component").select("digest", "smallest"), "component-ids")
    return (
        sketches.select("_doc", "n_shingles", "digest")
        .join(label, "digest", "left")
        .select(
            F.col("_doc").alias(doc_id),
            "n_shingles",
            F.coalesce("smallest", "_doc").alias("component_id"),
            F.col("_doc").eqNullSafe(F.coalesce("smallest", "_doc")).alias("kept"),
        )
    )


def row_identity(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells rows apart where ids repeat; equal rows share it, and it sorts by id with null last."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"))


def near_duplicate_rows(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """``near_duplicates`` by row instead of by id, one row per distinct ``row_identity``.

    Columns: ``row``, ``n_shingles``, ``component`` (the smallest ``row`` of
    its group), ``kept``, which is true for one ``row`` of each group, and
    ``rows``, how often the row occurs.
    """
    named = docs.select(row_identity(doc_id, text).alias("row"), F.col(text).alias("text"))
    found = near_duplicates(named, "row", "text", shingle_words, min_percent)
    named = found.withColumnRenamed("component_id", "component")
    return named.groupBy("row", "n_shingles", "component", "kept").agg(F.count(F.lit(1)).alias("rows"))
