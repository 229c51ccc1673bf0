"""Pack documents into training sequences of fixed capacity by constrained best fit.

Documents longer than a sequence are cut; full pieces fill a sequence each.
The remainders are packed from large to small. Open sequences are ordered by
the room they have left, and each carries bitmaps of the sources and duplicate
clusters in it. The search starts at the tightest sequence that fits and goes
on to its successors until one has no conflict: no duplicate of the document,
and not too many documents of its source.

Documents are dealt by hash into groups of bounded size that are packed
independently, so the cost per document is the same at every corpus size. A
group leaves a few sequences partly empty, out of hundreds.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.near_duplicates import SKETCH, likely_groups, sketch_words
from kontoflow.llm.token_counts import load_block_counter
from kontoflow.llm.words import split_words, text_blocks
from kontoflow.session import stored

#: Documents that are packed together.
GROUP = 4096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """Sequence number of each item; items are placed in the given order.

    ``sources`` and ``clusters`` are small numbers, each naming a bit;
    a negative cluster conflicts with nothing.
    """
    room: list[tuple[int, int]] = []
    source_bits: list[list[int]] = []
    cluster_bits: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source_bit, cluster_bit = 1 << source, 1 << cluster if cluster >= 0 else 0
        k = bisect_left(room, (size, -1))
        while k < len(room):
            bin_ = room[k][1]
            if not (cluster_bits[bin_] & cluster_bit or source_bits[bin_][-1] & source_bit):
                break
            k += 1
        if k < len(room):
            left, bin_ = room.pop(k)
        else:
            left, bin_ = capacity, len(cluster_bits)
            cluster_bits.append(0)
            source_bits.append([0] * per_source)
        cluster_bits[bin_] |= cluster_bit
        seen = source_bits[bin_]  # bit s of map n: source s is in the sequence more than n times
        level = next(n for n in range(per_source) if not seen[n] & source_bit)
        seen[level] |= source_bit
        if left > size:
            insort(room, (left - size, bin_))
        placed.append(bin_)
    return placed


def _pack(capacity: int, per_source: int):
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_size", "_key"], ascending=[False, True], ignore_index=True).astype({"_doc": object})
        full, rest = part["_size"] // capacity, part["_size"] % capacity
        cuts = part.loc[part.index.repeat(full), ["_doc"]]
        cuts = cuts.assign(start=cuts.groupby(level=0).cumcount() * capacity, length=capacity, offset=0)
        ends = part.assign(start=full * capacity, length=rest)[rest > 0].sort_values(
            ["length", "_key"], ascending=[False, True]
        )
        shared = ends["_cluster"].where(ends["_cluster"].duplicated(keep=False))
        bins = best_fit(
            ends["length"].tolist(),
            pd.factorize(ends["_source"], use_na_sentinel=False)[0].tolist(),
            pd.factorize(shared)[0].tolist(),
            capacity,
            per_source,
        )
        ends = ends.assign(sequence=bins)
        ends["offset"] = ends.groupby("sequence")["length"].cumsum() - ends["length"]
        cuts["sequence"] = range(len(set(bins)), len(set(bins)) + len(cuts))
        found = pd.concat([ends, cuts])[["_doc", "sequence", "offset", "start", "length"]]
        found["sequence"] += int(part["_group"].iloc[0]) << 32
        return found

    return pack


def pack_sequences(
    docs: DataFrame,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
    cluster: Column | None = None,
    capacity: int = 2048,
    per_source: int = 4,
) -> DataFrame:
    """Where each piece of each document goes, one row per piece.

    ``size`` counts what ``capacity`` limits, such as words or tokens.
    Documents of equal ``cluster`` never share a sequence, nor do more than
    ``per_source`` documents of one source (null is a source; a null cluster
    conflicts with nothing). Columns: the document id, ``sequence``,
    ``offset`` of the piece in it, ``start`` of the piece in the document, and
    ``length``. A document of null or zero size gets one row with a null
    ``sequence``. Repeated rows are packed as often as they occur; without a
    ``cluster`` only they can meet in a sequence.
    """
    items = stored(
        docs.select(
            F.col(doc_id).alias("_doc"),
            F.coalesce(size.cast("long"), F.lit(0).cast("long")).alias("_size"),
            F.xxhash64(source).alias("_source"),
            (F.lit(None) if cluster is None else F.when(cluster.isNotNull(), F.xxhash64(cluster))).cast("long").alias("_cluster"),
        ),
        "items",
    )
    groups = items.count() // GROUP + 1
    key = F.xxhash64("_doc", "_size", "_source", "_cluster")
    dealt = items.where("_size > 0").select(
        "_doc", "_size", "_source", F.col("_cluster").cast("string"), key.alias("_key"), F.pmod(key, F.lit(groups)).alias("_group")
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    packed = dealt.groupBy("_group").applyInPandas(
        _pack(capacity, per_source), f"_doc {kind}, sequence long, offset long, start long, length long"
    )
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    empty = items.where("_size = 0").select(
        F.col("_doc").alias(doc_id), none.alias("sequence"), none.alias("offset"), zero.alias("start"), zero.alias("length")
    )
    return packed.withColumnRenamed("_doc", doc_id).union(empty)


def pack_texts(
    docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", source: str = "source", text: str = "text", capacity: int = 2048
) -> DataFrame:
    """``pack_sequences`` by tokens, with near copies kept apart.

    Tokens and sketches come from one pass over the texts. Texts whose sketches
    say that they may share 80% of their five-word shingles are near copies;
    a pair that only seems so merely cannot share a sequence. Texts without
    words are copies if equal. Null and empty texts have no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = load_block_counter(definition.value)
        for part in parts:
            for texts in text_blocks(part["text"]):
                words = split_words(texts)
                found = sketch_words(words, 5).assign(size=count(texts, words)).set_index(texts.index)
                yield pd.concat([part.loc[texts.index, ["doc", "source", "content"]], found], axis=1)

    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc"), F.xxhash64(source).alias("source"), F.xxhash64(body).alias("content"), body.alias("text")
    )
    kind = docs.schema[doc_id].dataType.simpleString()
    measured = stored(rows.mapInPandas(measure, f"doc {kind}, source long, content long, size long, {SKETCH}"), "measured-texts")
    sized = measured.select(F.col("doc").alias(doc_id), F.col("source").alias("_from"), "content", "size", "digest")
    grouped = sized.join(likely_groups(measured), "digest", "left")
    cluster = F.coalesce(F.col("group").cast("string"), F.hex("digest"), F.concat(F.lit("text "), "content"))
    return pack_sequences(grouped, F.col("size"), doc_id, "_from", cluster, capacity)
