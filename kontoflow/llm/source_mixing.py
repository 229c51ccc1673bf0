"""Mix sources to target weights by balanced sampling with the cube method.

A source whose target is 2.3 times its size gives every document twice and a
third copy with probability 0.3. Which documents get the extra copy is decided
by the cube method: probabilities move along the null space of two
constraints, the totals of words and of documents, until each is 0 or 1. A
step moves three documents at a time and settles at least one of them, so both
totals stay exact while all but two documents of a block are settled.

Blocks of a source move independently. What they leave open goes into the next
round's blocks, until a source fits one block. Its last few documents are the
landing problem: every rounding of them is tried, and the one nearest to both
totals wins. No task ever holds more than a block, however large a source is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.tables import word_count
from kontoflow.operators.ranking import add_position
from kontoflow.session import stored

#: Documents that one task balances at a time.
BLOCK = 2000
#: Open documents left for the landing problem; all 2**LANDING roundings are tried.
LANDING = 12
#: What a document too many weighs in the landing problem, in mean document sizes.
DOCUMENT_WEIGHT = 0.05
EDGE = 1e-9


def flight(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle all but two of the fractional ``share`` values, keeping ``sum(share)`` and ``sum(size * share)``."""
    size, share = size.tolist(), share.tolist()
    luck = iter(rng.random(len(size) + 1).tolist())
    moving: list[int] = []
    for i, p in enumerate(share):
        if not EDGE < p < 1 - EDGE:
            share[i] = float(round(p))
            continue
        moving.append(i)
        if len(moving) < 3:
            continue
        a, b, c = moving
        way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        steps = list(zip(moving, way))
        ahead = min((1 - share[k] if w > 0 else share[k]) / abs(w) for k, w in steps if w)
        back = min((share[k] if w > 0 else 1 - share[k]) / abs(w) for k, w in steps if w)
        step = ahead if next(luck) * (ahead + back) < back else -back
        for k, w in steps:
            moved = share[k] + step * w
            share[k] = moved if EDGE < moved < 1 - EDGE else float(round(moved))
        moving = [k for k in moving if 0 < share[k] < 1]
    return np.array(share)


def land(size: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle every fractional share; both totals end as near as the last few documents allow."""
    share = share.copy()
    fractional = rng.permutation(np.flatnonzero((share > EDGE) & (share < 1 - EDGE)))
    flying = fractional[LANDING:]
    share[flying] = flight(size[flying], share[flying], rng)
    last = np.concatenate([fractional[:LANDING], flying[(share[flying] > 0) & (share[flying] < 1)]])
    choices = (np.arange(2 ** len(last))[:, None] >> np.arange(len(last))) & 1
    off_words = np.abs(choices @ size[last] - share[last] @ size[last])
    off_documents = np.abs(choices.sum(1) - share[last].sum())
    weight = DOCUMENT_WEIGHT * max(1.0, float(size[last].mean())) if len(last) else 0.0
    share[last] = choices[(off_words + weight * off_documents).argmin()]
    return share.round()


def _settle(seed: int):
    def settle(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_key", "size"], ignore_index=True)
        rng = np.random.default_rng([seed, int(part["block"].iloc[0])])
        size = (part["size"] * part["rows"]).to_numpy(float)
        move = land if part["blocks"].iloc[0] == 1 else flight
        return part.assign(share=move(size, part["share"].to_numpy(float), rng)).drop(columns=["block", "blocks"])

    return settle


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to rows of ``source_size`` and ``weight``.

    Targets are in proportion to the weights and add up to all sizes. None
    exceeds ``max_repeats`` times its source's size; what it would have had
    beyond that goes to the others by weight, again and again until all fit.
    """
    most = F.col("source_size") * max_repeats
    total, level, before = 0, 0.0, None
    while level != before:
        full = most <= F.lit(level) * F.col("weight")
        known = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(full, most)), F.lit(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        total = known["total"] or 0
        before, level = level, (total - known["full"]) / known["weight"] if known["weight"] else level
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))


def mixing_plan(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weight: Column | None = None,
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document, one row per distinct document.

    Sources are numbered in ``position`` from 1 by code point, null last;
    ``weight`` is a column over it and ``source``, by default 1, 2, 3,
    repeating. Columns: ``_doc`` and ``_content`` (identity of the row, the
    latter a hash of its text), ``source``, ``size`` in words, ``rows`` (equal
    rows, which are taken alike), ``copies``, ``source_size`` and ``target``.
    The same rows and seed give the same plan. Texts without words have size
    0; an empty table gives an empty plan.
    """
    weight = (F.col("position") - 1) % 3 + 1 if weight is None else weight
    units = stored(
        docs.select(
            F.col(doc_id).alias("_doc"),
            F.xxhash64(text).alias("_content"),
            F.col(source).alias("source"),
            word_count(F.col(text)).alias("size"),
        )
        .groupBy("_doc", "_content", "source")
        .agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("rows")),
        "document-sizes",
    )
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    placed = add_position(sizes, [F.col("source").asc_nulls_last()]).withColumn("weight", weight.cast("double"))
    sources = stored(source_targets(stored(placed, "sources"), max_repeats), "source-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    ratios = sources.select(F.col("source").alias("_of"), ratio.alias("ratio"))
    moving = units.join(ratios, F.col("source").eqNullSafe(F.col("_of"))).select(
        *units.columns,
        F.xxhash64("_doc", "_content").alias("_key"),
        F.floor("ratio").alias("whole"),
        (F.col("ratio") - F.floor("ratio")).alias("share"),
    )
    settled: list[DataFrame] = []
    while not settled or not moving.isEmpty():
        blocks = stored(
            moving.groupBy(F.col("source").alias("_of")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")), "blocks"
        )
        dealt = moving.join(blocks, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("_key", F.lit(len(settled))), "blocks"))
        done = stored(
            dealt.groupBy("source", "block").applyInPandas(_settle(seed + len(settled)), moving.schema), "settled-shares"
        )
        whole = F.col("share").isin(0.0, 1.0)
        settled.append(done.where(whole))
        moving = done.where(~whole)
    plan = settled[0]
    for more in settled[1:]:
        plan = plan.union(more)
    totals = sources.select(F.col("source").alias("_of"), "source_size", "target")
    return plan.join(totals, F.col("source").eqNullSafe(F.col("_of"))).select(
        *units.columns, (F.col("whole") + F.col("share")).cast("long").alias("copies"), "source_size", "target"
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mixing_plan`` takes it, in the same columns."""
    plan = mixing_plan(docs, doc_id, source, text, **options).where("copies > 0")
    taken = plan.select("_doc", "_content", F.col("source").alias("_source"), "copies")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
        F.col(doc_id).alias("_id"),
        F.xxhash64(text).alias("_hash"),
        F.col(source).alias("_from"),
    )
    same = (
        F.col("_id").eqNullSafe(F.col("_doc"))
        & (F.col("_hash") == F.col("_content"))
        & F.col("_from").eqNullSafe(F.col("_source"))
    )
    return rows.join(taken, same).select("_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_row.*")
