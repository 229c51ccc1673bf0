"""Exact similarity links between embeddings of a label, by cover-tree dual traversal.

Equal vectors collapse into one node with a count. The nodes of a label fall
into cells around sampled centres, and cells into blocks of bounded size. Each
block becomes a cover tree: nested levels whose radii at least halve, every
tree node knowing the true distance of its farthest member. Two blocks, and
two tree nodes within them, are compared only if their centres are no farther
apart than both covering radii and the threshold distance together. What is
pruned that way cannot hold a link, so the pairs found are exact.

A pair of blocks returns one row per linked vector: how many vectors it links
to there, and one neighbour that stands for its local component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.llm.components import connected_components
from kontoflow.session import stored

#: Nodes aimed at per cell, most nodes per block, most sampled centres, most points of a leaf.
CELL, BLOCK, CENTRES, LEAF = 2000, 2048, 256, 32


@dataclass
class Ball:
    """A tree node: the covering radius of its members, its centre, and its children."""

    radius: float
    points: np.ndarray
    centre: np.ndarray
    children: list[Ball] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Ball:
    """Cover tree of unit vectors: children cover their part within half the parent's radius."""
    points = np.arange(len(vectors)) if points is None else points
    distance = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    ball = Ball(float(distance.max()), points, vectors[points[:1]])
    if len(points) <= LEAF or ball.radius < 1e-6:
        return ball
    rest, reach = points, distance
    while len(rest):
        near = reach <= ball.radius / 2
        near[0] = True
        ball.children.append(cover_tree(vectors, rest[near]))
        rest = rest[~near]
        if len(rest):
            reach = np.sqrt((2 - 2 * (vectors[rest] @ vectors[rest[0]])).clip(0))
    ball.centres = np.concatenate([c.centre for c in ball.children])
    ball.radii = np.array([c.radius for c in ball.children])
    return ball


def linked_leaves(a: Ball, b: Ball, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Point sets of the leaf pairs that may hold two points within ``reach``."""
    open_pairs = [(a, b)]
    while open_pairs:
        a, b = open_pairs.pop()
        if not a.children and not b.children:
            yield a.points, b.points
            continue
        left = (a.centres, a.radii, a.children) if a.children else (a.centre, np.array([a.radius]), [a])
        right = (b.centres, b.radii, b.children) if b.children else (b.centre, np.array([b.radius]), [b])
        apart = np.sqrt((2 - 2 * (left[0] @ right[0].T)).clip(0))
        bound = left[1][:, None] + right[1][None, :] + reach + 1e-6
        open_pairs += [(left[2][i], right[2][k]) for i, k in np.argwhere(apart <= bound)]


def _block_links(min_cosine: float):
    reach = float(np.sqrt(2 - 2 * min_cosine))

    def links(part: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a pair, or within one block."""
        part = part.sort_values(["block", "node"], ignore_index=True)
        x = np.frombuffer(b"".join(part["unit"]), np.float64).reshape(len(part), -1)
        copies, first = part["copies"].to_numpy(), part["block"] == part["block"].iloc[0]
        cut = int(first.sum())
        within = part["own"].iloc[0] == part["other"].iloc[0]
        if cut == len(part) and not within:
            return pd.DataFrame({"node": [], "links": [], "peer": []})
        left = cover_tree(x, np.arange(cut))
        right = left if within else cover_tree(x, np.arange(cut, len(part)))
        count, up = np.zeros(len(part), np.int64), list(range(len(part)))

        def top(i: int) -> int:
            while up[i] != i:
                up[i] = up[up[i]]
                i = up[i]
            return i

        for a, b in linked_leaves(left, right, reach):
            near = x[a] @ x[b].T >= min_cosine
            if within:
                near &= a[:, None] != b[None, :]
            if near.any():
                count[a] += near @ copies[b]
                if not within:
                    count[b] += copies[a] @ near
                for i, k in np.argwhere(near):
                    i, k = top(int(a[i])), top(int(b[k]))
                    up[max(i, k)] = min(i, k)
        linked = np.flatnonzero(count)
        node = part["node"].to_numpy()
        return pd.DataFrame({"node": node[linked], "links": count[linked], "peer": node[[top(int(i)) for i in linked]]})

    return links


def unit_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """Every row with its vector at unit length in double precision and a digest of label and values.

    Both are null where the label or vector is null, or the vector is empty,
    zero or holds null or non-finite components.
    """

    def scale(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for name, values in zip(part["_label"], part["_vector"]):
                x = None if name is None or values is None else np.array(values, np.float64)
                top = 0.0 if x is None or not len(x) else np.abs(x).max()
                if not 0 < top < np.inf:  # also false for NaN
                    found.append((None, None, 0))
                    continue
                unit = x / top
                unit /= np.linalg.norm(unit)
                found.append((xxhash.xxh3_128_digest(name.encode() + b"\0" + (x + 0.0).tobytes()), unit.tobytes(), len(x)))
            yield pd.concat(
                [part[["_id", "_label"]], pd.DataFrame(found, columns=["digest", "unit", "width"], index=part.index)], axis=1
            )

    kind = rows.schema[vec_id].dataType.simpleString()
    return rows.select(
        F.col(vec_id).alias("_id"), F.col(label).cast("string").alias("_label"), F.col(vector).alias("_vector")
    ).mapInPandas(scale, f"_id {kind}, _label string, digest binary, unit binary, width int")


def _cells(nodes: DataFrame) -> DataFrame:
    """Each node with its block: near the same sampled centre, same label, bounded size."""
    labels = nodes.select("_label", "width").distinct().count()
    wanted = min(CENTRES, nodes.count() // (CELL * max(1, labels)) + 1)
    sample = nodes.orderBy(F.xxhash64("digest"), "node").select("unit").limit(wanted).collect()
    centres = [np.frombuffer(r["unit"], np.float64) for r in sample]

    @F.pandas_udf("int")
    def nearest(units: pd.Series) -> pd.Series:
        score = lambda x: [float(x @ c) if len(c) == len(x) else -2.0 for c in centres]
        return units.map(lambda u: int(np.argmax(score(np.frombuffer(u, np.float64)))))

    cell = ["_label", "width", "cell"]
    placed = stored(nodes.withColumn("cell", nearest("unit")), "cells")
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    part = F.pmod(F.xxhash64("node"), "blocks")
    return placed.join(blocks, cell).withColumn("block", F.xxhash64(*cell, part))


def _block_pairs(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs of blocks of a label whose covering balls are near enough to hold a link."""
    ball = nodes.groupBy("_label", "width", "block").agg(F.min_by("unit", "node").alias("centre"))

    @F.pandas_udf("double")
    def apart(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(a, b)
        return pd.Series([float(np.linalg.norm(np.frombuffer(x) - np.frombuffer(y))) for x, y in pairs], dtype=float)

    reach = nodes.join(ball.select("block", "centre"), "block").groupBy("block").agg(F.max(apart("unit", "centre")).alias("radius"))
    balls = stored(ball.join(reach, "block"), "blocks")
    other = balls.select("_label", "width", *[F.col(c).alias(f"{c}_2") for c in ("block", "centre", "radius")])
    near = apart("centre", "centre_2") <= F.col("radius") + F.col("radius_2") + float(np.sqrt(2 - 2 * min_cosine)) + 1e-6
    pairs = balls.join(other, ["_label", "width"]).where("block <= block_2").where(near)
    return pairs.select(F.col("block").alias("own"), F.col("block_2").alias("other"))


def embedding_links(
    rows: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = 0.93,
) -> DataFrame:
    """One row per row of ``rows``: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and width are linked if their cosine is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest id reachable; ``kept``
    marks the vector that carries it. Rows without a label or a usable vector
    are linked with nothing.
    """
    vectors = stored(unit_vectors(rows, vec_id, vector, label), "unit-vectors")
    nodes = stored(
        vectors.where("digest is not null")
        .groupBy("digest")
        .agg(
            F.min("_id").alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in ("_label", "width", "unit")],
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    blocks = stored(_cells(nodes).select("_label", "width", "block", "node", "copies", "unit"), "block-members")
    pairs = stored(_block_pairs(blocks, min_cosine), "block-pairs")
    sides = pairs.select("own", "other", F.explode(F.array_distinct(F.array("own", "other"))).alias("block"))
    found = stored(
        sides.join(blocks.drop("_label", "width"), "block")
        .groupBy("own", "other")
        .applyInPandas(_block_links(min_cosine), "node long, links long, peer long"),
        "vector-links",
    )
    component = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = stored(
        nodes.select("digest", "node", "_first", "copies")
        .join(links, "node", "left")
        .join(component, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "node-components",
    )
    smallest = named.groupBy("component").agg(F.min("_first").alias("smallest"))
    label_of = named.join(smallest, "component").select(
        "digest", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component_id = F.coalesce("smallest", "_id")
    return (
        vectors.select("_id", "digest")
        .join(stored(label_of, "component-ids"), "digest", "left")
        .select(
            F.col("_id").alias(vec_id),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component_id.alias("component_id"),
            F.col("_id").eqNullSafe(component_id).alias("kept"),
        )
    )
