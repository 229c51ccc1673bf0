"""Multinomial naive Bayes with additive smoothing, stored and applied as tables.

Training examples arrive in long form ``(id, label, bucket, weight)``; an
example without tokens is one row with a NULL bucket, so it still counts for
its class prior. With ``n`` examples, ``K`` classes, ``n_c`` examples of class
``c``, ``w_cb`` the summed weight of bucket ``b`` in class ``c``, ``W_c`` the
sum of ``w_cb`` and ``V`` the hash width::

    log_prior(c) = ln(n_c + l) - ln(n + K*l)
    log_denom(c) = ln(W_c + V*l)
    theta(c, b)  = ln(w_cb + l) - log_denom(c)     (w_cb = 0 when unseen)

The model is two tables: ``classes(label, n_docs, log_prior, log_denom)``
and ``likelihoods(label, bucket, theta)`` for the pairs seen in training, so
it grows with the data seen rather than with ``K * V``.

A document's score for class ``c`` is a line in its total weight ``W_d`` plus
a sum over the buckets that the class has seen::

    log_prior(c) + (ln l - log_denom(c)) * W_d + sum_b weight * gain(c, b)
    gain(c, b) = ln(w_cb + l) - ln l

For scoring, the gains of a bucket are laid out as one row with a column per
class. A document's words meet those rows in an equi-join on the bucket, and
one aggregation sums the columns of all classes side by side. So the rows
that are moved and held are as many as the words, not words times classes.
More than ``CLASS_COLUMNS`` classes are dealt over blocks of columns. Every
class of every document is scored exactly. Scores are compared after rounding
to nine decimals so that summation order cannot flip a tie; ties go to the
least label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.session import stored

#: Classes scored side by side, a column each.
CLASS_COLUMNS = 48
#: Largest table of gains, in bytes, that is sent to every executor.
BROADCAST_BYTES = 128 << 20

_SCORE_DIGITS = 9


def train(examples: DataFrame, num_features: int, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit the model; returns ``(classes, likelihoods)``.

    ``examples`` has columns ``id``, ``label``, ``bucket``, ``weight``.
    """
    return fit(*sums(examples), num_features, smoothing)


def sums(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored tables ``docs`` and ``pair_weights`` that ``fit`` makes a model of, whatever its smoothing."""
    pair_weights = examples.where(F.col("bucket").isNotNull()).groupBy("label", "bucket").agg(F.sum("weight").alias("w_cb"))
    docs = examples.groupBy("label").agg(F.count_distinct("id").alias("n_docs"))
    return stored(docs, "class-documents"), stored(pair_weights, "class-weights")


def fit(docs: DataFrame, pair_weights: DataFrame, num_features: int, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """The model of summed examples; returns ``(classes, likelihoods)``.

    ``docs`` has ``label`` and ``n_docs``, ``pair_weights`` the summed weight
    ``w_cb`` of each ``label`` and ``bucket``.
    """
    lam = float(smoothing)
    class_weight = pair_weights.groupBy("label").agg(F.sum("w_cb").alias("W_c"))
    # The per-class table is as small as the class list; writing it to the
    # shared work folder lets the scalar totals below read it, not recompute it.
    per_class = stored(docs.join(class_weight, "label", "left").fillna(0.0, subset=["W_c"]), "class-totals")
    totals = per_class.agg(F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("k")).first()
    n_total, n_classes = totals["n"], totals["k"]
    # Stored tables have a known size: joining a short class list is a broadcast.
    classes = stored(per_class.select(
        "label",
        "n_docs",
        (F.log(F.col("n_docs") + F.lit(lam)) - F.log(n_total + n_classes * F.lit(lam))).alias("log_prior"),
        F.log(F.col("W_c") + F.lit(float(num_features) * lam)).alias("log_denom"),
    ), "classes")
    likelihoods = pair_weights.join(classes.select("label", "log_denom"), "label").select(
        "label",
        "bucket",
        (F.log(F.col("w_cb") + F.lit(lam)) - F.col("log_denom")).alias("theta"),
    )
    return classes, stored(likelihoods, "likelihoods")


def model_rows(classes: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """The model as one table: a row per class and seen bucket, NULL bucket if none."""
    return classes.join(likelihoods, "label", "left").select(
        "label", "bucket", "theta", "log_prior", "log_denom", "n_docs"
    )


def predict(
    classes: DataFrame,
    likelihoods: DataFrame,
    targets: DataFrame,
    smoothing: float = 1.0,
    id_col: str = "id",
    keep: Sequence[str] = (),
    own_score: bool = False,
) -> DataFrame:
    """Best class and its score for every target document.

    ``targets`` has ``id_col``, ``bucket`` and ``weight`` (a NULL bucket for a
    document without tokens) and the columns ``keep``, equal in all rows of a
    document. Returns ``(id, *keep, prediction, score)``. With ``own_score``,
    ``keep`` holds ``label``, and the score of that label is added, NULL if the
    model lacks it.
    """
    log_l = math.log(smoothing)
    keys = [id_col, *keep]
    numbered, n_blocks, width = _numbered(classes)
    gains = _gain_columns(numbered, likelihoods, width, log_l)
    rows = targets.select(*keys, "bucket", "weight", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_block") if n_blocks > 1 else F.lit(0).alias("_block"))
    if gains.count() * width * 8 <= BROADCAST_BYTES:
        met = rows.repartition(id_col).join(F.broadcast(gains), ["bucket", "_block"], "left")
    else:
        # Documents without tokens match nothing; numbers below zero spread them over the tasks.
        spread = F.coalesce("bucket", -1 - F.pmod(F.hash(id_col), F.lit(1000)))
        # Rows of one bucket carry the same gains, which compress well until they are summed.
        met = rows.withColumn("bucket", spread).join(gains, ["bucket", "_block"], "left").repartition(id_col)
    summed = met.groupBy(*keys, "_block").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_w"),
        *[F.coalesce(F.sum(F.col("weight") * F.col(f"g{k}")), F.lit(0.0)).alias(f"s{k}") for k in range(width)],
    )
    lines = numbered.groupBy("_block").agg(
        F.sort_array(F.collect_list(F.struct("_place", "label", "log_prior", "log_denom"))).alias("_lines")
    )

    def scored(line: Column, gain: Column) -> Column:
        score = line["log_prior"] + (F.lit(log_l) - line["log_denom"]) * F.col("_w") + gain
        return F.struct((-F.round(score, _SCORE_DIGITS)).alias("s"), line["label"].alias("label"), score.alias("score"))

    gained = F.slice(F.array(*[f"s{k}" for k in range(width)]), F.lit(1), F.size("_lines"))
    scores = summed.join(F.broadcast(lines), "_block").select(*keys, F.zip_with("_lines", gained, scored).alias("_scores"))
    found = scores.select(*keys, F.array_min("_scores").alias("_best"), *_own(own_score))
    if n_blocks > 1:
        found = found.groupBy(*keys).agg(F.min("_best").alias("_best"), *([F.max("own_score").alias("own_score")] if own_score else []))
    return found.select(
        *keys, F.col("_best.label").alias("prediction"), F.col("_best.score").alias("score"), *(["own_score"] if own_score else [])
    )


def _own(wanted: bool) -> list[Column]:
    own = F.get(F.filter("_scores", lambda c: c["label"] == F.col("label")), F.lit(0))
    return [own["score"].alias("own_score")] if wanted else []


def _numbered(classes: DataFrame) -> tuple[DataFrame, int, int]:
    """The classes with their block and place in it, the number of blocks and the places of the fullest."""
    n_classes = classes.count()
    n_blocks = max(1, math.ceil(2 * n_classes / CLASS_COLUMNS)) if n_classes > CLASS_COLUMNS else 1
    place = F.row_number().over(Window.partitionBy("_block").orderBy("label")) - 1
    blocks = classes.withColumn("_block", F.pmod(F.hash("label"), F.lit(n_blocks)))
    numbered = stored(blocks.select("label", "log_prior", "log_denom", "_block", place.alias("_place")), "class-columns")
    width = n_classes if n_blocks == 1 else numbered.agg(F.max("_place") + 1).first()[0]
    return numbered, n_blocks, max(1, width)


def _gain_columns(numbered: DataFrame, likelihoods: DataFrame, width: int, log_l: float) -> DataFrame:
    """One row per bucket and block with the gains of the block's classes as ``g0``, ``g1`` and so on."""
    gain = F.col("theta") + F.col("log_denom") - F.lit(log_l)
    pairs = likelihoods.join(F.broadcast(numbered), "label").select("bucket", "_block", "_place", gain.alias("gain"))
    columns = [F.sum(F.when(F.col("_place") == k, F.col("gain"))).alias(f"g{k}") for k in range(width)]
    return stored(pairs.repartition("bucket").groupBy("bucket", "_block").agg(*columns), "class-gains")


def evaluate(predictions: DataFrame, label_col: str = "label") -> DataFrame:
    """``(n_test, n_correct, accuracy)``; accuracy is NULL when there are no rows."""
    correct = F.col("prediction") == F.col(label_col)
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.coalesce(correct, F.lit(False))).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")))
