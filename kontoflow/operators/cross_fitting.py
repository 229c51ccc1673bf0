"""Predict every example with a model that never saw it, without training one model per fold from scratch.

Naive Bayes is made of sums. They are formed once, per class and bucket, in
total and for each fold. The total minus a fold is the model of all other
folds, so ``k`` models cost little more than one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.operators import naive_bayes as nb
from kontoflow.session import stored


def fold_of(id_col: Column, folds: int, seed: int = 11) -> Column:
    """Fold 0 to ``folds`` - 1 of an id, from the MD5 of 'seed:id'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def cross_predict(examples: DataFrame, num_features: int, folds: int = 5, smoothing: float = 1.0) -> DataFrame:
    """``(id, label, prediction, score, own_score)`` of every example, judged by the other folds.

    ``examples`` has ``id``, ``label``, ``bucket``, ``weight`` (a NULL bucket
    for one without tokens) and ``fold``. ``own_score`` is the score of the
    example's label, NULL if no other fold holds the label. Without examples
    in the other folds there is no model and no row.
    """
    examples = stored(examples, "fold-examples")
    each = range(folds)
    own = lambda k: F.col("fold") == k
    seen = examples.where(F.col("bucket").isNotNull()).groupBy("label", "bucket")
    weights = seen.agg(
        F.sum("weight").alias("w"),
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(own(k), F.col("weight")).otherwise(0.0)).alias(f"w{k}") for k in each],
        *[F.count_if(own(k)).alias(f"n{k}") for k in each],
    )
    labels = examples.select("id", "label", "fold").distinct().groupBy("label")
    docs = labels.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(own(k)).alias(f"n{k}") for k in each])
    weights, docs = stored(weights, "fold-weights"), stored(docs, "fold-classes")

    def judged(k: int) -> DataFrame:
        classes, likelihoods = nb.fit(
            docs.where(f"n > n{k}").select("label", F.expr(f"n - n{k}").alias("n_docs")),
            weights.where(f"n > n{k}").select("label", "bucket", F.expr(f"w - w{k}").alias("w_cb")),
            num_features,
            smoothing,
        )
        rows = examples.where(own(k)).drop("fold")
        # Stored, since a union of unfinished folds would hold the sums of all of them in each task.
        return stored(nb.predict(classes, likelihoods, rows, smoothing, keep=["label"], own_score=True), "fold-predictions")

    return reduce(DataFrame.unionByName, map(judged, each))
