"""The text classifier pipeline: features, split, model, predictions, accuracy.

IDF is fitted on every row of the input table before examples are selected
or split, so income rows, unlabelled rows and test rows all shape the
weights. That is how the classifier has always been defined; it leaks test
statistics into training, and results are only comparable with that order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.text import split_of
from kontoflow.operators import features as fx
from kontoflow.operators import naive_bayes as nb
from kontoflow.session import stored


def featurized_rows(
    df: DataFrame,
    id_col: str,
    text_col: str,
    num_features: int,
    keep: list[str] | tuple[str, ...] = (),
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF rows of every row of ``df`` and the fitted IDF table.

    Returns ``(rows, idf)``: ``rows`` holds ``id``, ``keep``, ``bucket``,
    ``tf`` and ``weight``, with one NULL-bucket row for a row without tokens.
    """
    return fx.fit_and_apply_idf(df, text_col, num_features, [id_col, *keep], keep_empty=True)


def examples_long(rows: DataFrame, id_col: str, label: Column, is_example: Column) -> DataFrame:
    """``(id, label, bucket, weight)`` for the rows selected as examples."""
    return rows.where(is_example).select(
        F.col(id_col).alias("id"), label.alias("label"), "bucket", "weight"
    )


def with_split(df: DataFrame, id_col: str = "id", seed: int = 11, share: float = 0.6) -> DataFrame:
    """Add the reproducible train/test ``split`` of each row."""
    return df.withColumn("split", split_of(F.col(id_col), seed, share))


@dataclass
class FittedRun:
    """A trained model with its test predictions."""

    classes: DataFrame
    likelihoods: DataFrame
    predictions: DataFrame  # id, label, prediction, score
    split: DataFrame  # the examples with their split, stored in the work folder


def fit_and_score(
    examples: DataFrame,
    num_features: int,
    smoothing: float = 1.0,
    seed: int = 11,
    share: float = 0.6,
) -> FittedRun:
    """Train on the training split of ``examples`` and score its test split."""
    return next(fit_and_score_each(examples, num_features, [smoothing], seed, share))


def fit_and_score_each(
    examples: DataFrame, num_features: int, smoothings: Sequence[float], seed: int = 11, share: float = 0.6
) -> Iterator[FittedRun]:
    """``fit_and_score`` for each smoothing strength, from one split and one set of sums."""
    return score_split(with_split(examples, "id", seed, share), num_features, smoothings)


def score_split(examples: DataFrame, num_features: int, smoothings: Sequence[float] = (1.0,)) -> Iterator[FittedRun]:
    """Train on the ``examples`` whose ``split`` is 'train' and score those where it is 'test'."""
    split = stored(examples, "split-examples")
    test = split.where(F.col("split") == "test").drop("split")
    docs, pair_weights = nb.sums(split.where(F.col("split") == "train"))
    for smoothing in smoothings:
        classes, likelihoods = nb.fit(docs, pair_weights, num_features, smoothing)
        predictions = nb.predict(classes, likelihoods, test, smoothing, keep=["label"])
        yield FittedRun(classes, likelihoods, predictions, split)


def save_model(idf: DataFrame, classes: DataFrame, likelihoods: DataFrame, target: str) -> None:
    """Write the tables that score later texts into the new folder ``target``."""
    for name, table in (("idf", idf), ("classes", classes), ("likelihoods", likelihoods)):
        table.write.parquet(f"{target}/{name}")


def accuracy_row(run: FittedRun) -> DataFrame:
    """``(n_examples, n_train, n_test, n_correct, accuracy)`` of one run.

    The example counts come from the run's stored split, so the features are
    not derived a second time.
    """
    n_correct = run.predictions.select(
        F.count_if(F.coalesce(F.col("prediction") == F.col("label"), F.lit(False)))
    ).scalar()
    docs = run.split.select("id", "split").distinct()
    counts = docs.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    return counts.select(
        "n_examples",
        "n_train",
        "n_test",
        n_correct.alias("n_correct"),
        F.try_divide(n_correct.cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )
