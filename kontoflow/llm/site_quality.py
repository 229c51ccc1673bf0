"""Document quality by hierarchical empirical Bayes: the text's evidence and its site's record.

A logistic model over surface measures of the text, trained on labelled
documents, says how likely a document is good by itself. Sites tell more: a
host whose other pages are mostly good is a better bet than one full of junk.
Hosts and the paths within them get beta posteriors. A path is drawn towards
its host and a host towards the whole corpus, the more so the fewer documents
it has; how strongly is estimated from how much hosts and paths really differ.

A document's score combines its own evidence with the posterior of its path,
from which its own share is taken out, so that nothing counts twice. Sites are
summed by grouped aggregation over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontoflow.session import stored


#: Labelled documents to train on; beyond that, those with the smallest hashes.
TRAINING_ROWS = 20_000
MEASURES = ("symbols", "shouting", "capitals", "variety", "word_length", "long_words", "stops", "repeated_lines", "length")
#: Weight of one squared coefficient against the log likelihood of the labels.
RIDGE = 0.01


def text_measures(text: str) -> list[float]:
    """Surface measures of one whole text, each of about unit scale; all 0 without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(MEASURES)
    lines = [line for line in text.split("\n") if line]
    letters = sum(map(len, words))
    return [
        min(2.0, sum(map(text.count, "#*$%&|<>")) / n),
        min(2.0, (text.count("!") + text.count("?")) / n),
        sum(map(str.isupper, words)) / n,
        len(set(words)) / n * min(1.0, n**0.5 / 20),
        min(3.0, letters / n / 10),
        sum(len(w) > 25 for w in words) / n,
        min(2.0, 10 * (text.count(".") + text.count("。")) / n),
        1 - len(set(lines)) / len(lines),
        float(np.log1p(n)) / 10,
    ]


def _with_measures(docs: DataFrame, keys: dict[str, Column], text: str) -> DataFrame:
    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.assign(measures=[text_measures(t) for t in part.pop("_text")])

    rows = docs.select(*[c.alias(k) for k, c in keys.items()], F.coalesce(text, F.lit("")).alias("_text"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("_text").schema)
    return rows.mapInPandas(measure, f"{kinds}, measures array<double>")


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Coefficients, intercept first, of a ridge logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([1e-3, *[RIDGE] * (x.shape[1] - 1)])
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(x @ beta).clip(-30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, x.T @ (y - p) - penalty @ beta)
        beta += step.clip(-5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _strength(groups: DataFrame, mean: Column) -> float:
    """Prior strength, in documents, by the method of moments.

    ``groups`` has the count ``n``, sum ``good`` and sum of squares
    ``squares`` of each group; ``mean`` is what it would be drawn to. Groups
    that differ no more than chance explains give a strong prior.
    """
    rate = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (rate - mean) ** 2).alias("between"),
        F.sum((F.col("squares") - F.col("n") * rate**2) / (F.col("n") - 1)).alias("within"),
        F.sum("n").alias("n"),
        F.avg(mean * (1 - mean)).alias("spread"),
    ).first()
    if not row["n"]:
        return 10.0
    variance = max((row["between"] - row["within"]) / row["n"], 1e-6)
    return float(np.clip(row["spread"] / variance - 1, 1.0, 1e4))


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    path: str = "lang",
    good: str = "quality",
    training_rows: int = TRAINING_ROWS,
    threshold: float = 0.5,
) -> DataFrame:
    """One row per row of ``docs``: id, ``evidence``, ``site_quality``, ``quality`` and ``kept``.

    ``labels`` gives ``good`` (1 or 0, null ignored) for some document ids; at
    most ``training_rows`` of them are used. ``evidence`` is the log odds that
    the text alone adds to the corpus average, ``site_quality`` the posterior
    share of good documents on the path without this one, and ``quality`` the
    probability from both; documents from ``threshold`` on are ``kept``. Null
    hosts and paths are sites like any other. Texts without words are never
    kept. Without labels of both kinds every text is an average one.
    """
    keys = {"_doc": F.col(doc_id), "_host": F.col(host), "_path": F.col(path)}
    rows = stored(_with_measures(docs, keys, text), "text-measures")
    known = labels.where(F.col(good).isNotNull()).groupBy(F.col(doc_id).alias("_doc")).agg(F.max(good).alias("_good"))
    sample = (
        rows.join(known, "_doc")
        .select("measures", "_good", F.xxhash64("_doc").alias("_order"))
        .orderBy("_order", "measures")
        .limit(training_rows)
        .toPandas()
    )
    y = sample["_good"].to_numpy(float)
    if len(set(y)) == 2:
        beta = fit_logistic(np.array(sample["measures"].tolist()), y)
        average = float(np.log(y.mean() / (1 - y.mean())))
    else:
        beta, average = np.zeros(len(MEASURES) + 1), 0.0
    line = F.lit(float(beta[0]))
    for k, b in enumerate(beta[1:]):
        line = line + F.col("measures")[k] * float(b)
    scored = rows.select("_doc", "_host", "_path", (F.col("measures")[len(MEASURES) - 1] > 0).alias("_worded"), line.alias("_line"))
    scored = stored(scored.withColumn("_p", 1 / (1 + F.exp(-F.col("_line")))), "text-scores")

    site = ["_host", "_path"]
    sums = [F.count(F.lit(1)).alias("n"), F.sum("_p").alias("good"), F.sum(F.col("_p") ** 2).alias("squares")]
    paths = stored(scored.groupBy(*site).agg(*sums), "paths")
    hosts = stored(paths.groupBy("_host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")]), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = total["good"] / total["n"] if total["n"] else 0.5
    host_prior = _strength(hosts, F.lit(mean))
    above = hosts.select(F.col("_host").alias("_of"), F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    placed = stored(paths.join(above, F.col("_host").eqNullSafe(F.col("_of"))).drop("_of"), "sites")
    path_prior = _strength(placed, (F.col("host_good") + host_prior * mean) / (F.col("host_n") + host_prior))

    sites = placed.select(F.col("_host").alias("_h"), F.col("_path").alias("_q"), "n", "good", "host_n", "host_good")
    own = F.col("_host").eqNullSafe(F.col("_h")) & F.col("_path").eqNullSafe(F.col("_q"))
    of_host = (F.col("host_good") - F.col("_p") + host_prior * mean) / (F.col("host_n") - 1 + host_prior)
    of_path = (F.col("good") - F.col("_p") + path_prior * of_host) / (F.col("n") - 1 + path_prior)
    evidence = F.col("_line") - average
    return (
        scored.join(sites, own)
        .select("_doc", "_worded", evidence.alias("evidence"), of_path.alias("site_quality"))
        .withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("site_quality"))))))
        .select(
            F.col("_doc").alias(doc_id),
            "evidence",
            "site_quality",
            "quality",
            (F.col("_worded") & (F.col("quality") >= threshold)).alias("kept"),
        )
    )
