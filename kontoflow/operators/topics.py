"""Sort documents into topics by their words alone."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.text import tokens
from kontoflow.operators.ranking import top_k_per_group
from kontoflow.session import stored

#: Small clusters that are found first and then merged into topics.
FIRST_CLUSTERS = 100
#: Shares of all documents between which a word can tell topics apart. The lower
#: one bounds the vocabulary: 100 times the words of an average document.
WORD_SHARES = (0.01, 0.1)
TELLING_WORDS = 10
SEED = 11


def merge_clusters(centres: np.ndarray, sizes: np.ndarray, n_groups: int) -> list[int]:
    """The group, from 1, of each cluster once the closest have been merged until ``n_groups`` are left.

    The two merged next are those that add least to the squared distances of
    documents from their centre (Ward's criterion).
    """
    centres, sizes = centres.astype(float).copy(), np.maximum(sizes.astype(float), 1.0)
    group = np.arange(len(centres))
    while len(left := np.unique(group)) > n_groups:
        at, weight = centres[left], sizes[left]
        squares = (at**2).sum(axis=1)
        apart = squares[:, None] + squares - 2 * at @ at.T
        added = apart * np.outer(weight, weight) / np.add.outer(weight, weight)
        np.fill_diagonal(added, np.inf)
        a, b = left[list(np.unravel_index(added.argmin(), added.shape))]
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        group[group == b] = a
    return [int(np.searchsorted(left, g)) + 1 for g in group]


def topics(docs: DataFrame, n_topics: int = 20) -> tuple[DataFrame, DataFrame]:
    """The topic of each document, and the most telling words of each topic.

    ``docs`` has ``path`` and ``content``. Documents are clustered by the words
    that neither hardly any nor very many of them hold, weighted by rarity.
    Documents of equal content have equal topics; one without any token has
    none. If no word tells documents apart, all belong to topic 1.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    has_token = F.exists(tokens(F.col("content")), lambda t: t != "")
    worded = stored(docs.select("path", words.alias("words"), has_token.alias("has_token")), "document-words")
    n_docs = worded.select(F.count(F.lit(1))).scalar()
    holders = worded.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(
        holders.withColumn("share", F.col("n") / n_docs).where(F.col("share").between(*WORD_SHARES)).select("word", "share"), "topic-vocabulary"
    )
    known = [r["word"] for r in vocabulary.select("word").orderBy("word").collect()]
    if not known:
        placed = worded.withColumn("topic", F.lit(1))
    else:
        counted = CountVectorizerModel.from_vocabulary(known, "words", "counts").transform(worded)
        weighted = IDF(inputCol="counts", outputCol="weights").fit(counted).transform(counted)
        # Angles need a length: the small last part gives one to documents without any word of the vocabulary.
        directed = VectorAssembler(inputCols=["weights", "rest"], outputCol="features").transform(weighted.withColumn("rest", F.lit(0.01)))
        vectors = stored(directed.drop("counts", "weights", "rest"), "document-vectors")
        model = KMeans(k=FIRST_CLUSTERS, maxIter=10, seed=SEED, distanceMeasure="cosine", predictionCol="cluster").fit(vectors)
        groups = merge_clusters(np.array(model.clusterCenters()), np.array(model.summary.clusterSizes), n_topics)
        placed = model.transform(vectors).withColumn("topic", F.get(F.lit(groups), F.col("cluster")))
    placed = stored(placed.select("path", "words", F.when(F.col("has_token"), F.col("topic")).cast("int").alias("topic")), "document-topics")

    of_topic = placed.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("n_in_topic"))
    held = placed.select("topic", F.explode("words").alias("word")).join(vocabulary, "word").groupBy("topic", "word", "share").agg(F.count(F.lit(1)).alias("n"))
    inside = F.col("n") / F.col("n_in_topic")
    weight = held.join(of_topic, "topic").select("topic", "word", (inside * F.log(inside / F.col("share"))).alias("weight"))
    return placed.select("path", "topic"), top_k_per_group(weight, ["topic"], [F.col("weight").desc(), F.col("word").asc()], TELLING_WORDS)
