"""Document-corpus jobs over ``corpus_files`` and ``corpus_dirs`` of a folder.

``corpus_files`` holds one row per file of a corpus laid out as
``<root>/<class>/<file>`` (path as a file URI, content as text) and
``corpus_dirs`` the listing of the root. The jobs label documents by their
directory, compute term statistics and hashed TF-IDF features, and learn
document classes with naive Bayes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontoflow.functions.text import tokens
from kontoflow.operators import classifier as clf
from kontoflow.operators import corpus as cp
from kontoflow.operators import features as fx
from kontoflow.operators import naive_bayes as nb
from kontoflow.operators import threads
from kontoflow.operators.labels import directory_codes
from kontoflow.operators.search import build_index, search
from kontoflow.operators.set_similarity import similar_sets
from kontoflow.operators.topics import topics
from kontoflow.session import fresh_folder, read_spread, read_table, stored
from kontoflow.sources.corpus_tree import scan_corpus

#: The corpus root that the file URIs of the corpus tables start with.
CORPUS_ROOT = "file:/srv/corpus"
#: Hash width of the document classifier's features.
DOCUMENT_WIDTH = 10_000_000
#: Searches whose words carry accents, signs and digits, as a look at what the index finds.
SAMPLE_SEARCHES = ("Zürich-Nord Café", "c++ x86_64", "naïve Ökonomie", "e-mail co-op 1999", "größe")
SPLIT_SEED = 11
TRAIN_SHARE = 0.6


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_spread(spark, folder, "corpus_files")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return cp.with_directory_labels(_files(spark, folder), CORPUS_ROOT)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case whitespace tokens of every corpus file."""
    return fx.tokenized(_files(spark, folder), "path", "content")


def join_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's tokens joined by ',' with nothing escaped."""
    words = tokens(F.col("content"))
    return _files(spark, folder).select(
        "path", F.array_join(words, ",").alias("joined"), F.size(words).cast("int").alias("n_tokens")
    )


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first five files by path with their joined tokens.

    The limit is the feature; Spark takes the top five per task and merges
    only those, and the numbering window sees five rows.
    """
    words = tokens(F.col("content"))
    first = _files(spark, folder).orderBy("path").limit(5).select(
        "path", F.array_join(words, ",").alias("joined"), F.size(words).cast("int").alias("n_tokens")
    )
    return first.select(
        F.row_number().over(Window.orderBy("path")).cast("int").alias("position"), "path", "joined", "n_tokens"
    )


def hashed_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bucket, tf)`` at 10,000,000 buckets."""
    return fx.term_frequencies(_files(spark, folder), "content", DOCUMENT_WIDTH, ["path"])


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    """IDF per bucket over every file of the corpus, stray and empty files included."""
    files = _files(spark, folder)
    tf = fx.term_frequencies(files, "content", DOCUMENT_WIDTH, ["path"])
    return fx.fit_idf(tf, files)


def apply_idf(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weight of every file and bucket."""
    return fx.featurize(_files(spark, folder), "path", "content", DOCUMENT_WIDTH)


def term_document_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and occurrence count of every distinct token."""
    return cp.term_document_frequencies(_files(spark, folder), "path", "content")


def top_terms_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms found in the most documents of each class."""
    return cp.top_terms_per_class(_labelled(spark, folder))


def document_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: documents, empty files, token and byte lengths."""
    return cp.document_length_stats(_labelled(spark, folder))


def label_from_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Class directory and file name of every corpus path."""
    return _labelled(spark, folder).select("path", "class", "name")


def encode_directory_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric class codes of the corpus directories by the directory-code formula."""
    return directory_codes(read_table(spark, folder, "corpus_dirs"))


def corpus_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Files, empty files, bytes and share per class, stray files apart."""
    return cp.class_counts(_labelled(spark, folder))


def cross_posted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Contents held by more than one file, with the classes they appear in."""
    return cp.cross_posted(_labelled(spark, folder))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of documents, reposts included, that share 80% or more of their three-word shingles."""
    files = _files(spark, folder).unionByName(read_table(spark, folder, "corpus_reposts"))
    pairs = similar_sets(cp.shingle_sets(files, words=3), min_similarity=0.8)
    return pairs.select(F.col("a").alias("path_a"), F.col("b").alias("path_b"), "similarity")


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Parent, root and depth of every post of the corpus, found from what posts quote."""
    names = ("corpus_reposts", "corpus_replies")
    posts = _files(spark, folder)
    for name in names:
        posts = posts.unionByName(read_table(spark, folder, name))
    lines = stored(threads.post_lines(posts), "post-lines")
    links = lines.select("path").join(threads.parents(lines), "path", "left")
    return threads.thread_roots(links).select(
        "path", F.col("parent").alias("parent_path"), F.col("root").alias("root_path"), "depth"
    )


def corpus_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus file with a problem and the first issue that applies."""
    return cp.file_issues(_files(spark, folder), CORPUS_ROOT)


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids of the three raw input tables."""
    parts = []
    for name, key in (("ledger_lines", "line_id"), ("annotated_bookings", "booking_id"), ("corpus_files", "path")):
        t = read_table(spark, folder, name)
        parts.append(
            t.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_distinct_ids")).select(
                F.lit(name).alias("table_name"), "n_rows", "n_distinct_ids"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _document_examples(spark: SparkSession, folder: str, label_col: str = "class") -> tuple[DataFrame, DataFrame]:
    """Examples ``(id=path, label, bucket, weight)`` of all class documents and the IDF."""
    docs = _labelled(spark, folder).where(F.col("class").isNotNull())
    return _examples_of(docs, label_col)


def _examples_of(docs: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    rows, idf = clf.featurized_rows(
        docs.select("path", "content", F.col(label_col).alias("_label")), "path", "content", DOCUMENT_WIDTH, ["_label"]
    )
    return clf.examples_long(rows, "path", F.col("_label"), F.lit(True)), idf


def _document_run(spark: SparkSession, folder: str) -> tuple[DataFrame, clf.FittedRun]:
    examples, _ = _document_examples(spark, folder)
    return examples, clf.fit_and_score(examples, DOCUMENT_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the document classifier trained on directory names."""
    _, run = _document_run(spark, folder)
    row = clf.accuracy_row(run)
    n_classes = run.classes.select(F.count(F.lit(1))).scalar()
    result = row.select(
        F.col("n_examples").alias("n_docs"), n_classes.alias("n_classes"), "n_train", "n_test", "n_correct", "accuracy"
    )
    return stored(result, "document-accuracy")


def classify_documents_from_tree(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out accuracy of the document classifier trained on a tree of ``<root>/<class>/<file>``.

    A document's id is its path below the root. The model and the accuracy are
    stored in the work folder.
    """
    docs = scan_corpus(spark, root).select(
        F.concat_ws("/", "class", "name").alias("path"), F.col("text").alias("content"), "class"
    )
    examples, idf = _examples_of(docs, "class")
    run = clf.fit_and_score(examples, DOCUMENT_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)
    clf.save_model(idf, run.classes, run.likelihoods, fresh_folder(spark, "document-model"))
    n_classes = run.classes.select(F.count(F.lit(1))).scalar()
    result = clf.accuracy_row(run).select(
        F.col("n_examples").alias("n_docs"), n_classes.alias("n_classes"), "n_train", "n_test", "accuracy"
    )
    return stored(result, "document-accuracy")


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test documents per true and predicted class."""
    _, run = _document_run(spark, folder)
    return run.predictions.groupBy(F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n_docs")
    )


def train_document_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """The document model on the training split, as rows per class and bucket."""
    examples, _ = _document_examples(spark, folder)
    train = clf.with_split(examples, "id", SPLIT_SEED, TRAIN_SHARE).where(F.col("split") == "train").drop("split")
    classes, likelihoods = nb.train(stored(train, "training-examples"), DOCUMENT_WIDTH, 1.0)
    return stored(nb.model_rows(classes, likelihoods), "document-model")


def predict_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every test document."""
    _, run = _document_run(spark, folder)
    return run.predictions.select(F.col("id").alias("path"), F.col("label").alias("class"), "prediction", "score")


def classify_documents_with_directory_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the document classifier trained on numeric directory codes."""
    codes = directory_codes(read_table(spark, folder, "corpus_dirs")).select("class", "label_code")
    docs = _labelled(spark, folder).where(F.col("class").isNotNull()).join(codes, "class")
    examples, _ = _examples_of(docs, "label_code")
    run = clf.fit_and_score(examples, DOCUMENT_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)
    row = clf.accuracy_row(run)
    n_codes = run.classes.select(F.count(F.lit(1))).scalar()
    return row.select(n_codes.alias("n_codes"), "n_train", "n_test", "n_correct", "accuracy")


def approx_distinct_terms_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size per class (HyperLogLog++, 1% relative error)."""
    docs = _labelled(spark, folder).where(F.col("class").isNotNull())
    terms = docs.select("class", "path", F.explode(F.array_distinct(tokens(F.col("content")))).alias("term"))
    per_class = terms.groupBy("class").agg(F.approx_count_distinct("term", 0.01).cast("double").alias("est_distinct"))
    n_docs = docs.groupBy("class").agg(F.count(F.lit(1)).alias("n_docs"))
    return per_class.join(n_docs, "class", "right").fillna(0.0, subset=["est_distinct"]).select(
        "class", "est_distinct", "n_docs"
    )


def heavy_hitter_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that make up at least one percent of all tokens.

    Counts are exact: per-document term counts are combined per term with
    partial aggregation, which is as cheap as a sketch here and has no error.
    """
    counts = cp.term_document_frequencies(_files(spark, folder), "path", "content")
    total = counts.select(F.sum("term_count")).scalar()
    return counts.where(F.col("term_count") >= F.lit(0.01) * total).select(
        "term", F.col("term_count").cast("double").alias("est_count"), (F.col("term_count") / total).alias("share")
    )


def search_corpus(spark: SparkSession, folder: str, searches: Sequence[str] = SAMPLE_SEARCHES) -> DataFrame:
    """Index the corpus for full-text search and list the ten best documents of each search.

    The index stays in the work folder as ``search-index``; ``operators.search.search``
    answers further searches from it.
    """
    index = fresh_folder(spark, "search-index")
    build_index(_files(spark, folder), index)
    return search(spark, index, searches)


def corpus_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the documents into twenty topics by their words alone, whatever directory they lie in.

    The ten most telling words of each topic are stored as table ``topic-words``.
    """
    documents = _labelled(spark, folder).where(F.col("class").isNotNull())  # without the stray files
    found, telling = topics(documents.select("path", "content"))
    stored(telling, "topic-words")
    return found
