"""Expense jobs over the annotated bookings of a table folder.

Annotated bookings are spreadsheet exports with a hand-typed class per row,
all fields text. The jobs type their fields, audit their labels, and learn
expense classes from booking texts with hashed TF-IDF and naive Bayes.
Each job takes ``(spark, folder)`` with ``annotated_bookings`` (and, where
named, ``ledger_lines``) stored as Parquet in ``folder``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import first_word, german_amount, month_start, parse_ddmmyyyy
from kontoflow.functions.text import java_string_hash, split_of, tokens
from kontoflow.operators import bookings as bk
from kontoflow.operators import classifier as clf
from kontoflow.operators import features as fx
from kontoflow.operators import naive_bayes as nb
from kontoflow.operators.cross_fitting import cross_predict, fold_of
from kontoflow.operators.labels import clean_labels, same_booking_groups
from kontoflow.operators.sharing import shareable
from kontoflow.session import fresh_folder, read_spread, read_table, stored
from kontoflow.sources.delimited import read_delimited, round_trip

#: Hash width of the expense classifier's features.
EXPENSE_WIDTH = 100_000
#: Hash width used when featurising a labelled table for inspection.
SENTENCE_WIDTH = 20_000
#: Seed and training share of the reproducible split.
SPLIT_SEED = 11
TRAIN_SHARE = 0.6
#: Folds that judge each other's annotations.
SUSPECT_FOLDS = 5
#: Hash widths and smoothing strengths compared by the tuning jobs.
TUNING_WIDTHS = (100, 1_000, 20_000, 100_000, 1_000_000)
TUNING_SMOOTHING = (0.01, 0.1, 0.5, 1.0, 2.0)


def _annotated(spark: SparkSession, folder: str) -> DataFrame:
    return read_spread(spark, folder, "annotated_bookings")


def _is_labelled() -> Column:
    return F.col("label").isNotNull() & (F.col("label") != "")


def _is_expense() -> Column:
    return F.coalesce(german_amount(F.col("amount")) < 0, F.lit(False))


def _expense_rows(df: DataFrame, num_features: int) -> tuple[DataFrame, DataFrame]:
    """TF-IDF rows of all bookings (IDF over all rows) and the IDF table."""
    keep = df.select(
        "booking_id", "label", "text", _is_expense().alias("is_expense")
    )
    return clf.featurized_rows(keep, "booking_id", "text", num_features, ["label", "is_expense"])


def _expense_examples(df: DataFrame, num_features: int) -> DataFrame:
    rows, _ = _expense_rows(df, num_features)
    return clf.examples_long(rows, "booking_id", F.col("label"), _is_labelled() & F.col("is_expense"))


def normalize_booking_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Typed booking and value dates, impossible days clamped to the month end."""
    df = _annotated(spark, folder)
    booked = parse_ddmmyyyy(F.col("booking_date"))
    return df.select(
        "booking_id",
        booked.alias("booked"),
        parse_ddmmyyyy(F.col("value_date")).alias("valued"),
        month_start(booked).alias("month"),
        booked.isNotNull().alias("valid"),
    )


def derive_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The first word of each booking text, up to the first U+0020 space."""
    return _annotated(spark, folder).select("booking_id", first_word(F.col("text")).alias("category"))


def normalize_german_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """German-format amounts typed as a lenient locale parser reads them."""
    value = german_amount(F.col("amount"))
    return _annotated(spark, folder).select(
        "booking_id", "amount", value.alias("value"), (value < 0).alias("is_expense")
    )


def filter_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated bookings whose amount is strictly below zero, unchanged."""
    df = _annotated(spark, folder)
    return df.where(german_amount(F.col("amount")) < 0)


def vectorize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each amount as a one-element feature vector (NULL when unreadable)."""
    value = german_amount(F.col("amount"))
    return _annotated(spark, folder).select(
        "booking_id", F.when(value.isNotNull(), F.array(value)).alias("amount_vector")
    )


def encode_labels_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Java string hash of each label, the numeric class code of hash-coded models."""
    return _annotated(spark, folder).select(
        "booking_id", "label", java_string_hash(F.col("label")).alias("label_code")
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible 60/40 split of every booking by MD5 of 'seed:booking_id'."""
    return _annotated(spark, folder).select(
        "booking_id", split_of(F.col("booking_id"), SPLIT_SEED, TRAIN_SHARE).alias("split")
    )


def clean_annotated_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels mapped onto the known classes with status ok/fixed/missing/unknown."""
    return clean_labels(_annotated(spark, folder)).select("booking_id", "label", "class", "status")


def annotated_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings annotated more than once, their labels and whether they disagree."""
    groups = same_booking_groups(_annotated(spark, folder))
    return groups.where(F.col("n_rows") > 1).select(
        "first_id",
        "n_rows",
        "labels",
        (F.size("labels") > 1).alias("conflict"),
    )


def dedupe_annotated_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct booking: the copy with the smallest id and a copy count."""
    df = _annotated(spark, folder)
    groups = same_booking_groups(df)
    return groups.select("first.*", F.col("n_rows").alias("n_copies"))


def expense_label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, expenses, expense total and unreadable amounts per label as given."""
    df = _annotated(spark, folder)
    value = german_amount(F.col("amount"))
    n_all = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value < 0).alias("n_expenses"),
        F.coalesce(F.sum(F.when(value < 0, value)), F.lit(0.0)).alias("expense_total"),
        F.count_if(value.isNull()).alias("n_bad_amount"),
    ).withColumn("share", F.col("n_rows") / n_all)


def featurize_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed TF-IDF rows of every booking text, with its label, at 20,000 buckets."""
    df = _annotated(spark, folder).select("booking_id", "label", "text")
    return fx.featurize(df, "booking_id", "text", SENTENCE_WIDTH, keep=["label"])


def hash_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets shared by two or more distinct booking-text terms at 100,000 buckets."""
    terms = _annotated(spark, folder).select(F.explode(tokens(F.col("text"))).alias("term")).distinct()
    by_bucket = terms.groupBy(fx.term_bucket(F.col("term"), EXPENSE_WIDTH).alias("bucket")).agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"), F.sort_array(F.collect_list("term")).alias("terms")
    )
    return by_bucket.where(F.col("n_terms") >= 2)


def labelled_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled expense bookings as sparse TF-IDF rows (NULL bucket when no tokens)."""
    ex = _expense_examples(_annotated(spark, folder), EXPENSE_WIDTH)
    return ex.select(F.col("id").alias("booking_id"), "label", "bucket", "weight")


def _expense_run(df: DataFrame, num_features: int = EXPENSE_WIDTH, smoothing: float = 1.0) -> tuple[DataFrame, clf.FittedRun]:
    examples = _expense_examples(df, num_features)
    return examples, clf.fit_and_score(examples, num_features, smoothing, SPLIT_SEED, TRAIN_SHARE)


def classify_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the expense classifier (100,000 buckets, seed 11, 60/40)."""
    _, run = _expense_run(_annotated(spark, folder))
    return stored(clf.accuracy_row(run), "expense-accuracy")


def classify_expenses_from_csv(spark: SparkSession, exports: str) -> DataFrame:
    """Hold-out accuracy of the expense classifier trained on a folder of annotated ';' files.

    The first column is the class, whatever its name; ``booking_id``, ``text``
    and ``amount`` are found by their headers. The model and the accuracy are
    stored in the work folder; ``score_texts`` applies the model to later files.
    """
    df = read_delimited(spark, exports)
    df = df.withColumnRenamed(df.columns[0], "label")
    rows, idf = _expense_rows(df, EXPENSE_WIDTH)
    examples = clf.examples_long(rows, "booking_id", F.col("label"), _is_labelled() & F.col("is_expense"))
    run = clf.fit_and_score(examples, EXPENSE_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)
    clf.save_model(idf, run.classes, run.likelihoods, fresh_folder(spark, "expense-model"))
    return stored(clf.accuracy_row(run).drop("n_correct"), "expense-accuracy")


def train_naive_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """The expense model fitted on the training split, as rows per class and bucket."""
    examples = _expense_examples(_annotated(spark, folder), EXPENSE_WIDTH)
    train = clf.with_split(examples).where(F.col("split") == "train").drop("split")
    classes, likelihoods = nb.train(stored(train, "training-examples"), EXPENSE_WIDTH, 1.0)
    return nb.model_rows(classes, likelihoods)


def predict_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Best class and score for every test booking of the split."""
    _, run = _expense_run(_annotated(spark, folder))
    return run.predictions.select(F.col("id").alias("booking_id"), "label", "prediction", "score")


def per_class_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 per expense class on the test bookings."""
    _, run = _expense_run(_annotated(spark, folder))
    p = run.predictions
    events = p.select(F.col("label").alias("class"), F.lit(1).alias("a"), F.lit(0).alias("q"), (F.col("label") == F.col("prediction")).cast("int").alias("t")).unionByName(
        p.select(F.col("prediction").alias("class"), F.lit(0).alias("a"), F.lit(1).alias("q"), F.lit(0).alias("t"))
    )
    per = events.groupBy("class").agg(
        F.sum("t").cast("long").alias("tp"),
        F.sum("a").cast("long").alias("n_actual"),
        F.sum("q").cast("long").alias("n_predicted"),
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("n_predicted").cast("double"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("n_actual").cast("double"))
    per = per.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return per.withColumn("f1", f1)


def tune_hash_width(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the expense classifier at each tuning width."""
    df = _annotated(spark, folder)
    parts = []
    for width in TUNING_WIDTHS:
        _, run = _expense_run(df, width)
        row = clf.accuracy_row(run)
        parts.append(row.select(F.lit(width).cast("int").alias("num_features"), "n_test", "n_correct", "accuracy"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tune_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the expense classifier at each smoothing strength.

    Features, split and weight sums do not depend on the smoothing, so they are
    computed once and stored in the shared work folder for the five fits.
    """
    examples = _expense_examples(_annotated(spark, folder), EXPENSE_WIDTH)
    runs = clf.fit_and_score_each(examples, EXPENSE_WIDTH, TUNING_SMOOTHING, SPLIT_SEED, TRAIN_SHARE)
    parts = []
    for lam, run in zip(TUNING_SMOOTHING, runs):
        row = clf.accuracy_row(run)
        parts.append(row.select(F.lit(lam).cast("double").alias("smoothing"), "n_test", "n_correct", "accuracy"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _full_model(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Model on all labelled expenses: (rows, idf, classes, likelihoods)."""
    rows, idf = _expense_rows(df, EXPENSE_WIDTH)
    examples = clf.examples_long(rows, "booking_id", F.col("label"), _is_labelled() & F.col("is_expense"))
    classes, likelihoods = nb.train(stored(examples, "expense-examples"), EXPENSE_WIDTH, 1.0)
    return rows, idf, classes, likelihoods


def save_expense_model(df: DataFrame, target: str) -> dict[str, str]:
    """Fit the expense model on all labelled expenses and write IDF and model tables."""
    _, idf, classes, likelihoods = _full_model(df)
    paths = {name: os.path.join(target, name) for name in ("idf", "classes", "likelihoods")}
    idf.write.mode("overwrite").parquet(paths["idf"])
    classes.write.mode("overwrite").parquet(paths["classes"])
    likelihoods.write.mode("overwrite").parquet(paths["likelihoods"])
    return paths


def score_texts(
    spark: SparkSession,
    model_dir: str,
    docs: DataFrame,
    id_col: str,
    text_col: str,
    num_features: int = EXPENSE_WIDTH,
) -> DataFrame:
    """Score texts with saved IDF and model tables alone: ``(id, prediction, score)``.

    Buckets the saved IDF never saw get ln(N + 1).
    """
    idf = spark.read.parquet(os.path.join(model_dir, "idf"))
    classes = spark.read.parquet(os.path.join(model_dir, "classes"))
    likelihoods = spark.read.parquet(os.path.join(model_dir, "likelihoods"))
    tf = fx.term_frequencies(docs, text_col, num_features, [F.col(id_col).alias("id")], keep_empty=True)
    targets = fx.apply_idf(tf, idf, fx.unseen_bucket_idf(idf))
    return nb.predict(classes, likelihoods, targets.select("id", "bucket", "weight"))


def unlabelled_expense_targets(df: DataFrame) -> DataFrame:
    """Expense bookings nobody has annotated yet (label NULL or '')."""
    return df.where(~F.coalesce(_is_labelled(), F.lit(False)) & _is_expense())


def predict_unlabelled_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested classes for expenses nobody has annotated, from a model on all annotated ones."""
    df = _annotated(spark, folder)
    rows, _, classes, likelihoods = _full_model(df)
    targets = rows.where(~F.coalesce(_is_labelled(), F.lit(False)) & F.col("is_expense")).select(
        F.col("booking_id").alias("id"), "bucket", "weight"
    )
    scored = nb.predict(classes, likelihoods, targets)
    return stored(scored.select(F.col("id").alias("booking_id"), "prediction", "score"), "suggested-classes")


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write IDF and model of the training split, then score the test split from them alone."""
    df = _annotated(spark, folder)
    target = fresh_folder(spark, "expense-model")
    rows, idf = _expense_rows(df, EXPENSE_WIDTH)
    examples = clf.examples_long(rows, "booking_id", F.col("label"), _is_labelled() & F.col("is_expense"))
    train = clf.with_split(examples).where(F.col("split") == "train").drop("split")
    classes, likelihoods = nb.train(stored(train, "training-examples"), EXPENSE_WIDTH, 1.0)
    idf.write.parquet(os.path.join(target, "idf"))
    classes.write.parquet(os.path.join(target, "classes"))
    likelihoods.write.parquet(os.path.join(target, "likelihoods"))
    test_docs = df.where(_is_labelled() & _is_expense()).where(
        split_of(F.col("booking_id"), SPLIT_SEED, TRAIN_SHARE) == "test"
    )
    scored = score_texts(spark, target, test_docs, "booking_id", "text")
    return scored.select(F.col("id").alias("booking_id"), "prediction", "score")


def categorize_ledger_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Outflow per month and predicted class of every raw ledger expense."""
    df = _annotated(spark, folder)
    _, idf, classes, likelihoods = _full_model(df)
    lines = read_table(spark, folder, "ledger_lines")
    expenses = bk.valid_bookings(lines, ("month", "text", "cents")).where(F.col("cents") < 0)
    tf = fx.term_frequencies(expenses, "text", EXPENSE_WIDTH, [F.col("line_id").alias("id"), "month", "cents"], keep_empty=True)
    targets = fx.apply_idf(tf, idf, fx.unseen_bucket_idf(idf))
    labelled = stored(nb.predict(classes, likelihoods, targets, keep=["month", "cents"]), "booking-classes")
    totals = labelled.groupBy("month", F.col("prediction").alias("class")).agg(
        F.sum("cents").cast("long").alias("total_cents"), F.count(F.lit(1)).alias("n_bookings")
    )
    return stored(totals, "class-month-totals")


def _clean_examples(df: DataFrame) -> DataFrame:
    """Expense examples with cleaned labels, the first copy of each booking only.

    IDF is still fitted on every row, copies included.
    """
    kept = same_booking_groups(df).select(F.col("first_id").alias("booking_id"), F.lit(True).alias("kept"))
    marked = clean_labels(df).join(kept, "booking_id", "left").select(
        "booking_id",
        "text",
        "class",
        (F.coalesce(F.col("kept"), F.lit(False)) & F.col("class").isNotNull() & _is_expense()).alias("is_example"),
    )
    rows, _ = clf.featurized_rows(marked, "booking_id", "text", EXPENSE_WIDTH, ["class", "is_example"])
    return clf.examples_long(rows, "booking_id", F.col("class"), F.col("is_example"))


def classify_expenses_clean_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the expense classifier on deduplicated bookings with cleaned labels."""
    run = clf.fit_and_score(_clean_examples(_annotated(spark, folder)), EXPENSE_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)
    return stored(clf.accuracy_row(run), "clean-label-accuracy")


def suspect_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses whose class contradicts the model of the other bookings, with the margin between both classes.

    Each of five folds is judged by a model of the other four, so no booking
    speaks for its own class. ``margin`` is how much better the predicted
    class scores, NULL if no other fold holds the booking's own class.
    """
    examples = _clean_examples(_annotated(spark, folder))
    judged = cross_predict(examples.withColumn("fold", fold_of(F.col("id"), SUSPECT_FOLDS, SPLIT_SEED)), EXPENSE_WIDTH, SUSPECT_FOLDS)
    margin = F.when(F.col("own_score").isNotNull(), F.greatest(F.col("score") - F.col("own_score"), F.lit(0.0)))
    suspects = judged.where(F.col("prediction") != F.col("label"))
    return suspects.select(F.col("id").alias("booking_id"), F.col("label").alias("class"), "prediction", margin.alias("margin"))


def classify_expenses_with_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the expense classifier with the amount as one more feature, and of text alone.

    The amount gets the bucket behind those of the words. Its weight is
    ln(1 - amount), since expenses are negative and naive Bayes takes no
    negative weights. The model tables and the accuracies are stored in the
    work folder.
    """
    df = _annotated(spark, folder)
    rows, idf = _expense_rows(df, EXPENSE_WIDTH)
    examples = stored(clf.examples_long(rows, "booking_id", F.col("label"), _is_labelled() & F.col("is_expense")), "expense-examples")
    amounts = df.where(_is_labelled() & _is_expense()).select(
        F.col("booking_id").alias("id"),
        "label",
        F.lit(EXPENSE_WIDTH).alias("bucket"),
        F.log(1 - german_amount(F.col("amount"))).alias("weight"),
    )
    text = clf.fit_and_score(examples, EXPENSE_WIDTH, 1.0, SPLIT_SEED, TRAIN_SHARE)
    both = clf.fit_and_score(examples.unionByName(amounts), EXPENSE_WIDTH + 1, 1.0, SPLIT_SEED, TRAIN_SHARE)
    clf.save_model(idf, both.classes, both.likelihoods, fresh_folder(spark, "expense-amount-model"))
    text_accuracy = clf.accuracy_row(text).select("accuracy").scalar()
    result = clf.accuracy_row(both).select("n_examples", "n_train", "n_test", "accuracy", text_accuracy.alias("text_accuracy"))
    return stored(result, "expense-accuracy")


def stage_annotated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated bookings exported as ';' files with a header, read back as text."""
    target = fresh_folder(spark, "annotated-csv")
    return round_trip(spark, _annotated(spark, folder), target)


def _random_split_row(examples: DataFrame, num_features: int, name: str) -> DataFrame:
    """Accuracy with ``randomSplit([0.6, 0.4], seed=11)`` over the example ids.

    The sampled split depends on how the ids are partitioned, which is why
    the other jobs use the hash split; this job shows the difference.
    """
    examples = stored(examples, "examples")
    train_ids, _ = examples.select("id").distinct().randomSplit([TRAIN_SHARE, 1 - TRAIN_SHARE], seed=SPLIT_SEED)
    train_ids = stored(train_ids, "training-ids")
    split = F.when(F.col("_train"), "train").otherwise("test").alias("split")
    marked = examples.where(F.col("id").isNotNull()).join(train_ids.withColumn("_train", F.lit(True)), "id", "left")
    run = next(clf.score_split(marked.select("id", "label", "bucket", "weight", split), num_features))
    n_train = train_ids.select(F.count(F.lit(1))).scalar()
    return nb.evaluate(run.predictions).select(
        F.lit(name).alias("classifier"), n_train.alias("n_train"), "n_test", "n_correct", "accuracy"
    )


def reference_random_split_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of both classifiers under a sampled 60/40 split."""
    from kontoflow.plans import corpus_jobs

    expenses = _expense_examples(_annotated(spark, folder), EXPENSE_WIDTH)
    documents, _ = corpus_jobs._document_examples(spark, folder)
    return _random_split_row(expenses, EXPENSE_WIDTH, "expenses").unionByName(
        _random_split_row(documents, corpus_jobs.DOCUMENT_WIDTH, "documents")
    )


def shareable_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Annotated bookings as training data for others, without account numbers, names or rare words."""
    return shareable(_annotated(spark, folder))
