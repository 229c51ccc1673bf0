"""Structured Streaming jobs that keep totals current as new files arrive.

All jobs share one pattern. A file stream source reads new Parquet files of
a landing folder in arrival order. Each micro-batch is then reduced to *increments* (partial sums per key) and
written by ``foreachBatch`` to ``<output>/batch_id=<n>``, overwriting that
folder. Because a restarted query replays an unfinished batch under the same
id, the overwrite makes every batch land exactly once. The current state is
the sum of all increments per key, read with ``current_totals``; late rows
simply add an increment to an old key.

Ledger lines are never too late. The ids of landed lines are kept as a table
by export day, and a batch looks up only the days its own lines were exported
on, because copies of a line share their export time. Corpus paths are
remembered by the stream itself.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kontoflow.operators.bookings import parse_lines
from kontoflow.operators.spending import spending_bursts

BatchFn = Callable[[DataFrame, int], None]

#: Most files that one micro-batch takes.
FILES_PER_BATCH = 1000


def _write_increment(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))


def run_available(
    stream: DataFrame,
    on_batch: BatchFn,
    checkpoint: str,
) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def current_totals(spark: SparkSession, output: str, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Sum the increments of all batches per key."""
    increments = spark.read.parquet(output)
    return increments.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


#: Export day of lines without an export time.
_NO_DAY = "1970-01-01"


def new_lines(batch: DataFrame, landed: str, batch_id: int) -> DataFrame:
    """Lines of a batch that no earlier batch had, each ``line_id`` once; records them in ``landed``.

    Later batches are ignored, and so is what an earlier attempt at this one
    recorded, so a replayed batch sees the same new lines again.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date("exported_at"), F.lit(_NO_DAY).cast("date"))
    once = batch.withColumn("_day", day).dropDuplicates(["line_id"])
    if batch_id > 0:
        days = [r["_day"] for r in once.select("_day").distinct().collect()]  # the calendar bounds them
        kind = batch.schema["line_id"].dataType.simpleString()
        seen = spark.read.schema(f"line_id {kind}, batch_id long, exported_on date").parquet(landed)
        seen = seen.where((F.col("batch_id") < batch_id) & F.col("exported_on").isin(days))
        once = once.join(seen.select("line_id"), "line_id", "left_anti")
    ids = once.select("line_id", F.col("_day").alias("exported_on"))
    ids.write.mode("overwrite").partitionBy("exported_on").parquet(os.path.join(landed, f"batch_id={batch_id}"))
    return once.drop("_day")


def booking_increments(batch: DataFrame, keys: Sequence[str], condition: str = "true") -> DataFrame:
    """Net cents and booking counts per key of those bookings in one batch of export lines that meet ``condition``."""
    bookings = parse_lines(batch).where(F.col("is_booking")).where(condition)
    return bookings.groupBy(*keys).agg(
        F.sum("cents").cast("long").alias("total_cents"), F.count(F.lit(1)).alias("n_bookings")
    )


def maintain_booking_totals(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    keys: Sequence[str],
    files_per_batch: int = FILES_PER_BATCH,
    condition: str = "true",
) -> DataFrame:
    """Run the booking-totals stream over ``landing`` and return the current totals.

    ``condition`` is SQL over the parsed fields; bookings that fail it are left out.

    Under ``output`` lie the increments, the ids of landed lines and a table
    of the totals after each run, ``totals/run=<id>``.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    increments, landed = os.path.join(output, "increments"), os.path.join(output, "landed")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_increment(booking_increments(new_lines(batch, landed, batch_id), keys, condition), increments, batch_id)

    run_available(stream, on_batch, checkpoint)
    totals = os.path.join(output, "totals", f"run={uuid.uuid4().hex}")
    current_totals(spark, increments, keys, ["total_cents", "n_bookings"]).write.parquet(totals)
    return spark.read.parquet(totals)


def maintain_spending_bursts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep each account's daily expenses current and return its bursts as they stand now.

    A late line only changes the total of its day. Bursts are formed from the
    days, so those that it lengthens or joins are replaced.
    """
    daily = ["account_id", "booked"]
    return spending_bursts(maintain_booking_totals(spark, landing, schema, output, checkpoint, daily, files_per_batch, "cents < 0"))


def corpus_file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Corpus files arriving in ``landing``; a path already seen is dropped."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .dropDuplicates(["path"])
    )


def maintain_document_frequencies(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    num_features: int,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Keep per-bucket document frequencies current; returns ``(bucket, doc_freq, idf, n_docs)``.

    Each batch adds its new files' document frequencies per bucket and its
    file count (stored under bucket -1) to the increments.
    """
    from kontoflow.operators.features import document_frequencies, idf_value, term_frequencies

    stream = corpus_file_stream(spark, landing, schema, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tf = term_frequencies(batch, "content", num_features, ["path"])
        files = batch.agg(F.count(F.lit(1)).alias("doc_freq")).select(F.lit(-1).alias("bucket"), "doc_freq")
        _write_increment(document_frequencies(tf).unionByName(files), output, batch_id)

    run_available(stream, on_batch, checkpoint)
    totals = current_totals(spark, output, ["bucket"], ["doc_freq"])
    n_docs = totals.where(F.col("bucket") == -1).select(F.max("doc_freq")).scalar()
    return totals.where(F.col("bucket") >= 0).select(
        F.col("bucket").cast("int").alias("bucket"),
        "doc_freq",
        idf_value(n_docs, F.col("doc_freq")).alias("idf"),
        n_docs.alias("n_docs"),
    )


def maintain_suggestions(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    score_batch: Callable[[DataFrame], DataFrame],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each arriving batch with ``score_batch`` and return all suggestions."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_increment(score_batch(batch), output, batch_id)

    run_available(stream, on_batch, checkpoint)
    return spark.read.parquet(output).drop("batch_id")
