"""The fixed wording of booking texts, with numbers, names and other rare words left open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.session import stored

#: A word is common if at least one in so many bookings holds it.
COMMON_ONE_IN = 1000


def text_templates(bookings: DataFrame) -> DataFrame:
    """``line_id``, ``template``, ``n_bookings`` and ``total_cents`` of each booking's template.

    ``bookings`` has ``line_id`` (unique), ``text`` and ``cents``. A template
    is the text in upper case with single spaces, where each unbroken run of
    words that are not common is one '*'. At most ``COMMON_ONE_IN`` times as
    many words are common as a booking has on average, so their list can be
    broadcast whatever the size of the ledger. A text without words gives ''.
    """
    words = F.filter(F.split(F.upper("text"), r"\p{IsWhite_Space}+"), lambda w: w != "")
    bookings = stored(bookings.select("line_id", "cents", F.coalesce(words, F.array()).alias("words")), "booking-words")
    least = bookings.select(F.count(F.lit(1)) / COMMON_ONE_IN).scalar()
    holders = bookings.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    common = stored(holders.where(F.col("n") >= least).select("word", F.col("word").alias("known")), "common-words")
    marked = (
        bookings.select("line_id", "cents", F.posexplode_outer("words").alias("at", "word"))
        .join(F.broadcast(common), "word", "left")
        .groupBy("line_id", "cents")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word", "known"))).alias("words"))
    )
    open_before = lambda i: (i > 0) & F.get("words.known", i - 1).isNull()
    kept = F.filter("words", lambda w, i: w["word"].isNotNull() & (w["known"].isNotNull() | ~open_before(i)))
    template = F.array_join(F.transform(kept, lambda w: F.coalesce(w["known"], F.lit("*"))), " ")
    named = stored(marked.select("line_id", "cents", template.alias("template")), "booking-templates")
    totals = named.groupBy("template").agg(F.count(F.lit(1)).alias("n_bookings"), F.sum("cents").alias("total_cents"))
    return named.join(totals, "template").select("line_id", "template", "n_bookings", "total_cents")
