"""Make annotated bookings safe to hand to others."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import month_start, parse_ddmmyyyy

#: Fewest accounts whose texts must hold a word for it to be shown.
SHOWN_FROM_ACCOUNTS = 5


def shareable(bookings: DataFrame, secret: str | None = None) -> DataFrame:
    """Bookings with coded accounts, months instead of days, and '*' for every word that few accounts use.

    The code of an account is a keyed hash. Its key is ``secret``, by default a
    new random one that is kept nowhere: whoever lacks it cannot test an id.
    Words are compared in lower case and shown as written, joined by single
    spaces. A NULL text stays NULL; one without words gives ''.
    """
    key = secret or secrets.token_hex(32)
    words = F.filter(F.split("text", r"\p{IsWhite_Space}+"), lambda w: w != "")
    texts = bookings.select("booking_id", "account_id", F.posexplode(words).alias("at", "word")).withColumn("lower", F.lower("word"))
    # One row per word and account first, so that a word of every text is counted from few rows.
    holders = texts.select("lower", "account_id").distinct().groupBy("lower").agg(F.count(F.lit(1)).alias("n"))
    known = holders.where(F.col("n") >= SHOWN_FROM_ACCOUNTS).select("lower", F.lit(True).alias("shown"))
    masked = (
        texts.join(known, "lower", "left")
        .groupBy("booking_id")
        .agg(F.sort_array(F.collect_list(F.struct("at", F.when(F.col("shown"), F.col("word")).otherwise("*").alias("word")))).alias("words"))
        .select("booking_id", F.array_join("words.word", " ").alias("masked"))
    )
    return bookings.join(masked, "booking_id", "left").select(
        "booking_id",
        F.sha2(F.concat_ws(":", F.lit(key), F.col("account_id").cast("string")), 256).alias("account_code"),
        "label",
        month_start(parse_ddmmyyyy(F.col("booking_date"))).alias("month"),
        F.when(F.col("text").isNotNull(), F.coalesce("masked", F.lit(""))).alias("text"),
        "amount",
    )
