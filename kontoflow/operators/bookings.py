"""Validation of raw statement export lines into typed bookings.

A raw line is ``date;text;value date;amount[;more...]`` with no quoting. A
line is a booking when it has at least four fields, field 0 is dd.MM.yyyy
(day 01-31, month 01-12, a day past the month's end meaning its last day) and
field 3 with all commas deleted is an optional sign and ASCII digits, the
integer cents. Every other line is quarantined with the first rule it breaks;
nothing fails the job.

Repeated loads of one line carry the same ``line_id`` and are exact copies,
so they are collapsed on ``line_id`` *after* the rows are parsed and pruned to
the needed columns: the shuffle then moves narrow rows, and rejected lines are
dropped before it when only bookings are wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import (
    comma_cents,
    dated_amount,
    field,
    first_word,
    is_ddmmyyyy,
    month_start,
    parse_ddmmyyyy,
    split_fields,
)
from kontoflow.session import tasks_for

#: Reasons a line is not a booking, in the order they are checked.
REJECT_REASONS = ("blank", "short", "date", "amount")

_BLANK = r"^\p{IsWhite_Space}*\z"


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields of each raw line, its validity and reject reason.

    Added columns: ``n_fields``, ``booking_date``, ``text``, ``value_date``,
    ``amount`` (fields 0-3 exactly as given, NULL past the end), ``booked``,
    ``month``, ``cents``, ``category`` (text up to its first U+0020 space),
    ``reason`` (NULL for a booking) and ``is_booking``.
    """
    fields = split_fields(F.col(line_col))
    parsed = lines.withColumn("_fields", fields).select(
        "*",
        F.size("_fields").alias("n_fields"),
        field(F.col("_fields"), 0).alias("booking_date"),
        field(F.col("_fields"), 1).alias("text"),
        field(F.col("_fields"), 2).alias("value_date"),
        field(F.col("_fields"), 3).alias("amount"),
    ).drop("_fields")
    reason = (
        F.when(F.col(line_col).rlike(_BLANK), F.lit("blank"))
        .when(F.col("n_fields") < 4, F.lit("short"))
        .when(~is_ddmmyyyy(F.col("booking_date")), F.lit("date"))
        .when(comma_cents(F.col("amount")).isNull(), F.lit("amount"))
    )
    # Spark filters on these two before it splits lines, and repeats what they are made of for
    # each condition. So they read the line once, not its fields.
    cents = comma_cents(dated_amount(F.col(line_col)))
    is_booking = cents.isNotNull()
    booked = parse_ddmmyyyy(F.col("booking_date"))
    return (
        parsed.withColumn("reason", reason)
        .withColumn("is_booking", is_booking)
        .withColumn("booked", F.when(F.col("is_booking"), booked))
        .withColumn("month", month_start(F.col("booked")))
        .withColumn("cents", cents)
        .withColumn("category", F.when(F.col("is_booking"), first_word(F.col("text"))))
    )


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per line id, for columns derived from the line alone.

    Rows sharing a line id are exact copies of one line, so every column
    derived from them is equal too, and a plain ``distinct`` over the id and
    those columns keeps one row per id. Unlike keeping the first row per id,
    that is a hash aggregation on keys only, combined before the shuffle.
    """
    return df.distinct()


_BOOKING_COLUMNS = (
    "line_id",
    "account_id",
    "export_name",
    "line_no",
    "exported_at",
    "booked",
    "month",
    "text",
    "cents",
    "category",
)


def valid_bookings(
    lines: DataFrame,
    columns: tuple[str, ...] = _BOOKING_COLUMNS,
    cluster_by: tuple[str, ...] = (),
) -> DataFrame:
    """Typed bookings, one per distinct valid line, with only ``columns`` kept.

    Invalid lines are filtered out and columns pruned before the rows are
    collapsed on ``line_id``, so the de-duplicating shuffle is as narrow as it
    can be. With ``cluster_by`` (a subset of ``columns``) the bookings are
    hash-partitioned by those columns instead, before collapsing: every later
    window or grouping whose keys include them then reuses that one shuffle,
    which is dealt over more tasks the more lines there are.
    """
    cols = list(dict.fromkeys(["line_id", *columns]))
    parsed = parse_lines(lines).where(F.col("is_booking")).select(*cols)
    if cluster_by:
        parsed = parsed.repartition(tasks_for(lines), *cluster_by)
    return distinct_lines(parsed)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that is not a booking, with the first rule it breaks."""
    parsed = parse_lines(lines).where(~F.col("is_booking"))
    return distinct_lines(
        parsed.select("line_id", "account_id", "export_name", "line_no", "line", "reason")
    )


def scanned_fields(lines: DataFrame) -> DataFrame:
    """Fields 0, 1 and 3 of every distinct line with at least four fields."""
    parsed = parse_lines(lines).where(F.col("n_fields") >= 4)
    return distinct_lines(
        parsed.select(
            "line_id",
            "booking_date",
            "text",
            "amount",
            F.col("n_fields").cast("int").alias("n_fields"),
        )
    )


def line_cents(lines: DataFrame) -> DataFrame:
    """Field 3 of every distinct line with four fields, and its cents (or NULL)."""
    parsed = parse_lines(lines).where(F.col("n_fields") >= 4)
    return distinct_lines(
        parsed.select("line_id", "amount", comma_cents(F.col("amount")).alias("cents"))
    )
