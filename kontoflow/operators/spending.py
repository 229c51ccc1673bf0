"""How spending develops: changed standing payments, sprees, and lasting shifts of level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from kontoflow.functions.ledger_fields import month_start, normalized_word
from kontoflow.operators.ledger_reports import recurring_payments
from kontoflow.session import stored

#: Longest time between two bookings of one burst, in days.
QUIET_DAYS = 3
#: Fewest months that a level must last.
LEVEL_MONTHS = 3


def standing_payment_changes(bookings: DataFrame) -> DataFrame:
    """Standing payments followed, the month after they end, by one of another amount to the same merchant.

    ``bookings`` has ``account_id``, ``booked``, ``text`` and ``cents``;
    repeated rows change nothing. Where several payments to one merchant end
    in the same month, the smallest is paired with the smallest that begins,
    the second with the second, and so on.
    """
    series = stored(recurring_payments(bookings).select("account_id", "merchant", "cents", "first_month", "last_month"), "standing-payments")
    place = ("account_id", "merchant", "month")
    by_size = F.row_number().over(Window.partitionBy(*place).orderBy(F.col("cents").desc()))

    def side(month: F.Column, cents: str) -> DataFrame:
        return series.withColumn("month", month).withColumn("size", by_size).select(*place, "size", F.col("cents").alias(cents))

    ended = side(F.add_months("last_month", 1), "old_cents")
    begun = side(F.col("first_month"), "new_cents")
    yearly = 12 * (F.col("new_cents") - F.col("old_cents"))
    return ended.join(begun, [*place, "size"]).drop("size").withColumn("yearly_cents", yearly)


def spending_bursts(days: DataFrame) -> DataFrame:
    """Runs of an account's days with expenses in which no two neighbours lie over ``QUIET_DAYS`` apart.

    ``days`` has one row per ``account_id`` and ``booked``, with ``total_cents``
    and ``n_bookings``, so the calendar bounds what an account's window holds.
    """
    account = Window.partitionBy("account_id").orderBy("booked")
    starts = F.coalesce(F.date_diff("booked", F.lag("booked").over(account)) > QUIET_DAYS, F.lit(True))
    numbered = days.withColumn("_starts", starts.cast("int")).withColumn("_burst", F.sum("_starts").over(account))
    return numbered.groupBy("account_id", "_burst").agg(
        F.min("booked").alias("first_day"),
        F.max("booked").alias("last_day"),
        F.sum("n_bookings").alias("n_bookings"),
        (-F.sum("total_cents")).alias("outflow_cents"),
    ).drop("_burst")


def level_cuts(levels: np.ndarray, shortest: int = LEVEL_MONTHS) -> list[int]:
    """Where to cut a series so that its parts are level: the index at which each new part begins.

    The cost of a division is the squared distance of every value from the
    mean of its part, plus a penalty per cut: the logarithm of the series'
    length times the mean squared step between neighbours. Costs are compared
    rounded to six decimals; ties go to fewer cuts, then to earlier ones.
    """
    n = len(levels)
    if n < 2 * shortest:
        return []
    penalty = math.log(n) * float(np.mean(np.diff(levels) ** 2))
    sums = np.concatenate([[0.0], np.cumsum(levels - levels.mean())])
    squares = np.concatenate([[0.0], np.cumsum((levels - levels.mean()) ** 2)])
    best: dict[int, tuple[float, list[int]]] = {0: (-penalty, [])}  # per end: cost and cuts of the best division
    for end in range(shortest, n + 1):
        divisions = []
        for start in range(0, end - shortest + 1):
            if start in best:
                cost, cuts = best[start]
                spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                divisions.append((cost + penalty + spread, cuts + [start] if start else cuts))
        best[end] = min(divisions, key=lambda d: (round(d[0], 6), len(d[1]), d[1]))
    return best[n][1]


@F.pandas_udf(ArrayType(IntegerType()))
def _cuts(outflows: pd.Series) -> pd.Series:
    return outflows.map(lambda cents: level_cuts(np.log1p(np.asarray(cents, dtype=float))))


def category_level_shifts(bookings: DataFrame) -> DataFrame:
    """Months in which a category's monthly outflow moved to another lasting level.

    ``bookings`` has ``booked``, ``text`` and ``cents``. Every category has a
    value for every month between the first and the last expense of all, zero
    where it has none. Python sees one short series per category.
    """
    monthly = stored(
        bookings.where(F.col("cents") < 0)
        .groupBy(normalized_word(F.col("text")).alias("category"), month_start(F.col("booked")).alias("month"))
        .agg((-F.sum("cents")).alias("outflow")),
        "category-months",
    )
    calendar = monthly.select(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))).scalar()
    series = (
        monthly.groupBy("category")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "outflow"))).alias("spent"))
        .withColumn("months", calendar)
        .select("category", "months", F.transform("months", lambda m: F.coalesce(F.element_at("spent", m), F.lit(0))).alias("outflows"))
    )
    ends = F.concat(F.array(F.lit(0)), "cuts", F.array(F.size("months")))
    mean = lambda start, end: F.aggregate(F.slice("outflows", start + 1, end - start), F.lit(0).cast("long"), lambda a, x: a + x) / (end - start)
    return (
        series.withColumn("cuts", _cuts("outflows"))
        .select("*", ends.alias("ends"), F.posexplode("cuts").alias("at", "cut"))
        .select(
            "category",
            F.get("months", F.col("cut")).alias("month"),
            mean(F.get("ends", F.col("at")), F.col("cut")).alias("before_cents"),
            mean(F.col("cut"), F.get("ends", F.col("at") + 2)).alias("after_cents"),
        )
    )
