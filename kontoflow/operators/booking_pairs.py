"""Pair the bookings that two bank interfaces both exported."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontoflow.functions.ledger_fields import merchant_word

#: Furthest apart that the two dates of one booking may lie, in days.
DAYS_APART = 3

Dated = Iterable[tuple[int, int]]


def pair_by_date(old: Dated, new: Dated, days_apart: int = DAYS_APART) -> Iterator[tuple[int, int, int]]:
    """Pairs ``(old id, new id, days apart)`` of equal payments, given as ``(id, day)``.

    The closest pair comes first, then the one with the least old id, then the
    least new id; its bookings are set aside and the rest are paired likewise.
    """
    waiting: dict[int, list[int]] = defaultdict(list)
    for new_id, day in new:
        heapq.heappush(waiting[day], new_id)
    unpaired = sorted(old)
    for apart in range(days_apart + 1):
        left = []
        for old_id, day in unpaired:
            near = [other for other in {day - apart, day + apart} if waiting.get(other)]
            if near:
                closest = min(near, key=lambda other: waiting[other][0])
                yield old_id, heapq.heappop(waiting[closest]), apart
            else:
                left.append((old_id, day))
        unpaired = left


def _pair_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["old_id", "new_id", "account_id", "cents", "days_apart"]
    for batch in batches:
        found = []
        for group in batch.itertuples():
            old, new = (zip(ids, days) for ids, days in ((group.old_ids, group.old_days), (group.new_ids, group.new_days)))
            found += [(o, n, group.account_id, group.cents, apart) for o, n, apart in pair_by_date(old, new)]
        yield pd.DataFrame(found, columns=columns)


def match_bookings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each old booking with the new one that is the same payment: one to one, the closest dates first.

    Both sides have ``line_id`` (unique), ``account_id``, ``booked``, ``text``
    and ``cents``. Partners agree in account, cents and merchant, however it is
    spelled. Bookings are compared within a *spell*: equal payments of one
    account without a gap of more than ``DAYS_APART`` days. Only spells that
    hold both sides leave the JVM, as arrays of ids and days.
    """
    payment = ("account_id", "merchant", "cents")
    sides = [
        side.select("line_id", "account_id", merchant_word(F.col("text")).alias("merchant"), "cents",
                    F.unix_date("booked").alias("day"), F.lit(is_old).alias("is_old"))
        for side, is_old in ((old, True), (new, False))
    ]
    by_day = Window.partitionBy(*payment).orderBy("day")
    gap = F.coalesce(F.col("day") - F.lag("day").over(by_day) > DAYS_APART, F.lit(False))
    spells = sides[0].unionByName(sides[1]).withColumn("gap", gap.cast("int")).withColumn("spell", F.sum("gap").over(by_day))

    def listed(is_old: bool) -> F.Column:
        return F.collect_list(F.when(F.col("is_old") == is_old, F.struct("line_id", "day")))

    groups = spells.groupBy(*payment, "spell").agg(listed(True).alias("old"), listed(False).alias("new"))
    both = groups.where((F.size("old") > 0) & (F.size("new") > 0)).select(
        "account_id", "cents",
        F.col("old.line_id").alias("old_ids"), F.col("old.day").alias("old_days"),
        F.col("new.line_id").alias("new_ids"), F.col("new.day").alias("new_days"),
    )
    return both.mapInPandas(_pair_groups, "old_id long, new_id long, account_id long, cents long, days_apart int")
