"""Level shifts, changed payments, bursts and booking pairs, against plain searches on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from kontoflow.operators import spending
from kontoflow.operators.booking_pairs import match_bookings, pair_by_date

BOOKING = "line_id long, account_id long, booked date, text string, cents long"


def _every_division(levels, shortest=3):
    n = len(levels)
    penalty = math.log(n) * np.mean(np.diff(levels) ** 2)
    found = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [levels[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if all(len(p) >= shortest for p in parts):
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k
                found.append((round(cost, 6), k, list(cuts)))
    return min(found)[2]


def test_level_cuts_equal_an_exhaustive_search():
    rng = random.Random(3)
    some_cut = 0
    for trial in range(60):
        levels = np.array([rng.choice([0, 0, 5, 9]) if i % 4 == 0 or trial % 5 == 0 else None for i in range(rng.randint(6, 13))], dtype=float)
        for i in range(len(levels)):  # each value lasts until the next one
            levels[i] = levels[i - 1] if np.isnan(levels[i]) else levels[i] + rng.random() * (trial % 3)
        cuts = spending.level_cuts(levels)
        assert cuts == _every_division(levels), levels
        some_cut += bool(cuts)
    assert some_cut > 10
    assert spending.level_cuts(np.zeros(12)) == spending.level_cuts(np.ones(5)) == []


def test_level_shift_has_the_means_of_both_sides(spark):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 9) for i in range(24)]
    rows = [(i, 1, m, " Rent flat", -50000 if i < 14 else -90000) for i, m in enumerate(months)]
    rows += [(50, 1, months[3], "once", -100), (51, 1, months[3], "wages", 7)]
    shifts = spending.category_level_shifts(spark.createDataFrame(rows, BOOKING)).where("category = 'RENT'")
    assert list(map(tuple, shifts.collect())) == [("RENT", dt.date(2021, 3, 1), 50000.0, 90000.0)]


def test_payments_that_change_together_are_paired_by_size(spark):
    def paid(cents, first, last):
        return [(0, 1, dt.date(2021, m, 3), "Gym", cents) for m in range(first, last + 1)]

    rows = paid(-100, 1, 4) + paid(-900, 1, 4) + paid(-950, 5, 8) + paid(-120, 5, 7) + paid(-5000, 5, 7) + paid(-80, 9, 10)
    changes = spending.standing_payment_changes(spark.createDataFrame(rows, BOOKING))
    may = dt.date(2021, 5, 1)
    assert sorted(map(tuple, changes.collect())) == [(1, "GYM", may, -900, -950, -600), (1, "GYM", may, -100, -120, -240)]


def _closest_first(old, new):
    pairs = sorted((abs(d - e), o, n) for o, d in old for n, e in new if abs(d - e) <= 3)
    used, out = set(), []
    for apart, o, n in pairs:
        if not {("old", o), ("new", n)} & used:
            used |= {("old", o), ("new", n)}
            out.append((o, n, apart))
    return sorted(out)


def test_pairs_equal_taking_the_closest_first():
    rng = random.Random(5)
    for _ in range(300):
        old, new = ([(i, rng.randint(1, 12)) for i in rng.sample(range(99), rng.randint(0, 9))] for _ in "on")
        assert sorted(pair_by_date(old, new)) == _closest_first(old, new)


def test_matches_ignore_spelling_but_not_amount_or_account(spark):
    rng = random.Random(8)
    spelled = ["Möbelhof 12", "MOEBELHOF", " möbelhof x"]

    def side(first):
        return [
            (first + i, rng.randint(1, 2), dt.date(2020, 2, 20) + dt.timedelta(rng.randint(0, 30)), rng.choice(spelled), rng.choice([-5, -7]))
            for i in range(60)
        ]

    old, new = side(0), side(1000)
    expected = []
    for account, cents in itertools.product([1, 2], [-5, -7]):
        dated = [[(r[0], r[2].toordinal()) for r in rows if (r[1], r[4]) == (account, cents)] for rows in (old, new)]
        expected += [(o, n, account, cents, apart) for o, n, apart in _closest_first(*dated)]
    old.append((99, 1, dt.date(2020, 2, 20), "Bank", -5))
    got = match_bookings(spark.createDataFrame(old, BOOKING), spark.createDataFrame(new, BOOKING))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert match_bookings(spark.createDataFrame([], BOOKING), spark.createDataFrame(new, BOOKING)).count() == 0
