"""Jobs without exact reference SQL, checked against brute-force answers.

The sketch-based jobs (distinct counts, quantiles) are compared with exact
counts from DuckDB within their stated error bounds; the Unicode category
normalisation is compared with a plain Python version of its rules.
"""

from __future__ import annotations

import bisect
import collections

import pytest

from kontoflow.functions.ledger_fields import normalized_word
from kontoflow.plans import corpus_jobs, ledger_jobs
from kontoflow.plans.reference_sql import _CORPUS_CTE, _LEDGER_CTE
from tests.oracle import duck_rows

_FOLDERS = ("sf001", "odd_tables")


@pytest.fixture(params=_FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_categories_within_five_percent(spark, folder):
    _, exact = duck_rows(
        folder,
        _LEDGER_CTE
        + """, one AS (SELECT DISTINCT line_id, account_id, category FROM b)
        SELECT account_id, count(*), count(DISTINCT category) FROM one GROUP BY account_id""",
    )
    want = {a: (n, d) for a, n, d in exact}
    got = {r.account_id: (r.n_bookings, r.est_categories) for r in ledger_jobs.approx_distinct_categories_per_account(spark, folder).collect()}
    assert set(got) == set(want)
    for account, (n, est) in got.items():
        n_exact, d_exact = want[account]
        assert n == n_exact
        assert abs(est - d_exact) <= 0.05 * d_exact, (account, est, d_exact)


def test_approx_distinct_terms_within_five_percent(spark, folder):
    _, exact = duck_rows(
        folder,
        _CORPUS_CTE
        + """, docs AS (SELECT class, words FROM tok WHERE class IS NOT NULL),
        terms AS (SELECT class, unnest(words) AS term FROM docs)
        SELECT d.class, d.n_docs, coalesce(t.n_terms, 0)
        FROM (SELECT class, count(*) AS n_docs FROM docs GROUP BY class) d
        LEFT JOIN (SELECT class, count(DISTINCT term) AS n_terms FROM terms GROUP BY class) t USING (class)""",
    )
    want = {c: (n, d) for c, n, d in exact}
    got = {r["class"]: (r.n_docs, r.est_distinct) for r in corpus_jobs.approx_distinct_terms_per_class(spark, folder).collect()}
    assert set(got) == set(want)
    for cls, (n, est) in got.items():
        n_exact, d_exact = want[cls]
        assert n == n_exact
        assert abs(est - d_exact) <= 0.05 * d_exact, (cls, est, d_exact)


def test_approx_expense_quantiles_within_rank_bound(spark, folder):
    _, rows = duck_rows(
        folder,
        _LEDGER_CTE + "SELECT DISTINCT line_id, month, -cents FROM b WHERE cents < 0",
    )
    sizes = collections.defaultdict(list)
    for _, month, size in rows:
        sizes[month].append(size)
    for v in sizes.values():
        v.sort()
    got = ledger_jobs.approx_expense_quantiles(spark, folder).collect()
    assert {r.month for r in got} == set(sizes)
    for r in got:
        sorted_sizes = sizes[r.month]
        n = len(sorted_sizes)
        assert r.n_expenses == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = bisect.bisect_right(sorted_sizes, v)
            assert v in sorted_sizes
            assert (q - 0.01) * n <= at_most <= (q + 0.01) * n + 1, (r.month, q, v, at_most, n)


# The Unicode White_Space property: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_WHITE_SPACE = frozenset(
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _normalized_word(text: str) -> str:
    chars = list(text)
    while chars and chars[0] in _WHITE_SPACE:
        chars.pop(0)
    word = []
    for c in chars:
        if c in _WHITE_SPACE:
            break
        word.append(c)
    return "".join(word).upper()


def test_normalized_category_totals_equal_plain_python(spark, folder):
    _, rows = duck_rows(folder, _LEDGER_CTE + "SELECT DISTINCT line_id, text, cents FROM b")
    want = collections.defaultdict(lambda: [0, 0])
    for _, text, cents in rows:
        acc = want[_normalized_word(text)]
        acc[0] += cents
        acc[1] += 1
    got = {r.category: [r.total_cents, r.n_bookings] for r in ledger_jobs.normalized_category_totals(spark, folder).collect()}
    assert got == dict(want)


def test_normalized_word_on_odd_spellings(spark):
    # Made-up booking texts with mixed case, umlauts and odd white space.
    texts = ["  merkur Wien", "MERKUR Markt", "\u3000Merkur", "straße 1", " ", "", "Öbb\tTicket"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.w for r in df.select(normalized_word(df.text).alias("w")).collect()]
    assert got == [_normalized_word(t) for t in texts]
    assert got == ["MERKUR", "MERKUR", "MERKUR", "STRASSE", "", "", "ÖBB"]
