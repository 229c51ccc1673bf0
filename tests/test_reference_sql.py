"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from kontoflow.plans import corpus_jobs, expense_jobs, ledger_jobs
from kontoflow.plans.reference_sql import ORACLE_SQL
from tests.oracle import assert_same

_MODULES = (ledger_jobs, expense_jobs, corpus_jobs)


def _job(name):
    for mod in _MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    return None


_BATCH = sorted(n for n in ORACLE_SQL if _job(n) is not None)


@pytest.mark.parametrize("name", _BATCH)
def test_matches_reference_sql_sf001(spark, sf001, name):
    assert_same(_job(name)(spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", _BATCH)
def test_matches_reference_sql_odd(spark, odd_tables, name):
    assert_same(_job(name)(spark, odd_tables), odd_tables, ORACLE_SQL[name])
