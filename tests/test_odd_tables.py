"""Jobs with a DuckDB statement also agree on the small tables full of odd rows."""

from __future__ import annotations

import pytest

from cardlens import jobs
from cardlens.plans.duckdb_statements import DUCKDB_SQL
from tests.compare import duck, normalize_rows, sql_rows

STREAMING = {"append_transactions_stream", "monthly_summary_stream", "rapid_transactions_stream"}


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(set(DUCKDB_SQL) - STREAMING))
def test_job_matches_duckdb_statement_on_odd_rows(spark, odd, odd_con, name):
    got = normalize_rows(getattr(jobs, name)(spark, odd).collect())
    want = normalize_rows(sql_rows(odd_con, DUCKDB_SQL[name]))
    assert len(got) == len(want)
    if got != want:
        pytest.fail(f"{name}: first differing rows {[(g, w) for g, w in zip(got, want) if g != w][:3]}")
