"""Each job with a DuckDB statement of its result returns the same rows at sf0.01."""

from __future__ import annotations

import pytest

from cardlens import jobs
from cardlens.plans.duckdb_statements import DUCKDB_SQL
from tests.compare import duck, normalize_rows, sql_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_job_matches_duckdb_statement(spark, sf001, con, name):
    df = getattr(jobs, name)(spark, sf001)
    got = normalize_rows(df.collect())
    want = normalize_rows(sql_rows(con, DUCKDB_SQL[name]))
    assert len(got) == len(want), f"{name}: {len(got)} rows vs {len(want)}"
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:3]
        pytest.fail(f"{name}: first differing rows {diff}")
