"""Jobs that have reference SQL give the same rows as DuckDB over the raw
tables, on the smallest folder and on the folder of odd rows."""

from __future__ import annotations

import pytest

from shelfwise.plans import jobs, oracles

import oracle_check

ORACLES = oracles.load_all()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    problem = oracle_check.compare(df, ORACLES[name], tables_dir)
    assert problem is None, problem
